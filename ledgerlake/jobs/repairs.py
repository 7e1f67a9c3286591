"""Repair quarantined records and load them into the lake."""

import logging
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, from_json, lower, translate, when
from pyspark.sql.types import BooleanType, StringType

from ledgerlake.functions.coerce import to_string
from ledgerlake.jobs.writes import append_missing
from ledgerlake.operators.shape import SchemaCaster
from ledgerlake.schema import FIELD_NAMES, FIELDS, Field
from ledgerlake.staging import stage
from ledgerlake.tables import Table

logger = logging.getLogger(__name__)

# Numbers with thousands separators. A comma counts as one only if a decimal point follows, since
# it could otherwise be a decimal comma.
_GROUPED_NUMBER_PATTERN = (
    r"\A[+-]?[0-9]{1,3}(?:(?:_[0-9]{3})++(?:\.[0-9]++)?|(?:,[0-9]{3})++\.[0-9]++)\z"
)


def undo_slips(text: Column, field: Field) -> Column:
    """Fix unambiguous format errors: strip thousands separators and map true/false flags to 1/0."""
    if field.data_type == StringType():
        return text
    normalized = lower(to_string(text))
    if field.data_type == BooleanType():
        return (
            when(normalized == "true", "1")
            .when(normalized == "false", "0")
            .otherwise(text)
        )
    return when(
        normalized.rlike(_GROUPED_NUMBER_PATTERN), translate(normalized, ",_", "")
    ).otherwise(text)


def load_repaired(
    quarantine: Table,
    table: Table,
    repair: Callable[[Column, Field], Column] = undo_slips,
) -> int:
    """Move feed rejects that are valid after ``repair`` to the table; return the number added.

    Records already in the table are only removed from quarantine. The table is written first, so a
    failure between the two writes loses no data and the job is safe to rerun.
    """
    is_from_feed = col("source") == "feed"
    rejects = quarantine.read().where(is_from_feed).drop("bad_fields")
    repaired_df = rejects.withColumn(
        "sent", from_json("content", "map<string,string>")
    ).withColumns(
        {field.raw_name: repair(col("sent")[field.raw_name], field) for field in FIELDS}
    )
    with stage(
        SchemaCaster(repaired_df).all(*rejects.columns), n_left=count_if("is_bad")
    ) as staged:
        valid_df = staged.rows.where("NOT is_bad").select(*FIELD_NAMES)
        n_added = append_missing(table, valid_df.distinct())
        invalid_df = staged.rows.where("is_bad").select(quarantine.schema.names)
        quarantine.replace_where(is_from_feed, invalid_df)
    logger.info(
        "%d of %d rejects stay in quarantine", staged.metrics["n_left"], staged.n_rows
    )
    return n_added
