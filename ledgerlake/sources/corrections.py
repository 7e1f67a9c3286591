"""Corrections: typed change records for transactions. A higher ``change_no`` is more recent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, to_json

from ledgerlake.operators.dedup import keep_latest_per_key
from ledgerlake.operators.merge import MergeRule
from ledgerlake.operators.shape import matching_condition_names
from ledgerlake.schema import CORRECTED_FIELDS, FIELD_NAMES, MERGE_KEY
from ledgerlake.sources.rejects import as_rejects

CORRECTION_RULE = MergeRule(MERGE_KEY, CORRECTED_FIELDS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each merge key, using null-safe key equality."""
    return keep_latest_per_key(corrections, MERGE_KEY, ["change_no"])


def rejects(corrections: DataFrame) -> DataFrame:
    """Return corrections with a null key column, serialized as JSON for the quarantine table."""
    return as_rejects(
        corrections.where(~CORRECTION_RULE.can_match()),
        "corrections",
        source_id=col("change_no"),
        received_ts=col("received_ts"),
        reason=lit("null_key"),
        bad_fields=matching_condition_names({name: isnull(name) for name in MERGE_KEY}),
        content=to_json(struct(*FIELD_NAMES)),
    )
