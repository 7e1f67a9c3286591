"""Data quality checks for raw columns, message fields, balances and the source's fraud flag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    min_by,
)
from pyspark.sql.types import StringType

from ledgerlake.functions import json_values
from ledgerlake.functions.amounts import is_finite
from ledgerlake.functions.coerce import convert, to_string
from ledgerlake.operators.ordered import RangeSlicer, with_previous_row
from ledgerlake.schema import FIELD_NAMES, FIELDS, TRANSACTION_TYPES
from ledgerlake.sources.feed import RAW_FIELD_NAMES, Feed
from ledgerlake.sources.messages import parse_distinct_messages

# Balances are considered equal if they differ by at most half a cent.
BALANCE_TOLERANCE = 0.005


def profile_columns(feed: Feed) -> DataFrame:
    """Return one row per raw column with counts of null, blank, padded, bad and distinct values.

    Values are grouped first so that each distinct value is validated only once.
    """
    text = col("text")
    cast_fails = lit(False)
    for data_type in dict.fromkeys(field.data_type for field in FIELDS):
        raw_names = [field.raw_name for field in FIELDS if field.data_type == data_type]
        cast_fails |= (
            col("column_name").isin(raw_names)
            & convert(text, StringType(), data_type).isNull()
        )
    value_counts = (
        feed.raw.unpivot([], list(RAW_FIELD_NAMES), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
        .withColumns(
            {"stripped": to_string(text), "fails": text.isNotNull() & cast_fails}
        )
    )
    # Ensure every column has an output row, even if the feed is empty.
    placeholder_rows = feed.raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RAW_FIELD_NAMES))).alias("column_name"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(IF(text IS NULL, count, 0)) AS n_null"),
            expr("sum(IF(stripped = '', count, 0)) AS n_blank"),
            expr("sum(IF(stripped NOT IN ('', text), count, 0)) AS n_padded"),
            expr("sum(IF(fails, count, 0)) AS n_bad"),
            expr("count(text) AS n_distinct"),
            expr("max(length(text)) AS max_length"),
        )
    )


def report_schema_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last send times per top-level field and JSON type."""
    fields = parse_distinct_messages(messages).select(
        "sent_ts", inline(json_values.members(col("value")))
    )
    return (
        fields.groupBy(
            col("name").alias("field_name"),
            json_values.kind(col("value")).alias("value_kind"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("sent_ts").alias("first_sent_ts"),
            F.max("sent_ts").alias("last_sent_ts"),
        )
        .withColumn("in_schema", col("field_name").isin(*FIELD_NAMES))
    )


def find_balance_mismatches(lake: DataFrame) -> DataFrame:
    """Return rows where the change in origin balance doesn't match the transaction amount."""
    is_checkable = (
        col("type").isin(*TRANSACTION_TYPES)
        & is_finite("amount")
        & is_finite("origin_old_balance")
        & is_finite("origin_new_balance")
    )
    expected_balance = expr(
        "origin_old_balance + IF(type = 'CASH_IN', amount, -amount)"
    )
    is_mismatch = (
        F.abs(col("origin_new_balance") - expected_balance) > BALANCE_TOLERANCE
    )
    return lake.where(is_checkable & is_mismatch).select(
        "step",
        "type",
        "amount",
        "origin_id",
        "destination_id",
        "origin_old_balance",
        "origin_new_balance",
        expected_balance.alias("expected_balance"),
    )


def find_continuity_breaks(feed: Feed) -> DataFrame:
    """Return movements whose opening balance differs from the account's previous closing balance.

    Each break indicates a missing transaction. Resent records are deduplicated, and merchants are
    excluded because they report no balances.
    """
    records = (
        feed.records("record_no", "event_ts")
        .where("event_ts IS NOT NULL")
        .groupBy(*FIELD_NAMES)
        .agg(
            F.min("record_no").alias("record_no"),
            min_by("event_ts", "record_no").alias("event_ts"),
        )
    )
    unpivot_expr = """stack(2,
        1, origin_id, origin_old_balance, origin_new_balance,
        2, destination_id, destination_old_balance, destination_new_balance
    ) AS (side_no, account_id, old_balance, new_balance)"""
    movements = records.selectExpr("record_no", "event_ts", unpivot_expr).where(
        col("account_id").startswith("C")
        & is_finite("old_balance")
        & is_finite("new_balance")
    )
    id_columns = (
        name for name in feed.raw.columns if name.lower() in ("nameorig", "namedest")
    )
    account_ids = [to_string(col(name).cast("string")) for name in id_columns]
    slicer = RangeSlicer(feed.raw, ["event_ts", "record_no"], keys=account_ids)
    balance_diff = F.abs(col("old_balance") - col("previous.new_balance"))
    breaks = with_previous_row(
        slicer.assign_if_large(movements, "account_id"),
        keys=["account_id"],
        order_by=["event_ts", "record_no", "side_no"],
        columns=["record_no", "new_balance"],
        where=balance_diff > BALANCE_TOLERANCE,
    )
    return breaks.selectExpr(
        "record_no",
        "elt(side_no, 'origin', 'destination') AS side",
        "account_id",
        "event_ts",
        "old_balance",
        "previous.record_no AS previous_record_no",
        "previous.new_balance AS previous_new_balance",
    )


def compute_alarm_metrics(feed: Feed) -> DataFrame:
    """Compute precision and recall of the source's flag against the fraud label, per type."""
    labelled = feed.records(expr("flagged <=> '1' AS alarmed")).where(
        "fraud IS NOT NULL"
    )
    confusion_matrix = labelled.groupBy("type").agg(
        expr("count_if(fraud AND alarmed) AS n_caught"),
        expr("count_if(fraud AND NOT alarmed) AS n_missed"),
        expr("count_if(NOT fraud AND alarmed) AS n_false_alarms"),
        expr("count_if(NOT fraud AND NOT alarmed) AS n_quiet"),
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(n_caught, n_caught + n_false_alarms) AS alarm_precision",
        "try_divide(n_caught, n_caught + n_missed) AS alarm_recall",
    )


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejects by source, reason and invalid ``field``, with first and last received times.

    A reject is counted once per invalid field, or under a null field if it has none.
    """
    return (
        rejects.withColumn("field", explode_outer("bad_fields"))
        .groupBy("source", "reason", "field")
        .agg(
            count("*").alias("n_rejects"),
            F.min("received_ts").alias("first_received_ts"),
            F.max("received_ts").alias("last_received_ts"),
        )
    )
