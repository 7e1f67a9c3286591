"""Sessionization by origin account, where late records can extend or merge sessions.

Spark's session windows need a watermark to emit changes, and sort all records of an account in one
task. Instead, state is kept in a table of partial sessions, which are split at midnight and may
overlap. Each batch only appends its own partial sessions, so its cost doesn't grow with the table.
Partial sessions in small files are merged during periodic compaction, and the rest on read.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from ledgerlake.functions.wall_clock import interval_literal, period_index
from ledgerlake.schema import columns
from ledgerlake.sources.feed import Feed
from ledgerlake.streaming.runner import MicroBatch, StreamRunner
from ledgerlake.tables import VersionedTable

SESSION_GAP = timedelta(minutes=30)
PARTIAL_SESSIONS_SCHEMA = StructType(
    columns(
        origin_id=StringType(),
        first_event_ts=TimestampNTZType(),
        last_event_ts=TimestampNTZType(),
        n_records=LongType(),
        n_fraud=LongType(),
    )
)


def track_sessions(
    feed: Feed,
    table: VersionedTable,
    runner: StreamRunner,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start a stream that appends each batch's partial sessions to ``table``."""
    single_event_sessions_df = feed.by_sender().selectExpr(
        "origin_id",
        "event_ts AS first_event_ts",
        "event_ts AS last_event_ts",
        "1L AS n_records",
        "IF(fraud, 1L, 0L) AS n_fraud",
    )
    event_date = to_date("first_event_ts")

    def merge_daily_sessions(df: DataFrame) -> DataFrame:
        return _merge_partial_sessions(df, gap, event_date)

    def process_batch(batch: MicroBatch) -> None:
        # Records in the same gap-length period always share a session. Pre-aggregating them
        # bounds the number of rows per day, even for a hot account.
        preaggregated_df = _aggregate_sessions(
            batch.rows, event_date, period_index(col("first_event_ts"), gap)
        )
        batch.append(
            table, merge_daily_sessions(preaggregated_df), combine=merge_daily_sessions
        )

    return runner.start(single_event_sessions_df, process_batch)


def read_sessions(table: VersionedTable, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per account and session. Inactivity longer than ``gap`` ends a session."""
    return _merge_partial_sessions(table.read(), gap)


def _merge_partial_sessions(
    sessions_df: DataFrame, gap: timedelta, *partition_cols: Column
) -> DataFrame:
    window = Window.partitionBy("origin_id", *partition_cols).orderBy("first_event_ts")
    previous_end_ts = F.max("last_event_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_event_ts") > previous_end_ts + interval_literal(gap)
    numbered_df = sessions_df.withColumn(
        "session_no", count_if(is_new_session).over(window)
    )
    return _aggregate_sessions(numbered_df, *partition_cols, col("session_no"))


def _aggregate_sessions(sessions_df: DataFrame, *group_cols: Column) -> DataFrame:
    aggregated_df = sessions_df.groupBy("origin_id", *group_cols).agg(
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_fraud").alias("n_fraud"),
    )
    return aggregated_df.select(PARTIAL_SESSIONS_SCHEMA.names)
