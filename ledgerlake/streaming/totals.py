"""Streaming aggregations of the feed, persisted to tables.

Spark's state store holds the totals, and each batch appends only the changed rows, tagged with its
batch ID. Readers take the latest row per key, so a batch neither reads nor rewrites the table.
Map-side aggregation reduces a hot account to a few partial totals before the state update.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from ledgerlake.functions.amounts import finite_or_null, total
from ledgerlake.functions.wall_clock import period_start
from ledgerlake.operators.dedup import keep_latest_per_key
from ledgerlake.plans.intervals import DEFAULT_INTERVAL
from ledgerlake.schema import columns
from ledgerlake.sources.feed import Feed
from ledgerlake.streaming.runner import MicroBatch, StreamRunner
from ledgerlake.tables import Table


@dataclass(frozen=True)
class StreamingAggregation:
    """A streaming aggregation and its grouping keys."""

    rows: DataFrame
    keys: Sequence[str]

    @property
    def schema(self) -> StructType:
        """The output table schema: the aggregation's columns plus ``batch_no``."""
        return StructType([*self.rows.schema, *columns(batch_no=LongType())])

    def keep_in(self, table: Table, runner: StreamRunner) -> StreamingQuery:
        """Start streaming updates to ``table``. Always use the same checkpoint for a given table."""

        def process_batch(batch: MicroBatch) -> None:
            updates_df = batch.rows.withColumn("batch_no", lit(batch.number))
            if not batch.append(table, updates_df, combine=self._latest):
                # Force evaluation, since the state store only advances when the batch is computed.
                updates_df.write.save(format="noop", mode="append")

        return runner.start(self.rows, process_batch, "update")

    def read(self, table: Table) -> DataFrame:
        """Return the latest totals for each key."""
        return self._latest(table.read()).drop("batch_no")

    def compact(self, table: Table) -> None:
        """Rewrite the table without superseded totals. The stream must be stopped first."""
        table.overwrite(self._latest(table.read()))

    def _latest(self, df: DataFrame) -> DataFrame:
        return keep_latest_per_key(df, self.keys, ["batch_no"])


def interval_totals(
    feed: Feed, length: timedelta = DEFAULT_INTERVAL
) -> StreamingAggregation:
    """Aggregate record count, fraud count and total amount by interval and transaction type."""
    keys = ["interval_start", "type"]
    records_df = feed.records(
        period_start(col("event_ts"), length).alias("interval_start")
    )
    totals_df = (
        records_df.where("interval_start IS NOT NULL")
        .groupBy(keys)
        .agg(
            count("*").alias("n_records"),
            count_if("fraud").alias("n_fraud"),
            total(finite_or_null("amount")).alias("total_amount"),
        )
    )
    return StreamingAggregation(totals_df, keys)


def account_state(feed: Feed) -> StreamingAggregation:
    """Aggregate record count, fraud count, maximum amount and latest balance by origin account."""
    balance_snapshot = struct(
        col("event_ts").alias("last_event_ts"),
        col("record_no").alias("last_record_no"),
        col("origin_new_balance").alias("last_balance"),
    )
    state_df = (
        feed.by_sender("record_no")
        .groupBy("origin_id")
        .agg(
            count("*").alias("n_records"),
            count_if("fraud").alias("n_fraud"),
            F.max(finite_or_null("amount")).alias("max_amount"),
            F.max(balance_snapshot).alias("latest"),
        )
    )
    return StreamingAggregation(
        state_df.select("*", "latest.*").drop("latest"), ["origin_id"]
    )


def bursts(feed: Feed, min_records: int = 4) -> StreamingAggregation:
    """Find 1-hour windows (15-minute slide) in which an account sends at least ``min_records``."""
    sliding_window = window("event_ts", "1 hour", "15 minutes")
    windowed_df = (
        feed.by_sender()
        .groupBy("origin_id", sliding_window["start"].alias("window_start"))
        .agg(
            count("*").alias("n_records"),
            total(finite_or_null("amount")).alias("total_amount"),
        )
    )
    return StreamingAggregation(
        windowed_df.where(col("n_records") >= min_records),
        ["origin_id", "window_start"],
    )
