"""Helpers for writing streams to tables with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.jobs.writes import upsert
from ledgerlake.operators.merge import MergeRule
from ledgerlake.session import defaults
from ledgerlake.tables import Table, VersionedTable

# Number of batches between small-file compactions of a versioned table.
BATCHES_PER_GATHER = 16

# State never expires, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes, so Spark can safely replay it after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    def append(
        self,
        table: Table,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Append ``rows`` idempotently. Return False if they were skipped without being evaluated.

        A versioned table commits the batch ID together with the rows and applies ``combine`` during
        compaction. Other tables deduplicate against their existing rows, so rows written to them
        must be distinct across batches.
        """
        progress_key = f"stream {self.stream_id}"
        if not isinstance(table, VersionedTable):
            self.append_missing(table, rows)
        elif table.version().progress.get(progress_key, -1) < self.number:
            with table.transaction("stream") as progress:
                table.append(rows)
                progress[progress_key] = self.number
            self._gather(table, combine)
        else:
            return False
        return True

    def append_missing(
        self, table: Table, rows: DataFrame, keys: Sequence[str] = ()
    ) -> None:
        """Append rows not already in the table, matching on ``keys`` (all columns by default)."""
        self.merge(table, rows, MergeRule(keys or rows.columns, nulls_match=True))

    def merge(self, table: Table, source_df: DataFrame, rule: MergeRule) -> None:
        """Upsert ``source_df``, whose keys must be unique and matchable under ``rule``."""
        upsert(table, source_df, rule)
        self._gather(table)

    def _gather(self, table: Table, combine: Callable | None = None) -> None:
        if (
            isinstance(table, VersionedTable)
            and (self.number + 1) % BATCHES_PER_GATHER == 0
        ):
            table.gather(combine)


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a given checkpoint location and trigger.

    Attributes:
        checkpoint: A directory accessible to the whole cluster. Reuse it when restarting.
        every: A trigger interval such as ``"1 minute"``. If omitted, the stream processes all
            available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream, calling ``handler`` for each micro-batch."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with defaults(spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start(
                outputMode=output_mode, checkpointLocation=self.checkpoint
            )
