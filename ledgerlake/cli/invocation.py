"""Resolve command-line arguments to sources and tables."""

import argparse
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.schema import TRANSACTIONS_SCHEMA
from ledgerlake.session import build_session
from ledgerlake.sources.datasets import stream_files
from ledgerlake.sources.feed import Feed
from ledgerlake.sources.rejects import REJECTS_SCHEMA
from ledgerlake.streaming.runner import StreamRunner
from ledgerlake.tables import Table, VersionedTable, Warehouse


def is_path(target: str) -> bool:
    """Return whether ``target`` is a versioned table path rather than a catalog name."""
    return "/" in target


class Invocation:
    """Context for a single CLI run. Tables are created lazily when a job first requests them."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None = None):
        self.args = args
        self._given_session = spark

    @cached_property
    def spark(self) -> SparkSession:
        return self._given_session or build_session()

    def window(self) -> TimeWindow:
        return TimeWindow(self.args.fetch_start, self.args.fetch_end)

    def source(self) -> DataFrame:
        return self.spark.read.parquet(self.args.source)

    def feed(self) -> Feed:
        return Feed(self.source())

    def attempts(self) -> DataFrame:
        return self.spark.read.parquet(self.args.attempts)

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def table(
        self,
        schema: StructType = TRANSACTIONS_SCHEMA,
        cluster_by: str = "step",
        partitioned: bool = False,
    ) -> Table:
        """Open the table specified by ``--table``, creating it if it doesn't exist.

        A new versioned table is sorted by ``cluster_by``. A new catalog table is partitioned by
        that column if ``partitioned`` is true.
        """
        return self.open(
            self.args.table, schema, cluster_by, partitioned, self.args.adopt
        )

    def existing_table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.args.table)

    def quarantine(self) -> Table | None:
        target = self.args.quarantine
        return (
            None if target is None else self.open(target, REJECTS_SCHEMA, "received_ts")
        )

    def stream(self, dataset: str) -> DataFrame:
        return stream_files(self.spark, self.args.source, dataset)

    def run(self) -> StreamRunner:
        return StreamRunner(self.args.checkpoint, self.args.every)

    def deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    def open(
        self,
        target: str,
        schema: StructType,
        cluster_by: str,
        partitioned: bool = False,
        initial_data_path: str | None = None,
    ) -> Table:
        if not is_path(target):
            partition_by = cluster_by if partitioned else None
            return self.warehouse().table(
                target, schema, initial_data_path, partition_by, self.args.format
            )
        if VersionedTable.exists(self.spark, target):
            return VersionedTable(self.spark, target)
        return VersionedTable.create(
            self.spark, target, schema, cluster_by, initial_data_path
        )
