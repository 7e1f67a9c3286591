"""Streaming ingestion into the lake.

Each batch is deduplicated against the target tables, reading only the steps or days it contains.
This detects duplicates however late they arrive, without a separate state store of the records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from ledgerlake.operators.merge import MergeRule
from ledgerlake.schema import (
    MERGE_KEY,
    NON_KEY_FIELDS,
    RECORD_SCHEMA,
    TRANSACTIONS_SCHEMA,
    columns,
)
from ledgerlake.sources import corrections, messages
from ledgerlake.sources.csv_files import CsvFiles, with_file_metadata
from ledgerlake.sources.datasets import FILES_PER_BATCH, build_file_stream_reader
from ledgerlake.sources.feed import RAW_FIELD_NAMES, Feed
from ledgerlake.streaming.runner import MicroBatch, StreamRunner
from ledgerlake.tables import Table

FILE_RECORDS_SCHEMA = StructType([*columns(file_id=StringType()), *RECORD_SCHEMA])
MESSAGE_RECORDS_SCHEMA = StructType(
    [*columns(message_id=LongType(), sent_ts=TimestampNTZType()), *RECORD_SCHEMA]
)
# ``change_no`` identifies the last correction applied to the row, and is null if there is none.
CORRECTED_SCHEMA = StructType([*TRANSACTIONS_SCHEMA, *columns(change_no=LongType())])


def ingest_files(
    folder: str,
    table: Table,
    quarantine: Table,
    runner: StreamRunner,
    file_id: Column | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest the distinct valid records of each CSV file in ``folder`` or its subdirectories.

    Files must be complete when they arrive. The ``file_id`` column holds the source file path; pass
    an expression over that column as ``file_id`` to store a derived value instead.
    """
    file_id_col = (col("file_id") if file_id is None else file_id).alias("file_id")

    def process_batch(batch: MicroBatch) -> None:
        with CsvFiles.from_text_lines(
            batch.rows
        ) as files, files.shape().staged() as parsed:
            batch.append(quarantine, parsed.rejects())
            batch.append(table, parsed.records(file_id_col).distinct())

    lines_df = build_file_stream_reader(table.spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return runner.start(with_file_metadata(lines_df), process_batch)


def ingest_feed(
    raw_df: DataFrame, table: Table, quarantine: Table, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate and append valid feed records, and quarantine invalid ones."""

    def process_batch(batch: MicroBatch) -> None:
        feed = Feed(batch.rows)
        batch.append(quarantine, feed.rejects())
        batch.append_missing(table, feed.records().distinct())

    return runner.start(
        raw_df.select("record_no", "received_ts", *RAW_FIELD_NAMES), process_batch
    )


def ingest_messages(
    raw_df: DataFrame, table: Table, dead_letters: Table, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate messages, routing valid ones to ``table`` and the rest to ``dead_letters``."""
    dedup_keys = ["message_id", "sent_ts"]

    def process_batch(batch: MicroBatch) -> None:
        with messages.shape(batch.rows).staged() as parsed:
            batch.append_missing(table, parsed.records(*dedup_keys), dedup_keys)
            batch.append_missing(dead_letters, parsed.rejects())

    return runner.start(raw_df, process_batch)


def apply_corrections(
    raw_df: DataFrame, table: Table, quarantine: Table, runner: StreamRunner
) -> StreamingQuery:
    """Upsert corrections into a ``CORRECTED_SCHEMA`` table, tolerating out-of-order arrival.

    A row is updated only by a correction with a higher ``change_no``. Corrections with a null in
    the merge key could never be matched again, so they are quarantined.
    """
    rule = MergeRule(
        MERGE_KEY, [*NON_KEY_FIELDS, "change_no"], only_if_newer=["change_no"]
    )

    def process_batch(batch: MicroBatch) -> None:
        latest_df = corrections.get_latest_corrections(
            batch.rows.where(rule.can_match())
        )
        batch.append(quarantine, corrections.rejects(batch.rows))
        batch.merge(table, latest_df.drop("received_ts"), rule)

    return runner.start(raw_df, process_batch)
