"""Queries that read and cast the source datasets in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from ledgerlake.functions import coerce, json_values
from ledgerlake.operators.shape import (
    SchemaCaster,
    select_range,
    with_column_evaluated_once,
)
from ledgerlake.plans.month import BACKFILL_WINDOW
from ledgerlake.schema import FIELDS, Field
from ledgerlake.sources import messages
from ledgerlake.sources.csv_files import CsvFiles
from ledgerlake.sources.datasets import read_dataset
from ledgerlake.sources.feed import Feed


def shape_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed records with their fields renamed and cast."""
    return Feed.read(spark, data_dir).records("record_no")


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all feed records on a best-effort basis, keeping the usable fields of invalid ones."""
    return _read_typed_feed(spark, data_dir, FIELDS)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that fail to cast, in the quarantine schema."""
    return Feed.read(spark, data_dir).rejects()


def select_column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed columns from ``step`` through ``isfraud``, excluding metadata columns."""
    return select_range(read_dataset(spark, data_dir, "txn_feed"), "step", "isfraud")


def load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the month's backfill window, with their event times."""
    return (
        Feed.read(spark, data_dir)
        .within(BACKFILL_WINDOW)
        .records("record_no", "event_ts")
    )


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid typed records from all accepted CSV files, including duplicates."""
    return CsvFiles.from_archive(read_dataset(spark, data_dir, "csv_lines")).records(
        "file_id"
    )


def parse_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message's payload and extract the device, memo and tags from JSON objects."""
    return messages.describe_payloads(read_dataset(spark, data_dir, "txn_messages"))


def shape_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages as typed records."""
    return messages.shape(read_dataset(spark, data_dir, "txn_messages")).records(
        "message_id"
    )


def integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the step of every feed record and flag cast failures."""
    return _cast_fields_of_type(spark, data_dir, IntegerType())


def decimal_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the amount and balances of every feed record and flag rows where any cast fails."""
    return _cast_fields_of_type(spark, data_dir, DoubleType())


def string_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed type and account IDs of every feed record."""
    return _cast_fields_of_type(spark, data_dir, StringType()).drop("is_bad")


def boolean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``fraud``, ``flagged`` and ``has_memo`` booleans for every feed record."""
    return read_dataset(spark, data_dir, "txn_feed").select(
        "record_no",
        coerce.to_flag(col("isfraud")).alias("fraud"),
        coerce.to_flag(col("flagged")).alias("flagged"),
        coerce.is_truthy(col("memo"), StringType()).alias("has_memo"),
    )


def event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the JSON functions to events, returning the JSON type of ``props`` and its ``k``."""
    events_df = read_dataset(spark, data_dir, "events")
    parsed = col("parsed")
    properties_df = with_column_evaluated_once(
        events_df, "parsed", json_values.parse(col("props"))
    ).select(
        "event_id",
        when(parsed.isNotNull(), json_values.kind(parsed)).alias("kind"),
        json_values.extract_members(parsed, ["k"])["k"].alias("k"),
    )
    return properties_df.withColumn("k", json_values.convert(col("k"), IntegerType()))


def _cast_fields_of_type(
    spark: SparkSession, data_dir: str, data_type: DataType
) -> DataFrame:
    return _read_typed_feed(
        spark, data_dir, [field for field in FIELDS if field.data_type == data_type]
    )


def _read_typed_feed(
    spark: SparkSession, data_dir: str, fields: Sequence[Field]
) -> DataFrame:
    feed_df = read_dataset(spark, data_dir, "txn_feed")
    return SchemaCaster(feed_df, fields).all("record_no").drop("bad_fields")
