"""Readers for the Parquet datasets in a data directory, stored at ``<data_dir>/<name>.parquet``.

Explicit schemas avoid schema inference and preserve the types of all-null columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.schema import FIELDS

FILES_PER_BATCH = 1_000

_TYPED_FIELDS_DDL = ", ".join(
    f"{field.name} {field.data_type.simpleString()}" for field in FIELDS
)
_RAW_FIELDS_DDL = ", ".join(f"{field.raw_name} string" for field in FIELDS)

SCHEMAS = {
    "txn_feed": (
        "record_no bigint, event_ts timestamp_ntz, received_ts timestamp_ntz, "
        f"{_RAW_FIELDS_DDL}, flagged string, memo string"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "txn_messages": "message_id bigint, sent_ts timestamp_ntz, payload string",
    "txn_corrections": f"change_no bigint, received_ts timestamp_ntz, {_TYPED_FIELDS_DDL}",
    "lake_transactions": f"created_ts timestamp_ntz, {_TYPED_FIELDS_DDL}",
    "load_requests": (
        "request_id bigint, requested_utc timestamp_ntz, kind string, method string, "
        "fetch_start string, fetch_end string, interval_minutes int"
    ),
    "load_attempts": (
        "attempt_id bigint, run_id bigint, interval_start timestamp_ntz, "
        "interval_end timestamp_ntz, started_ts timestamp_ntz, outcome string, error_text string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, which is either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions stored by previous loads."""
    return read_dataset(spark, data_dir, "lake_transactions")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed correction records to be appended or merged."""
    return read_dataset(spark, data_dir, "txn_corrections")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset as a streaming DataFrame."""
    # The file stream source requires a directory or a glob. The braces turn the path into a glob.
    return stream_files(spark, dataset_path(data_dir, f"{{{name}}}"), name)


def stream_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream existing and new files from ``folder`` using the named dataset's schema."""
    return build_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(folder)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a reader for files of any age. Spark's default skips those a week behind the newest."""
    return spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
