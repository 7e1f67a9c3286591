"""Named queries that run the audits on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.audits import deliveries, loads, merges, quality
from ledgerlake.operators.dedup import deduplicate_with_counts, count_duplicates
from ledgerlake.plans.month import BACKFILL_WINDOW, MONTH_WINDOW
from ledgerlake.plans.requests import scheduled_windows
from ledgerlake.schema import FIELD_NAMES, MERGE_KEY
from ledgerlake.sources import attempts, messages
from ledgerlake.sources.corrections import get_latest_corrections
from ledgerlake.sources.csv_files import CsvFiles
from ledgerlake.sources.datasets import read_corrections, read_dataset, read_lake
from ledgerlake.sources.feed import Feed

CANDIDATE_KEYS = (
    ("origin_id",),
    ("step", "origin_id"),
    MERGE_KEY,
    ("step", "type", "amount", "origin_id", "destination_id"),
)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is usable and how a load would handle its lines."""
    return CsvFiles.from_archive(read_dataset(spark, data_dir, "csv_lines")).audit()


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files that duplicate a file with a lower id."""
    return deliveries.find_duplicate_files(read_dataset(spark, data_dir, "csv_lines"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejects from all three sources by reason and field, so owners know what to fix."""
    rejects = (
        Feed.read(spark, data_dir)
        .rejects()
        .union(
            CsvFiles.from_archive(read_dataset(spark, data_dir, "csv_lines"))
            .shape()
            .rejects()
        )
        .union(messages.shape(read_dataset(spark, data_dir, "txn_messages")).rejects())
    )
    return quality.summarize_rejects(rejects)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lake rows with their occurrence counts."""
    return deduplicate_with_counts(read_lake(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction for each merge key."""
    return get_latest_corrections(read_corrections(spark, data_dir))


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections that an append and a merge would each drop as duplicates."""
    return count_duplicates(
        read_corrections(spark, data_dir).select(*FIELD_NAMES), MERGE_KEY
    )


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of merging the corrections into the lake."""
    return merges.dry_run_merge(
        read_lake(spark, data_dir), read_corrections(spark, data_dir)
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change and insert that merging the corrections would make."""
    return merges.build_change_log(
        read_lake(spark, data_dir), read_corrections(spark, data_dir)
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each corrected transaction's amount and fraud label."""
    return merges.history(read_corrections(spark, data_dir))


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four candidate keys for uniqueness and nulls in the lake."""
    return merges.check_keys(
        read_lake(spark, data_dir).select(*FIELD_NAMES), CANDIDATE_KEYS
    )


def interval_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and loaded records for each interval of the month's backfill."""
    return loads.audit_intervals(Feed.read(spark, data_dir), BACKFILL_WINDOW)


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error count and completion state of each attempted interval."""
    return loads.report_retries(read_dataset(spark, data_dir, "load_attempts"))


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the month into time ranges by how many successful loads covered them, if any."""
    successful_attempts = attempts.get_successful_attempts(
        read_dataset(spark, data_dir, "load_attempts")
    )
    return loads.compute_load_coverage(
        successful_attempts.select(attempts.INTERVAL_COLUMNS),
        Feed.read(spark, data_dir),
        MONTH_WINDOW,
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month's gaps and overlaps caused by drifting, skipped or duplicate triggers."""
    runs = scheduled_windows(read_dataset(spark, data_dir, "load_requests"))
    return loads.compute_load_coverage(
        runs.drop("request_id"), Feed.read(spark, data_dir), MONTH_WINDOW
    )


def missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that no successful load could have fetched, with the reason."""
    return loads.find_missed_records(
        Feed.read(spark, data_dir), read_dataset(spark, data_dir, "load_attempts")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving record counts and arrival delays per 4-hour interval."""
    return loads.report_lateness(Feed.read(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake against the feed by hour."""
    return loads.reconcile(
        Feed.read(spark, data_dir).records(), read_lake(spark, data_dir)
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each raw feed column."""
    return quality.profile_columns(Feed.read(spark, data_dir))


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the messages, and when each was first and last seen."""
    return quality.report_schema_drift(read_dataset(spark, data_dir, "txn_messages"))


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake rows whose origin balances are inconsistent with the transaction amount."""
    return quality.find_balance_mismatches(read_lake(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discontinuities between an account's consecutive movements in the feed."""
    return quality.find_continuity_breaks(Feed.read(spark, data_dir))


def source_alarm_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the feed's fraud flag by transaction type."""
    return quality.compute_alarm_metrics(Feed.read(spark, data_dir))
