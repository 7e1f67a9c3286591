"""Run each job on a data directory's datasets, using scratch tables, and return its output."""

from contextlib import suppress
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerlake.audits.tables import summarize_written_files, diff_snapshots
from ledgerlake.errors import NoRecordsError
from ledgerlake.functions.wall_clock import timestamp_literal
from ledgerlake.jobs import (
    file_loads,
    interval_loads,
    maintenance,
    orders,
    repairs,
    retention,
    summaries,
    upserts,
    writes,
)
from ledgerlake.jobs.interval_loop import run_intervals
from ledgerlake.jobs.retries import Retrier
from ledgerlake.operators.merge import MergeRule
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.plans.month import BACKFILL_WINDOW, MONTH_WINDOW
from ledgerlake.plans.requests import scheduled_windows
from ledgerlake.schema import CORRECTED_FIELDS, FIELD_NAMES, MERGE_KEY
from ledgerlake.sources.corrections import CORRECTION_RULE, get_latest_corrections
from ledgerlake.sources.csv_files import CsvFiles
from ledgerlake.sources.datasets import read_corrections, read_dataset, read_lake
from ledgerlake.sources.feed import Feed
from ledgerlake.tables import VersionedTable, scratch


def interval_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the month from the feed in 4-hour intervals, with one partition per interval."""
    schema = interval_loads.INTERVALS_SCHEMA
    table = scratch.create_catalog_table(
        spark, "intervals", schema, partition_by="interval_start"
    )
    feed = Feed.read(spark, data_dir)
    interval_loads.load_intervals(
        feed, table, scratch.create_quarantine_table(spark), BACKFILL_WINDOW
    )
    return table.read().select(schema.names).drop("interval_end")


def scheduled_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every scheduled request, appending the four hours of data before its trigger time."""
    table = scratch.create_catalog_table(
        spark, "runs", interval_loads.RUNS_SCHEMA, "window_day"
    )
    runs = scheduled_windows(read_dataset(spark, data_dir, "load_requests"))
    interval_loads.load_runs(Feed.read(spark, data_dir), runs, table)
    return table.read().drop("window_day")


def custom_interval_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and customers in yearly intervals, injecting a failure between the two writes."""
    source = read_dataset(spark, data_dir, "orders")
    orders_table = scratch.create_empty_table(spark, source.schema)
    customers_table = scratch.create_empty_table(spark, orders.CUSTOMERS_SCHEMA)
    window = TimeWindow(datetime(1995, 1, 1), datetime(2001, 9, 1))
    year = timedelta(days=365)
    faults = {window.start + 2 * year: OSError("a rehearsed failure")}

    def fail_once(interval: TimeWindow) -> None:
        if interval.start in faults:
            raise faults.pop(interval.start)

    load_args = (source, orders_table, customers_table, fail_once)
    retrier = Retrier(first_pause_seconds=0)
    run_intervals(orders.load_orders, window, year, *load_args, retrier=retrier)
    order_counts = (
        orders_table.read().groupBy("o_custkey").agg(count("*").alias("n_orders"))
    )
    return customers_table.read().join(order_counts, "o_custkey")


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the month's load, overwriting every interval that has no successful attempt."""
    lake = scratch.create_lake_table(spark, data_dir)
    interval_loads.resume_load(
        Feed.read(spark, data_dir),
        read_dataset(spark, data_dir, "load_attempts"),
        lake,
        scratch.create_quarantine_table(spark),
        MONTH_WINDOW,
        first_step_at=MONTH_WINDOW.start,
    )
    return lake.read()


def interval_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the week starting 10 March to bring it back in sync with the feed."""
    lake = scratch.create_lake_table(spark, data_dir)
    week = TimeWindow(datetime(2024, 3, 10), datetime(2024, 3, 17))
    interval_loads.reload_steps(
        Feed.read(spark, data_dir), lake, [week], MONTH_WINDOW.start
    )
    return lake.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the steps above the lake's high-water mark, as of month end."""
    lake = scratch.create_lake_table(spark, data_dir)
    last_step = MONTH_WINDOW.steps(MONTH_WINDOW.start)[-1]
    interval_loads.load_newer_steps(
        Feed.read(spark, data_dir), lake, last_step, MONTH_WINDOW.end
    )
    return lake.read()


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving records and those no load covered, skipping any already in the lake."""
    lake = scratch.create_lake_table(spark, data_dir)
    attempts = read_dataset(spark, data_dir, "load_attempts")
    quarantine = scratch.create_quarantine_table(spark)
    interval_loads.catch_up(Feed.read(spark, data_dir), attempts, lake, quarantine)
    return lake.read()


def multi_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the feed, CSV files and messages, counting each record's occurrences per source."""
    table = scratch.create_empty_table(spark, file_loads.COMBINED_SCHEMA, "step")
    with CsvFiles.from_archive(read_dataset(spark, data_dir, "csv_lines")) as csv_files:
        file_loads.combine_sources(
            Feed.read(spark, data_dir),
            csv_files,
            read_dataset(spark, data_dir, "txn_messages"),
            table,
            scratch.create_quarantine_table(spark),
        )
    return table.read()


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw feed records that fail type conversion, listing their invalid fields."""
    return scratch.create_table_from_rows(
        Feed.read(spark, data_dir).bad_records()
    ).read()


def quarantine_repair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed records, then fix and load those with unambiguous format errors."""
    lake = scratch.create_lake_table(spark, data_dir)
    quarantine = scratch.create_quarantine_table(spark)
    quarantine.append(Feed.read(spark, data_dir).rejects())
    repairs.load_repaired(quarantine, lake)
    return lake.read()


def append_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the distinct corrections to the lake."""
    lake = scratch.create_lake_table(spark, data_dir)
    with suppress(NoRecordsError):
        writes.append_records(lake, _select_corrections(spark, data_dir))
    return lake.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction per key, updating the amount and label of matched rows."""
    lake, _ = _build_corrected_lake(spark, data_dir)
    return lake.read()


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest correction for each key not already in the lake."""
    lake = scratch.create_lake_table(spark, data_dir)
    records = _select_corrections(spark, data_dir, "change_no")
    with suppress(NoRecordsError):
        writes.merge_records(lake, records, MERGE_KEY, order_by=["change_no"])
    return lake.read()


def merge_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each correction unless a lake row matches it on all ten fields."""
    lake = scratch.create_lake_table(spark, data_dir)
    with suppress(NoRecordsError):
        writes.merge_records(lake, _select_corrections(spark, data_dir))
    return lake.read()


def feed_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into the lake, so that resent records replace existing rows."""
    lake = scratch.create_lake_table(spark, data_dir)
    upserts.upsert_feed(
        Feed.read(spark, data_dir), lake, scratch.create_quarantine_table(spark)
    )
    return lake.read()


def merge_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the corrections into the lake in daily batches, by date received."""
    lake = scratch.create_lake_table(spark, data_dir)
    corrections = read_corrections(spark, data_dir)
    upserts.merge_by_day(
        lake, corrections, "received_ts", CORRECTION_RULE, ["change_no"], None
    )
    return lake.read()


def lake_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections in three batches, one table version each, and roll back the last."""
    lake = scratch.create_lake_table(spark, data_dir)
    corrections = read_corrections(spark, data_dir)
    for batch in _split_into_deliveries(
        corrections, datetime(2024, 3, 11), datetime(2024, 3, 21)
    ):
        with lake.transaction("merge"):
            writes.upsert(
                lake,
                get_latest_corrections(batch).select(*FIELD_NAMES),
                CORRECTION_RULE,
            )
    lake.rollback()
    return lake.read()


def lake_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed by a merge, by diffing two lake snapshots."""
    lake, _ = _build_corrected_lake(spark, data_dir)
    return diff_snapshots(read_lake(spark, data_dir), lake.read())


def sized_batch_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch and output file statistics for an append of the raw feed and for a merge."""
    feed = read_dataset(spark, data_dir, "txn_feed")
    table = scratch.create_empty_table(spark, feed.schema)
    append_report = writes.append_if_any(table, feed, order_by=["record_no"])
    merge_summary = _summarize_written_batches(
        "merge", *_build_corrected_lake(spark, data_dir)
    )
    return _summarize_written_batches("append", table, append_report).union(
        merge_summary
    )


def lake_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's event time and alarm flag columns to the lake, and backfill them."""
    lake = scratch.create_lake_table(spark, data_dir)
    upserts.backfill_feed_columns(Feed.read(spark, data_dir), lake)
    return lake.read()


def lake_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows before 8 March, then before noon on 15 March; return archived and live rows."""
    live = scratch.create_lake_table(spark, data_dir)
    archive = scratch.create_empty_table(
        spark, retention.build_archive_schema(live), "step"
    )
    for cutoff_time in (datetime(2024, 3, 8), datetime(2024, 3, 15, 12)):
        cutoff_step = (
            TimeWindow(MONTH_WINDOW.start, cutoff_time).steps(MONTH_WINDOW.start).stop
        )
        retention.archive_expired(live, archive, cutoff=cutoff_step)
    return archive.read().unionByName(live.read(), allowMissingColumns=True)


def event_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily merge on the events data, keeping the latest value per user and event type."""
    key_cols = ["user_id", "event_type"]
    events = read_dataset(spark, data_dir, "events").select(
        *key_cols, "event_id", "ts", "value"
    )
    table = scratch.create_empty_table(spark, events.schema)
    rule = MergeRule(key_cols, set_columns=["ts", "value"])
    order_by = ["ts", "event_id", "value"]
    upserts.merge_by_day(
        table, events.dropna(subset=key_cols), "ts", rule, order_by, until=None
    )
    return table.read()


def account_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest known balance of each account, processing the feed in two batches."""
    table = scratch.create_empty_table(spark, upserts.BALANCES_SCHEMA)
    for batch in _split_into_deliveries(
        read_dataset(spark, data_dir, "txn_feed"), datetime(2024, 3, 16)
    ):
        upserts.upsert_balances(Feed(batch), table)
    return table.read()


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lake, merge the corrections and refresh the affected groups."""
    lake = scratch.create_lake_table(spark, data_dir)
    summary = scratch.create_empty_table(spark, summaries.SUMMARY_SCHEMA)
    summaries.build_summary(lake, summary)
    version_before = lake.version().number
    summaries.correct_and_refresh(lake, summary, read_corrections(spark, data_dir))
    is_refreshed = col("lake_version") > version_before
    return summary.read().withColumn("refreshed", is_refreshed).drop("lake_version")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake and compact it into compressed files of bounded size."""
    lake = scratch.create_lake_table(spark, data_dir)
    maintenance.compact(lake)
    return lake.read()


def _build_corrected_lake(
    spark: SparkSession, data_dir: str
) -> tuple[VersionedTable, writes.WriteReport]:
    lake = scratch.create_lake_table(spark, data_dir)
    report = writes.WriteReport()
    records = _select_corrections(spark, data_dir, "change_no")
    with suppress(NoRecordsError):
        report = writes.merge_records(
            lake, records, MERGE_KEY, CORRECTED_FIELDS, ["change_no"]
        )
    return lake, report


def _summarize_written_batches(
    mode: str, table: VersionedTable, report: writes.WriteReport
) -> DataFrame:
    """Return a one-row summary of the table's only write, or no rows if the write was empty."""
    n_records, record_size, batch_size, total_batches = report.batches or (0, 0, 0, 0)
    summary = summarize_written_files(table.read(version=0), table.read()).selectExpr(
        f"'{mode}' AS write_mode",
        f"{n_records}L AS n_records",
        f"{record_size} AS record_size",
        f"{batch_size} AS batch_size",
        f"{total_batches}L AS total_batches",
        "*",
    )
    return summary.where("n_records > 0")


def _select_corrections(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return read_corrections(spark, data_dir).select(*extra_cols, *FIELD_NAMES)


def _split_into_deliveries(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split the rows into consecutive batches at the given ``received_ts`` cutoffs."""
    is_before = [
        lit(False),
        *(col("received_ts") < timestamp_literal(cutoff) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        df.where(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]
