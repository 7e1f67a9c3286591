"""Interval and batch planning queries over the datasets in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerlake.operators.time_ranges import TimeRanges
from ledgerlake.plans import batches
from ledgerlake.plans.month import BACKFILL_WINDOW
from ledgerlake.plans.requests import plan_intervals, get_rejected_requests
from ledgerlake.sources.datasets import read_dataset

logger = logging.getLogger(__name__)


def interval_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the intervals for each valid load request and log rejected requests by reason."""
    requests = read_dataset(spark, data_dir, "load_requests")
    rejected_by_reason = get_rejected_requests(requests).groupBy("refusal")
    for reason, n_requests, example_id in rejected_by_reason.agg(
        count("*"), F.min("request_id")
    ).collect():
        logger.warning(
            "refused %d requests, such as %d: %s", n_requests, example_id, reason
        )
    return plan_intervals(requests)


def refused_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid load requests with their arguments and rejection reason."""
    return get_rejected_requests(read_dataset(spark, data_dir, "load_requests"))


def interval_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records that each planned interval would fetch."""
    intervals = plan_intervals(read_dataset(spark, data_dir, "load_requests"))
    return TimeRanges(intervals, "interval_start", "interval_end").count(
        read_dataset(spark, data_dir, "txn_feed"),
        "event_ts",
        first_event_ts=F.min("event_ts"),
        last_event_ts=F.max("event_ts"),
    )


def interval_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed record to its backfill interval, or null if there is none."""
    event_ts = col("event_ts")
    interval_start = when(
        BACKFILL_WINDOW.holds(event_ts), BACKFILL_WINDOW.interval_start(event_ts)
    )
    feed = read_dataset(spark, data_dir, "txn_feed")
    return feed.select("record_no", event_ts, interval_start.alias("interval_start"))


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the write batch size and batch count for the data lines of each input file."""
    records = read_dataset(spark, data_dir, "csv_lines").where(
        "line_no > 1 AND line_text != ''"
    )
    return batches.plan_batches(records, "file_id", "line_no", col("line_text"))


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feed records to batches of 1,000, ordered by record number."""
    records = read_dataset(spark, data_dir, "txn_feed").select("record_no")
    return batches.assign_batches(records, ["record_no"], batches.MIN_BATCH_ROWS)
