"""Time-based feed loads: backfills, scheduled runs, restarts, reloads and catch-ups.

All loads are idempotent. Multiple intervals are loaded in a single scan of the feed, since one scan
per interval would leave most of the cluster idle. Records that fail type conversion are written to
the ``quarantine`` table, if one is given.
"""

import logging
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    pmod,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from ledgerlake.functions.names import is_in_numbers
from ledgerlake.functions.wall_clock import timestamp_literal, interval_literal
from ledgerlake.jobs.interval_loop import run_intervals
from ledgerlake.jobs.retries import Retrier
from ledgerlake.jobs.writes import WriteReport, append_if_any, append_missing
from ledgerlake.operators.frequent import observe_hot_keys
from ledgerlake.operators.ordered import get_slice_count
from ledgerlake.operators.time_ranges import TimeRanges
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, TimeWindow
from ledgerlake.plans.requests import scheduled_window
from ledgerlake.schema import FIELD_NAMES, RECORD_SCHEMA, TRANSACTIONS_SCHEMA, columns
from ledgerlake.session import LOCAL_ZONE
from ledgerlake.sources.attempts import (
    INTERVAL_COLUMNS,
    LoadHistory,
    get_successful_attempts,
)
from ledgerlake.sources.feed import RAW_FIELD_NAMES, Feed
from ledgerlake.staging import stage
from ledgerlake.tables import Table, VersionedTable

logger = logging.getLogger(__name__)

INTERVALS_PER_WRITE = 200

INTERVALS_SCHEMA = StructType(
    [
        *columns(**dict.fromkeys(INTERVAL_COLUMNS, TimestampNTZType())),
        *TRANSACTIONS_SCHEMA,
    ]
)
# Partitioning by ``window_day`` (the window's start date) lets a run read only its own partition.
RUNS_SCHEMA = StructType(
    [
        *columns(
            request_id=LongType(),
            window_start=TimestampNTZType(),
            window_end=TimestampNTZType(),
        ),
        *RECORD_SCHEMA,
        *columns(window_day=DateType()),
    ]
)


def load_intervals(
    feed: Feed,
    table: Table,
    quarantine: Table,
    window: TimeWindow,
    length: timedelta = DEFAULT_INTERVAL,
    retrier: Retrier | None = None,
    intervals_per_write: int = INTERVALS_PER_WRITE,
) -> None:
    """Load each interval's distinct valid records, tagged with the interval's bounds.

    Each interval overwrites the existing intervals it contains. If one exhausts its retries, the
    error identifies it and all earlier intervals are already loaded; see ``run_intervals``.

    Raises:
        ValueError: before any write, if an existing interval is only partly covered by a new one.
            Overwriting it would lose rows, and keeping it would create duplicates.
    """
    start, end = map(col, INTERVAL_COLUMNS)

    def get_interval_bounds(ts: Column) -> list[Column]:
        lower = window.interval_start(ts, length)
        return [
            lower,
            least(
                lower + interval_literal(length), timestamp_literal(window.end)
            ).alias("interval_end"),
        ]

    def load(batch_start: datetime, batch_end: datetime) -> None:
        batch_window = TimeWindow(batch_start, batch_end)
        batch_feed = feed.within(batch_window)
        observed_df, skew_observation = observe_hot_keys(
            batch_feed.raw, RAW_FIELD_NAMES
        )
        with stage(Feed(observed_df).rejects()) as rejects:
            append_missing(quarantine, rejects.rows)
        records = batch_feed.records(*get_interval_bounds(col("event_ts")))
        if skew_observation.get["is_hot"]:
            # With hot keys, map-side deduplication is worth the extra shuffle.
            records = records.distinct()
        deduplicated = _deduplicate_by_interval(records, batch_window.count(length))
        table.replace_where(batch_window.holds(start), deduplicated, grouped=True)
        logger.info("loaded %s into %s", batch_window, table.name)

    if not window.count(length):
        return
    overlapping = table.read().where(
        (start < timestamp_literal(window.end))
        & (end > timestamp_literal(window.start))
    )
    crosses_boundary = (start < timestamp_literal(window.start)) | (
        end > get_interval_bounds(start)[1]
    )
    if conflict := overlapping.where(crosses_boundary).select(INTERVAL_COLUMNS).first():
        raise ValueError(
            f"{table.name} holds {TimeWindow(*conflict)}, which {window} would cut"
        )
    run_intervals(
        load, window, length, retrier=retrier, intervals_per_call=intervals_per_write
    )


def _deduplicate_by_interval(records: DataFrame, n_intervals: int) -> DataFrame:
    """Deduplicate records and cluster them by interval for writing, in a single shuffle.

    With fewer intervals, each is split into more hash buckets to maintain parallelism.
    """
    n_buckets = ceil(get_slice_count(records.sparkSession) / n_intervals)
    bucketed = records.withColumn(
        "_bucket", pmod(xxhash64(*FIELD_NAMES), lit(n_buckets))
    )
    deduplicated = bucketed.repartition("interval_start", "_bucket").distinct()
    return deduplicated.drop("_bucket").sortWithinPartitions("interval_start")


def load_runs(
    feed: Feed,
    runs: DataFrame,
    table: Table,
    quarantine: Table | None = None,
    retrier: Retrier | None = None,
) -> None:
    """Append the distinct valid records in each run's window.

    ``runs`` has the columns ``request_id``, ``window_start`` and ``window_end``. Overlapping runs
    each append their own copy. A rerun appends only its missing rows, so it completes a partial
    write without creating duplicates.
    """

    def load() -> None:
        with TimeRanges(runs, "window_start", "window_end") as windows:
            _quarantine_rejects(
                Feed(windows.join(feed.raw, "event_ts", "left_semi")), quarantine
            )
            records = windows.join(feed.records("event_ts"), "event_ts")
            with_window_day = records.withColumn("window_day", to_date("window_start"))
            append_missing(table, with_window_day.select(RUNS_SCHEMA.names).distinct())

    (retrier or Retrier(max_retries=3)).run(load, f"the scheduled runs of {table.name}")


def load_last_hours(
    feed: Feed,
    table: Table,
    request_id: int,
    trigger_time: datetime,
    quarantine: Table | None = None,
    retrier: Retrier | None = None,
    zone: str = LOCAL_ZONE,
) -> None:
    """Load the four hours of local time ending at ``trigger_time`` as one scheduled run."""
    window = scheduled_window(trigger_time, zone)
    run_df = table.spark.range(request_id, request_id + 1, numPartitions=1).select(
        col("id").alias("request_id"),
        timestamp_literal(window.start).alias("window_start"),
        timestamp_literal(window.end).alias("window_end"),
    )
    load_runs(feed, run_df, table, quarantine, retrier)


def reload_steps(
    feed: Feed,
    table: Table,
    windows: Iterable[TimeWindow],
    first_step_at: datetime,
    quarantine: Table | None = None,
) -> None:
    """Overwrite the steps in ``windows`` from the feed, clearing steps it no longer contains."""
    in_windows = is_in_numbers(
        "step", (step for window in windows for step in window.steps(first_step_at))
    )
    _quarantine_rejects(feed.where_step(in_windows | isnull("step")), quarantine)
    table.replace_where(in_windows, feed.where_step(in_windows).records().distinct())


def resume_load(
    feed: Feed,
    attempts: DataFrame,
    table: VersionedTable,
    quarantine: Table,
    window: TimeWindow,
    first_step_at: datetime,
    length: timedelta = DEFAULT_INTERVAL,
    intervals_per_write: int = INTERVALS_PER_WRITE,
) -> None:
    """Resume an interrupted load by reloading every interval not known to be finished.

    An interval is finished if the ``attempts`` log has a success with exactly its bounds, or if
    this job has checkpointed it in the table. The checkpoint is committed atomically with the rows.
    """
    succeeded = window.intervals(table.spark, length).join(
        get_successful_attempts(attempts), INTERVAL_COLUMNS, "left_semi"
    )
    finished = {str(TimeWindow(*bounds)) for bounds in succeeded.collect()}
    finished.update(table.version().progress.get("finished_intervals", ()))
    pending = [
        interval for interval in window.split(length) if str(interval) not in finished
    ]
    logger.info(
        "%d of %d intervals are left to load", len(pending), window.count(length)
    )
    for intervals in batched(pending, intervals_per_write):
        with table.transaction("resume") as progress:
            reload_steps(feed, table, intervals, first_step_at, quarantine)
            progress.setdefault("finished_intervals", []).extend(map(str, intervals))


def load_newer_steps(
    feed: Feed,
    table: Table,
    last_step: int,
    load_time: datetime,
    quarantine: Table | None = None,
) -> WriteReport:
    """Append steps above the high-water mark through ``last_step``, stamped with ``load_time``."""
    (high_water_mark,) = table.read().agg(coalesce(F.max("step"), lit(0))).first()
    is_newer = (col("step") > high_water_mark) & (col("step") <= last_step)
    _quarantine_rejects(feed.where_step(is_newer | isnull("step")), quarantine)
    records = feed.where_step(is_newer).records(
        timestamp_literal(load_time).alias("created_ts")
    )
    return append_if_any(table, records)


def catch_up(feed: Feed, attempts: DataFrame, table: Table, quarantine: Table) -> int:
    """Load records missed by the successful ``attempts`` and return the number of rows added.

    A missed record may already be in the table, from a resend or a partially failed attempt. It is
    appended only if no existing row matches it on all ten fields.
    """
    with LoadHistory(attempts) as history:
        missed = Feed(history.unseen(feed.raw))
        _quarantine_rejects(missed, quarantine)
        return append_missing(table, missed.records().distinct())


def _quarantine_rejects(feed: Feed, quarantine: Table | None) -> None:
    if quarantine:
        append_missing(quarantine, feed.rejects())
