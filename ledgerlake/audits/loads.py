"""Audit interval loads for coverage, retries, and late, missed or duplicate records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    substring_index,
    when,
)

from ledgerlake.functions.amounts import finite_or_null, total
from ledgerlake.functions.wall_clock import (
    timestamp_literal,
    interval_literal,
    micros_between,
    period_start,
)
from ledgerlake.jobs.retries import LOG_EVERY
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.operators.shape import SchemaCaster
from ledgerlake.operators.time_ranges import TimeRanges
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, TimeWindow
from ledgerlake.schema import FIELD_NAMES
from ledgerlake.sources.attempts import LoadHistory
from ledgerlake.sources.feed import Feed


def audit_intervals(
    feed: Feed, window: TimeWindow, interval_length: timedelta = DEFAULT_INTERVAL
) -> DataFrame:
    """Count rejected, duplicate and loaded records per interval, including empty intervals."""
    interval_start = window.interval_start(col("event_ts"), interval_length)
    fetched = SchemaCaster(feed.within(window).raw).all(interval_start)
    record_counts = fetched.groupBy("interval_start", "is_bad", *FIELD_NAMES).count()
    interval_stats = record_counts.groupBy("interval_start").agg(
        expr("sum(count) AS n_fetched"),
        expr("sum(count) FILTER (WHERE is_bad) AS n_rejected"),
        expr("sum(count - 1) FILTER (WHERE NOT is_bad) AS n_duplicates"),
        expr("count_if(NOT is_bad) AS n_loaded"),
        total(when(~col("is_bad"), finite_or_null("amount"))).alias("total_amount"),
    )
    intervals = window.intervals(feed.raw.sparkSession, interval_length)
    return intervals.join(interval_stats, "interval_start", "left").fillna(0)


def report_retries(attempts: DataFrame) -> DataFrame:
    """Report the attempt, error and logged error counts and the state for each run and interval.

    The state is 'done' if any attempt succeeded, 'stopped' if the last attempt never finished, and
    'failing' otherwise. ``last_error`` is the first line of the last error.
    """
    run_window = Window.partitionBy("run_id").orderBy("attempt_id")
    numbered_attempts = attempts.withColumn(
        "is_error", expr("outcome <=> 'error'")
    ).withColumns(
        {
            "error_no": count_if("is_error").over(run_window),
            "error_text": substring_index("error_text", "\n", 1),
        }
    )
    state = (
        when(bool_or(col("outcome") == "ok"), "done")
        .when(max_by("outcome", "attempt_id").isNull(), "stopped")
        .otherwise("failing")
    )
    return numbered_attempts.groupBy("run_id", "interval_start", "interval_end").agg(
        count("*").alias("n_attempts"),
        count_if("is_error").alias("n_errors"),
        expr(f"count_if(is_error AND error_no % {LOG_EVERY} = 0) AS n_logged"),
        state.alias("state"),
        expr("max_by(error_text, attempt_id) FILTER (WHERE is_error) AS last_error"),
    )


def compute_load_coverage(
    loads: DataFrame, feed: Feed, window: TimeWindow
) -> DataFrame:
    """Split the window into spans by load count: 0 marks a gap, 2 or more an overlap.

    ``loads`` has two columns, the start and end of each load. Only the distinct boundaries within
    the window are sorted. The feed is only used to count records in the resulting spans.
    """
    start_col, end_col = loads.columns
    clipped_loads = loads.select(
        greatest(start_col, timestamp_literal(window.start)).alias("first"),
        least(end_col, timestamp_literal(window.end)).alias("last"),
    )
    deltas = clipped_loads.where("first < last").selectExpr(
        "stack(2, first, 1, last, -1)"
    )
    initial_boundary = loads.sparkSession.range(1, numPartitions=1).select(
        timestamp_literal(window.start), lit(0)
    )
    span_starts = (
        deltas.union(initial_boundary)
        .toDF("span_start", "change")
        .where(window.holds(col("span_start")))
        .groupBy("span_start")
        .agg(F.sum("change").alias("change"))
        .where(
            (col("change") != 0)
            | (col("span_start") == timestamp_literal(window.start))
        )
    )
    span_window = Window.orderBy("span_start")
    spans = span_starts.select(
        "span_start",
        coalesce(
            lead("span_start").over(span_window), timestamp_literal(window.end)
        ).alias("span_end"),
        F.sum("change").over(span_window).alias("times_loaded"),
    )
    return TimeRanges(spans, "span_start", "span_end").count(feed.raw, "event_ts")


def find_missed_records(feed: Feed, attempts: DataFrame) -> DataFrame:
    """Return records no successful attempt fetched, labelled 'no_time', 'late' or 'not_covered'."""
    history = LoadHistory(attempts)
    records = feed.raw.select("record_no", "event_ts", "received_ts")
    late_records = history.unseen(history.covered(records)).withColumn(
        "reason", lit("late")
    )
    reason = when(col("event_ts").isNull(), "no_time").otherwise("not_covered")
    return late_records.union(history.not_covered(records).withColumn("reason", reason))


def report_lateness(
    feed: Feed, interval_length: timedelta = DEFAULT_INTERVAL
) -> DataFrame:
    """Report each interval's arrival delays and the number of records received after it ended."""
    event_ts = col("event_ts")
    received_ts = col("received_ts")
    interval_end = col("interval_start") + interval_literal(interval_length)
    delays = (
        feed.raw.where(event_ts.isNotNull())
        .withColumn("interval_start", period_start(event_ts, interval_length))
        .withColumn("delay", micros_between(event_ts, received_ts) / 1e6)
    )
    percentiles = {"p95_delay_seconds": 95, "max_delay_seconds": 100}
    late_conditions = {
        "n_late": received_ts >= interval_end,
        "n_day_late": received_ts >= interval_end + interval_literal(timedelta(days=1)),
    }
    summary = exact_quantiles(
        delays, ["interval_start"], "delay", percentiles, **late_conditions
    )
    return summary.withColumnRenamed("n_rows", "n_records")


def reconcile(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Count missing, unexpected and duplicate lake records per step, relative to the source.

    Both sides are counted in one aggregation, which avoids the skew of a join on hot keys.
    """
    combined = source.select(*FIELD_NAMES, lit(True).alias("is_source")).union(
        lake.select(*FIELD_NAMES, lit(False))
    )
    record_counts = combined.groupBy(*FIELD_NAMES).agg(
        expr("bool_or(is_source) AS in_source"),
        expr("count_if(NOT is_source) AS n_stored"),
    )
    return record_counts.groupBy("step").agg(
        expr("count_if(in_source) AS n_source"),
        expr("sum(n_stored) AS n_lake"),
        expr("count_if(n_stored = 0) AS n_missing"),
        expr("count_if(NOT in_source) AS n_unexpected"),
        expr("sum(greatest(n_stored - 1, 0)) AS n_extra_copies"),
    )
