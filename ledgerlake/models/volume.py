"""Forecast record counts per interval from daily and weekly seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, median, pmod

from ledgerlake.functions.wall_clock import period_index
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, TimeWindow
from ledgerlake.sources.feed import Feed
from ledgerlake.staging import stage

_DAY = timedelta(days=1)


def forecast_volume(
    feed: Feed,
    history: TimeWindow,
    ahead: timedelta,
    interval: timedelta = DEFAULT_INTERVAL,
) -> DataFrame:
    """Return ``n_actual`` and ``n_expected`` per interval over the forecast horizon ``ahead``.

    The forecast is the product of the weekday's median total, the time slot's median share of a
    day, and the relative level of the last week of history. Medians make it robust to outages and
    spikes. Only records within ``history`` contribute to the forecast.
    """
    if _DAY % interval:
        raise ValueError(f"a day is no whole number of intervals of {interval}")
    full_window = TimeWindow(history.start, history.end + ahead)
    start = col("interval_start")
    events_df = feed.within(full_window).raw.select(
        full_window.interval_start(col("event_ts"), interval)
    )
    intervals_df = full_window.intervals(feed.raw.sparkSession, interval).select(
        start, lit(0).alias("n")
    )
    day = period_index(start, _DAY, full_window.start)
    counts_df = stage(
        intervals_df.union(events_df.withColumn("n", lit(1)))
        .groupBy(start)
        .agg(F.sum("n").alias("n_actual"))
        .withColumns(
            {
                "day": day,
                "weekday": pmod(day, 7),
                "slot": pmod(
                    period_index(start, interval, full_window.start), _DAY // interval
                ),
            }
        )
    ).rows

    history_df = counts_df.where(history.holds(start))
    daily_totals_df = history_df.groupBy("day", "weekday").agg(
        F.sum("n_actual").alias("n_day")
    )
    weekday_medians_df = daily_totals_df.groupBy("weekday").agg(
        median("n_day").alias("n_typical")
    )
    grouped_by_slot = history_df.join(daily_totals_df, "day").groupBy("slot")
    slot_shares_df = grouped_by_slot.agg(
        expr("median(try_divide(n_actual, n_day)) AS share")
    )
    last_week_df = daily_totals_df.where(col("day") >= history.count(_DAY) - 7).join(
        weekday_medians_df, "weekday"
    )
    level = last_week_df.agg(expr("median(try_divide(n_day, n_typical))")).scalar()

    expected = coalesce(col("n_typical") * col("share") * level, lit(0.0))
    return (
        counts_df.where(~history.holds(start))
        .join(weekday_medians_df, "weekday", "left")
        .join(slot_shares_df, "slot", "left")
        .select(start, "n_actual", expected.alias("n_expected"))
    )
