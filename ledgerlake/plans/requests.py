"""Validate load requests and expand them into time windows and intervals."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, explode, expr, lit, when

from ledgerlake.functions.wall_clock import interval_literal, period_start
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, TIME_PATTERN, TimeWindow
from ledgerlake.session import LOCAL_ZONE

# Lookback period for scheduled runs.
LOOKBACK = timedelta(hours=4)
_INTERVALS_PER_BLOCK = 10_000


def _parse_timestamp(column_name: str) -> Column:
    text = col(column_name)
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the requests that specify a window, adding a ``refusal`` reason to invalid ones."""
    default_minutes = DEFAULT_INTERVAL // timedelta(minutes=1)
    parsed = requests.where(
        "fetch_start IS NOT NULL OR fetch_end IS NOT NULL"
    ).withColumns(
        {
            "window_start": _parse_timestamp("fetch_start"),
            "window_end": _parse_timestamp("fetch_end"),
            "length": expr(
                f"INTERVAL 60 SECONDS * nvl(interval_minutes, {default_minutes})"
            ),
        }
    )
    rejection_reason = (
        when(col("window_start").isNull(), "malformed_start")
        .when(col("window_end").isNull(), "malformed_end")
        .when(col("interval_minutes") <= 0, "length_not_positive")
    )
    return parsed.withColumn("refusal", rejection_reason)


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a malformed timestamp or non-positive interval, and the reason."""
    rejected = _validate_requests(requests).where("refusal IS NOT NULL")
    return rejected.select(
        "request_id", "fetch_start", "fetch_end", "interval_minutes", "refusal"
    )


def plan_intervals(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per interval, numbered from 1.

    Intervals are generated in blocks, so a very long window never becomes one huge array.
    """
    valid = _validate_requests(requests).where(
        "refusal IS NULL AND window_start < window_end"
    )
    blocks = valid.withColumn(
        "last_index", expr("(window_end - window_start - INTERVAL 1 SECOND) div length")
    ).withColumn(
        "block", expr(f"explode(sequence(0L, last_index, {_INTERVALS_PER_BLOCK}))")
    )
    indexes = expr(
        f"sequence(block, least(block + {_INTERVALS_PER_BLOCK - 1}, last_index))"
    )
    return blocks.withColumn("index", explode(indexes)).selectExpr(
        "request_id",
        "index + 1 AS interval_no",
        "window_start + length * index AS interval_start",
        "least(window_start + length * (index + 1), window_end) AS interval_end",
    )


def scheduled_window(trigger_time: datetime, zone: str = LOCAL_ZONE) -> TimeWindow:
    """Return the four wall-clock hours before ``trigger_time``, which is read as UTC if naive."""
    instant = trigger_time if trigger_time.tzinfo else trigger_time.replace(tzinfo=UTC)
    end = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)
    return TimeWindow(end - LOOKBACK, end)


def scheduled_windows(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return ``request_id``, ``window_start`` and ``window_end`` per scheduled transaction load."""
    local_time = convert_timezone(lit("UTC"), lit(zone), "requested_utc")
    end = period_start(local_time, timedelta(seconds=1))
    return requests.where("kind = 'scheduled' AND method = 'load_transactions'").select(
        "request_id",
        (end - interval_literal(LOOKBACK)).alias("window_start"),
        end.alias("window_end"),
    )
