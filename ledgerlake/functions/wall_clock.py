"""Time-zone-independent arithmetic on wall-clock times (``timestamp_ntz``) and hourly steps.

Several built-in functions, including ``date_trunc`` and ``timestampdiff``, convert through the
session time zone, shifting timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, sequence

STEPS_PER_DAY = 24
EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '0.000001' SECOND * {duration // MICROSECOND}L")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = dividend.cast("long")
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in microseconds."""
    return call_function("div", end - start, interval_literal(MICROSECOND))


def period_index(
    timestamp: Column, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the period containing the timestamp. Period 0 starts at ``origin``."""
    return floor_div(
        micros_between(timestamp_literal(origin), timestamp), duration // MICROSECOND
    )


def period_start(
    timestamp: Column, duration: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the start of the period containing the timestamp."""
    return timestamp_literal(origin) + interval_literal(duration) * period_index(
        timestamp, duration, origin
    )


def day_no(step: Column) -> Column:
    """Return the day number for an hourly step. Steps 1 to 24 map to day 1."""
    return (floor_div(step.cast("long") - 1, STEPS_PER_DAY) + 1).cast("int")


def steps_of_day(day: Column) -> Column:
    """Return an array of the hourly steps in the given day."""
    last_step = day.cast("long") * STEPS_PER_DAY
    return sequence(last_step - (STEPS_PER_DAY - 1), last_step)
