"""Half-open wall-clock time windows and their split into intervals.

Arithmetic ignores daylight saving time: four hours after 22:00 is always 02:00.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least

from ledgerlake.functions.wall_clock import (
    timestamp_literal,
    interval_literal,
    period_start,
)

DEFAULT_INTERVAL = timedelta(hours=4)
_STEP_DURATION = timedelta(hours=1)

# YYYY-MM-DDTHH:MM:SS, the only timestamp format accepted in job arguments.
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?!24)[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(text: str | None) -> datetime:
    """Parse a timestamp job argument. Raise ``ValueError`` if it is malformed."""
    if text is None or not re.fullmatch(TIME_PATTERN, text):
        raise ValueError(f"{text!r} is not a time written as YYYY-MM-DDTHH:MM:SS")
    return datetime.fromisoformat(text)


@dataclass(frozen=True, order=True)
class TimeWindow:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Self:
        """Parse a window from two job arguments. Raise ``ValueError`` if either is malformed."""
        return cls(parse_time(start), parse_time(end))

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    def count(self, length: timedelta) -> int:
        """Return the number of intervals of this length, or 0 for an empty or reversed window."""
        if length <= timedelta(0):
            raise ValueError(f"the interval length must be above zero, not {length}")
        return max(0, -((self.start - self.end) // length))

    def split(self, length: timedelta = DEFAULT_INTERVAL) -> Iterator[Self]:
        """Split the window into consecutive intervals, truncating the last at the window end."""
        starts = (self.start + index * length for index in range(self.count(length)))
        return (
            type(self)(start, start + min(length, self.end - start)) for start in starts
        )

    def intervals(
        self, spark: SparkSession, length: timedelta = DEFAULT_INTERVAL
    ) -> DataFrame:
        """Return the intervals as a DataFrame of ``interval_start`` and ``interval_end``."""
        start = timestamp_literal(self.start) + interval_literal(length) * col("id")
        return spark.range(self.count(length), numPartitions=1).select(
            start.alias("interval_start"),
            least(start + interval_literal(length), timestamp_literal(self.end)).alias(
                "interval_end"
            ),
        )

    def holds(self, timestamp: Column) -> Column:
        """Return a predicate that is true if the timestamp falls within the window."""
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )

    def interval_start(
        self, timestamp: Column, length: timedelta = DEFAULT_INTERVAL
    ) -> Column:
        """Compute the start of the interval containing the timestamp, without a join."""
        return period_start(timestamp, length, self.start).alias("interval_start")

    def steps(self, first_step_at: datetime) -> range:
        """Return the hourly steps in the window, given the start time of step 1."""
        if (self.start - first_step_at) % _STEP_DURATION or (
            self.end - first_step_at
        ) % _STEP_DURATION:
            raise ValueError(f"{self} doesn't start and end with a whole step")
        return range(
            *(
                (bound - first_step_at) // _STEP_DURATION + 1
                for bound in (self.start, self.end)
            )
        )
