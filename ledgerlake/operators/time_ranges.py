"""Range join of rows to half-open time ranges, implemented as an equi-join on time bins."""

from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, percentile_approx, sequence

from ledgerlake.functions.wall_clock import MICROSECOND, interval_literal, period_index
from ledgerlake.operators.lookup import Lookup
from ledgerlake.staging import stage

_SPARE_BINS = 100_000
_BINS_PER_RANGE = 4


class TimeRanges:
    """Ranges ``start <= time < end`` that may overlap. Empty and reversed ranges are dropped.

    Each range is replicated to every bin it overlaps. The bin width is the median range duration,
    increased if a few very long ranges would otherwise need too many bins.

    As a context manager, it removes the staged ranges on exit.
    """

    def __init__(self, ranges_df: DataFrame, start: str, end: str):
        self._start, self._end = col(start), col(end)
        duration_seconds = (self._end - self._start).cast("long")
        staged = self._staged = stage(
            ranges_df.where(self._start < self._end),
            typical=percentile_approx(duration_seconds, 0.5),
            total=F.sum(duration_seconds.cast("double") + 1),
            earliest=F.min(self._start).cast("string"),
            latest=F.max(self._end).cast("string"),
        )
        self.rows = staged.rows
        self._earliest = lit(staged.metrics["earliest"]).cast("timestamp_ntz")
        self._latest = lit(staged.metrics["latest"]).cast("timestamp_ntz")
        median_seconds = staged.metrics["typical"] or 0
        total_seconds = staged.metrics["total"] or 0
        bin_seconds = max(
            1,
            median_seconds,
            total_seconds // (_SPARE_BINS + _BINS_PER_RANGE * staged.n_rows),
        )
        self._width = timedelta(seconds=bin_seconds)

        first_bin = period_index(self._start, self._width)
        last_bin = period_index(self._end - interval_literal(MICROSECOND), self._width)
        binned_df = self.rows.withColumn("_bin", explode(sequence(first_bin, last_bin)))
        bins_per_range = total_seconds / bin_seconds / max(staged.n_rows, 1) + 2
        self._binned = Lookup(binned_df, staged.n_bytes * bins_per_range)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._staged.discard()

    def spans(self, time_column: str) -> Column:
        """Return a pushdown filter that drops timestamps before or after all of the ranges."""
        return (col(time_column) >= self._earliest) & (col(time_column) < self._latest)

    def join(
        self,
        df: DataFrame,
        time_column: str,
        how: str = "inner",
        also: Column | None = None,
    ) -> DataFrame:
        """Join each row to every range that contains its ``time_column`` and satisfies ``also``."""
        timestamp = col(time_column)
        binned_df = df.withColumn("_bin", period_index(timestamp, self._width))
        left, right, keys = self._binned.sides(binned_df, ["_bin"])
        join_conditions = [
            *(expr(f"timed.{key} = ranges.{key}") for key in keys),
            self.spans(time_column),
            (timestamp >= self._start) & (timestamp < self._end),
            lit(True) if also is None else also,
        ]
        return (
            left.alias("timed")
            .join(right.alias("ranges"), join_conditions, how)
            .drop(*keys)
        )

    def count(self, df: DataFrame, time_column: str, **aggregates: Column) -> DataFrame:
        """Return every range with ``n_records`` and the named aggregates of the rows it contains.

        The ranges must be distinct and contain no nulls.
        """
        totals = (
            self.join(df, time_column)
            .groupBy(*self.rows.columns)
            .agg(
                F.count("*").alias("n_records"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
        )
        return self.rows.join(totals, self.rows.columns, "left").fillna(0, "n_records")
