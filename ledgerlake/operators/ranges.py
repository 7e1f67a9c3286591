"""Cluster files by step or time, and build range filters for data skipping."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampNTZType

from ledgerlake.functions.names import quoted
from ledgerlake.functions.wall_clock import STEPS_PER_DAY

RANGE_FILTER_TYPES = IntegralType | DateType | TimestampNTZType
_MAX_VALUES = 10_000
_MAX_RANGES = 16
_MAX_TRACKED_VALUES = 4 * _MAX_VALUES


def cluster_rows(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by day and sort each partition. Small days share a task; large days are split."""
    is_step = isinstance(df.schema[column].dataType, IntegralType)
    name = quoted(column)
    day = expr(f"ceil({name} / {STEPS_PER_DAY})" if is_step else f"date({name})")
    rebalanced_df = df.withColumn("_day", day).hint("rebalance", "_day")
    return rebalanced_df.drop("_day").sortWithinPartitions(name)


def tally(field: StructField) -> Column:
    """Return a bounded-size top-k aggregate that counts each integer or day in the column."""
    return expr(
        f"approx_top_k({_range_value_sql(field)}, {_MAX_VALUES}, {_MAX_TRACKED_VALUES})"
    )


def get_exact_sketch_values(
    counts: list[Row] | None, n_rows: int
) -> set[int | None] | None:
    """Return the values in a ``tally`` result, or None if it is missing or may be incomplete.

    The sketch is exact until it reaches capacity. It then decrements the counts of far more values
    than it reports, so the reported counts no longer sum to ``n_rows``.
    """
    if counts is None or sum(count for _, count in counts) != n_rows:
        return None
    return {value for value, _ in counts}


def build_range_filter(
    df: DataFrame, column: str, distinct_values: set[int | None] | None = None
) -> Column:
    """Build a pushdown filter that covers the integers or days present in ``column``.

    The filter uses a few ranges that exclude the widest gaps, so an outlier doesn't force a full
    scan. ``df`` is read only if ``distinct_values`` is not provided.
    """
    data_type = df.schema[column].dataType
    name = quoted(column)
    is_integral = isinstance(data_type, IntegralType)
    values_df = df.selectExpr(f"{_range_value_sql(df.schema[column])} AS value")
    if distinct_values is None:
        distinct_values = {
            value for (value,) in values_df.distinct().take(_MAX_VALUES + 1)
        }
    if len(distinct_values) > _MAX_VALUES:
        bounds = list(values_df.selectExpr("min(value)", "max(value)").first())
        has_null = True
    else:
        sorted_values = sorted(distinct_values - {None})
        has_null = None in distinct_values
        gaps = [
            (before, after)
            for before, after in pairwise(sorted_values)
            if after - before > 1
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = sorted(
            [*sorted_values[:1], *sum(widest_gaps, ()), *sorted_values[-1:]]
        )

    def build_range_sql(low: int, high: int) -> str:
        if is_integral:
            return f"{name} >= {low}L AND {name} <= {high}L"
        day_start_sql = f"cast(date_from_unix_date({{}}) AS {data_type.simpleString()})"
        return f"{name} >= {day_start_sql.format(low)} AND {name} < {day_start_sql.format(high + 1)}"

    predicates = map(build_range_sql, bounds[::2], bounds[1::2])
    return expr(" OR ".join([*predicates, f"{name} IS NULL" if has_null else "false"]))


def _range_value_sql(field: StructField) -> str:
    name = quoted(field.name)
    return (
        name if isinstance(field.dataType, IntegralType) else f"unix_date(date({name}))"
    )
