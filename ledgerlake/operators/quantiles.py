"""Exact quantiles per group, for groups of any size.

A quantile is the smallest value with at least the given percentage of the group's rows at or below
it (nearest rank). Spark's built-in exact percentiles hold a whole group in one task's memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    row_number,
    struct,
)

from ledgerlake.operators.frequent import HotKeys
from ledgerlake.operators.ordered import SLICE_COLUMN, RangeSlicer
from ledgerlake.staging import stage


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    **count_conditions: Column,
) -> DataFrame:
    """Compute ``n_rows`` and the named quantiles of ``value`` per key. Values must be finite.

    A histogram over value slices locates the slice that contains each target rank. Only the
    distinct values in those slices are then sorted. Each of ``count_conditions`` adds a column
    that counts the rows satisfying it, computed as part of the histogram.
    """
    flags = (condition.alias(name) for name, condition in count_conditions.items())
    sliced_df = RangeSlicer(rows, [value]).assign(
        rows.select(struct(*keys).alias("_key"), value, *flags)
    )
    ranks = {
        name: f"(n_rows * {percent} + 99) div 100" for name, percent in percents.items()
    }

    key_window = Window.partitionBy("_key")
    histogram = sliced_df.groupBy("_key", SLICE_COLUMN).agg(
        count("*").alias("_n"),
        *(count_if(name).alias(name) for name in count_conditions),
    )
    histogram = histogram.withColumns(
        {
            "_n_before": F.sum("_n").over(key_window.orderBy(SLICE_COLUMN)) - col("_n"),
            "n_rows": F.sum("_n").over(key_window),
            **{name: F.sum(name).over(key_window) for name in count_conditions},
        }
    )
    contains_rank = " OR ".join(
        f"{rank} - _n_before BETWEEN 1 AND _n" for rank in ranks.values()
    )
    target_slices = stage(histogram.where(contains_rank).drop("_n"))

    value_counts = (
        target_slices.join_to(sliced_df.drop(*count_conditions), "_key", SLICE_COLUMN)
        .select("_key.*", value, "n_rows", *count_conditions, "_n_before")
        .groupBy(*keys, "n_rows", *count_conditions, "_n_before", value)
        .agg(count("*").alias("_n"))
    )
    slice_window = Window.partitionBy(*keys, "_n_before").orderBy(value)
    ranked_df = value_counts.withColumn(
        "_rank", col("_n_before") + F.sum("_n").over(slice_window)
    )
    return ranked_df.groupBy(*keys, "n_rows", *count_conditions).agg(
        *(
            expr(f"min({value}) FILTER (WHERE _rank >= {rank})").alias(name)
            for name, rank in ranks.items()
        )
    )


def with_quantile(
    rows: DataFrame, key: str, value: str, output_column: str, percent: int
) -> DataFrame:
    """Add the per-key ``n_rows`` and quantile of ``value`` to each row. The key must not be null.

    Designed for many, mostly small groups, where a single window is most efficient. Only hot keys
    use the more expensive ``exact_quantiles``. They are detected with a fixed-size sketch, which
    also bounds the size of the broadcast.
    """
    hot_keys = HotKeys(rows, [key])
    is_hot = hot_keys.include_row()

    key_window = Window.partitionBy(key)
    ranked_df = rows.where(~is_hot).withColumns(
        {
            "_rank": row_number().over(key_window.orderBy(value)),
            "n_rows": count("*").over(key_window),
        }
    )
    value_at_rank = expr(
        f"IF(_rank = (n_rows * {percent} + 99) div 100, {value}, NULL)"
    )
    non_hot_df = ranked_df.withColumn(
        output_column, F.max(value_at_rank).over(key_window)
    ).drop("_rank")
    if not hot_keys:
        return non_hot_df
    hot_df = rows.where(is_hot)
    quantiles = exact_quantiles(hot_df, [key], value, {output_column: percent})
    return non_hot_df.unionByName(hot_df.join(broadcast(quantiles), key))
