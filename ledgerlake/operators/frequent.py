"""Detect frequent values and hot keys in a single pass, without shuffling the input rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, spark_partition_id

from ledgerlake.functions.names import is_in_numbers, quoted
from ledgerlake.operators.ordered import get_slice_count

# This sketch size keeps the count error below 0.03% of the total count.
_MAX_TRACKED_VALUES = 10_000
# This sketch size guarantees detection of a key that has 0.4% of the rows.
_MAX_OBSERVED_VALUES = 1_000
_SKETCH_MERGE_GROUPS = 1024
_MIN_HOT_ROWS = 10
# A hot key's splits are hash-partitioned, so some share a task. Smaller splits even out the load.
_PARTS_PER_SHARE = 4


def find_frequent_values(
    rows: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Return non-null values whose ``n_estimated`` is at least ``min_fraction`` of ``n_total``.

    ``n_total`` is exact. Sketches are merged in two levels, so no single task reads all of them.
    """
    merge_group = pmod(spark_partition_id(), _SKETCH_MERGE_GROUPS)
    sketches = (
        rows.select(value.alias("value"), merge_group.alias("merger"))
        .dropna()
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
            count("*").alias("n_values"),
        )
    )
    # Group by a constant: a global aggregation fails in tasks that have no sketches to combine.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
        F.sum("n_values").alias("n_total"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_VALUES})) AS (value, n_estimated)"
    estimates = merged.selectExpr(top_k_sql, "n_total")
    return estimates.where(col("n_estimated") >= min_fraction * col("n_total"))


def key_hash_sql(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the key columns, cast to their types in ``reference_df``."""
    types = dict(reference_df.dtypes)
    return f"xxhash64({', '.join(f'{quoted(key)}::{types[key]}' for key in keys)})"


def observe_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation whose ``is_hot`` metric reports whether any key is hot.

    The metric is available once the rows are written and needs no extra pass. The write must not
    shuffle, or the metric may be lost.
    """
    top_k_sql = f"approx_top_k(xxhash64({', '.join(map(quoted, keys))}), 1, {_MAX_OBSERVED_VALUES})"
    threshold_sql = (
        f"greatest(count(*) / {get_slice_count(rows.sparkSession)}, {_MIN_HOT_ROWS})"
    )
    observation = Observation()
    return (
        rows.observe(
            observation,
            expr(f"(get({top_k_sql}, 0).count >= {threshold_sql}) IS TRUE AS is_hot"),
        ),
        observation,
    )


class HotKeys:
    """Skewed keys that have more than one task's share of the rows. Falsy if there are none.

    Only key hashes are collected to the driver, and a fixed-size sketch bounds their number.

    Attributes:
        n_parts: Number of splits per hot key, chosen so that even the hottest overloads no task.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._hash = key_hash_sql(rows, keys)
        n_slices = get_slice_count(rows.sparkSession)
        frequent_df = find_frequent_values(rows, expr(self._hash), 1 / n_slices)
        hot_keys = frequent_df.where(col("n_estimated") >= _MIN_HOT_ROWS).collect()
        self._hashes = [key.value for key in hot_keys]
        max_fraction = max(
            (key.n_estimated / key.n_total for key in hot_keys), default=0
        )
        self.n_parts = ceil(max_fraction * n_slices * _PARTS_PER_SHARE)

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def include_row(self) -> Column:
        """Return a predicate for hot-key rows, usable on any DataFrame with the key columns."""
        return is_in_numbers(self._hash, self._hashes)
