"""A many-to-many block join that bounds the number of row pairs per key in each task.

Adaptive query execution detects skew by input size, so it misses keys with few input rows but a
very large output. This join splits both sides of such keys into blocks and joins each pair of
blocks separately.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlake.functions.names import quoted
from ledgerlake.operators.ordered import get_slice_count
from ledgerlake.staging import StagedResult, stage


@contextmanager
def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_block: int
) -> Iterator[DataFrame]:
    """Yield the complete inner join, which is valid only inside the ``with`` statement.

    Identical rows on the same side are assigned to the same block.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"ceil(count_if(is_left) / {rows_per_block}) AS _n_left"),
        expr(f"ceil(count_if(NOT is_left) / {rows_per_block}) AS _n_right"),
    )
    with stage(block_counts.where("_n_left * _n_right > 1")) as hot_keys:
        if not hot_keys.n_rows:
            yield left.join(right, list(keys))
            return
        block_keys = [*keys, "_left", "_right"]
        # An explicit partition count stops Spark from coalescing the small partitions.
        left, right = (
            _replicate_to_blocks(df, hot_keys, keys, side, other_side).repartition(
                get_slice_count(df.sparkSession), *block_keys
            )
            for df, side, other_side in (
                (left, "left", "right"),
                (right, "right", "left"),
            )
        )
        yield left.join(right.hint("merge"), block_keys).drop("_left", "_right")


def _replicate_to_blocks(
    df: DataFrame,
    hot_keys: StagedResult,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash each row to one block of ``side`` and replicate it for every block of ``other_side``."""
    row_hash_sql = f"xxhash64({', '.join(map(quoted, df.columns))})"
    return hot_keys.join_to(df, *keys, how="left").selectExpr(
        *map(quoted, df.columns),
        f"pmod({row_hash_sql}, coalesce(_n_{side}, 1)) AS _{side}",
        f"explode(sequence(0, coalesce(_n_{other_side}, 1) - 1)) AS _{other_side}",
    )
