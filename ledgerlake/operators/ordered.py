"""Ordered window operations for groups too large for one task.

A regular window sorts a whole group in a single task. Here rows are first range-partitioned into
slices of similar size. Windows run within each slice, and only one or two rows per slice are
combined afterwards. Slice boundaries come from approximate quantiles, which affect load balance
but never the result.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, chain

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from ledgerlake.functions.amounts import INFINITY
from ledgerlake.functions.names import is_in_numbers

SLICE_COLUMN = "_slice"
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 200
_MAX_EXACT_DOUBLE_INT = 2**53
# A key is worth splitting if this many keys of its size would exceed one slice.
_LARGE_KEYS_PER_SLICE = 4
_TRACKED_PER_LARGE_KEY = 10


def get_slice_count(spark: SparkSession) -> int:
    """Return a slice count large enough to use all of the session's shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)


class RangeSlicer:
    """Splits a sort order into contiguous ranges with similar row counts in ``like``.

    The ordering columns must be non-null numbers or wall-clock timestamps. When many rows tie in
    one column, the next column splits them. ``like`` only needs roughly the same distribution as
    the rows to be sliced, so a raw table can stand in for an expensive DataFrame derived from it.

    ``keys`` are grouping key expressions over ``like``. If given, the pass that computes the
    boundaries also detects the keys that are large enough to need splitting.
    """

    def __init__(
        self, like: DataFrame, order_by: Sequence[str], keys: Sequence[Column] = ()
    ):
        self._count = get_slice_count(like.sparkSession)
        types = dict(like.dtypes)
        self._numbers = [_to_double_sql(name, types[name]) for name in order_by]
        probabilities = ", ".join(f"{k / self._count}D" for k in range(1, self._count))
        # Sample first: estimating boundaries from all rows needs a large sketch from every task.
        fraction = min(1.0, _SAMPLES_PER_SLICE * self._count / max(like.count(), 1))
        quantiles = (
            expr(
                f"percentile_approx({value_sql}, array({probabilities}), {4 * self._count})"
            )
            for value_sql in self._numbers
        )
        n_keys = _LARGE_KEYS_PER_SLICE * self._count
        top_k_args = lit(n_keys), lit(_TRACKED_PER_LARGE_KEY * n_keys)
        sketches = array(
            *(call_function("approx_top_k", xxhash64(k), *top_k_args) for k in keys)
        )
        sample_df = like.sample(fraction, seed=0)
        n_samples, top_keys, *boundaries = sample_df.agg(
            count("*"), sketches, *quantiles
        ).first()
        self._cuts = [
            Counter(column_boundaries or [0.0]) for column_boundaries in boundaries
        ]
        self._large_keys = {
            key_hash for key_hash, n in chain(*top_keys) if n * n_keys >= n_samples
        }

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` ID column that is non-decreasing in the sort order."""
        slice_id = lit(0).cast("long")
        is_tied = lit(True)
        for value_sql, boundaries in zip(self._numbers, self._cuts, strict=True):
            bucketizer = Bucketizer(
                splits=[-INFINITY, *sorted(boundaries), INFINITY],
                inputCol="_value",
                outputCol="_bucket",
            )
            df = bucketizer.transform(df.withColumn("_value", expr(value_sql)))
            # A heavily repeated value is its bucket's lower bound, so the other rows sort after it.
            bucket_id = when(is_tied, col("_bucket").cast("long")).otherwise(
                self._count
            )
            repeated_values = [
                value
                for value, n in boundaries.items()
                if n > 1 and abs(value) < _MAX_EXACT_DOUBLE_INT
            ]
            df = df.withColumns(
                {
                    SLICE_COLUMN: slice_id * (self._count + 1) + bucket_id,
                    "_is_tied": is_tied & col("_value").isin(repeated_values),
                }
            ).drop("_value", "_bucket")
            if not repeated_values:
                break
            slice_id = col(SLICE_COLUMN)
            is_tied = col("_is_tied")
        return df.drop("_is_tied")

    def assign_if_large(self, df: DataFrame, key: str) -> DataFrame:
        """Assign slices to large keys only. Small keys stay unsplit, with a null ``_slice``."""
        is_large = is_in_numbers(f"xxhash64({key})", self._large_keys)
        return self.assign(df).withColumn(
            SLICE_COLUMN, when(is_large, col(SLICE_COLUMN))
        )


def _to_double_sql(column_sql: str, type_name: str) -> str:
    """Build SQL for a non-decreasing conversion to double. Adding zero normalizes -0 to 0."""
    if type_name == "timestamp_ntz":
        column_sql = f"({column_sql} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
    return f"double({column_sql}) + 0D"


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, without a single-partition shuffle."""
    sliced_df = RangeSlicer(df, order_by).assign(df)
    slice_sizes = dict(sorted(sliced_df.groupBy(SLICE_COLUMN).count().collect()))
    offsets = zip(
        slice_sizes, accumulate(slice_sizes.values(), initial=0), strict=False
    )
    values_sql = (
        ", ".join(f"({slice_id}L, {offset}L)" for slice_id, offset in offsets)
        or "(0L, 0L)"
    )
    offsets_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS offsets({SLICE_COLUMN}, _rows_before)"
    )
    slice_row_number = row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        sliced_df.withColumn(output_column, slice_row_number)
        .join(broadcast(offsets_df), SLICE_COLUMN)
        .withColumn(output_column, col("_rows_before") + col(output_column))
        .drop(SLICE_COLUMN, "_rows_before")
    )


def with_previous_row(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the ``columns`` of the key's preceding row, or null.

    The input must already be sliced by ``order_by``, with no ties within a key. The first row of a
    slice gets its predecessor from a second window, which groups only the first and last rows of
    the key's slices. A key with a null slice is unsplit and needs only the first window.

    ``where`` filters the result and may reference ``previous``. Rows that fail it are dropped
    before the second window, unless they are the first or last row of a slice.
    """
    predicate = lit(True) if where is None else where
    current = struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    lagged_df = sliced_df.withColumns(
        {
            "previous": lag(current).over(slice_window),
            "_next_slice": lead(SLICE_COLUMN).over(slice_window),
        }
    )
    interior_slice_id = when(col("previous").isNotNull(), col("_next_slice"))
    boundary_window = Window.partitionBy(*keys, interior_slice_id).orderBy(*order_by)
    previous = coalesce("previous", lag(current).over(boundary_window))
    is_boundary_row = isnotnull(SLICE_COLUMN) & interior_slice_id.isNull()
    candidates = lagged_df.where(is_boundary_row | predicate)
    return (
        candidates.withColumn("previous", previous)
        .where(predicate)
        .drop(SLICE_COLUMN, "_next_slice")
    )
