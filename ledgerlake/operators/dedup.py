"""Exact and key-based deduplication. Null equals null, NaN equals NaN and -0 equals 0.

All deduplication uses aggregations, so each task reduces the duplicates of a hot record or key to
one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from ledgerlake.functions.names import quoted


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences in ``n_copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("n_copies"))


def position(order_by: Sequence[str]) -> Column:
    """Combine the ordering columns into one sort key. Null sorts lowest and NaN highest."""
    return struct(*map(quoted, order_by))


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    DataFrames are unordered, so the caller must supply an ordering; ties are broken arbitrarily.
    ``aggregates`` are computed over all rows of the key and added as columns.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        max_by(struct(*map(quoted, non_key_columns)), position(order_by)).alias(
            "_last"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    select_exprs = (
        quoted(name) if name in keys else f"_last.{quoted(name)}" for name in df.columns
    )
    return latest_df.selectExpr(*select_exprs, *aggregates)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the duplicates that an append and a merge would remove, one row per ``write_mode``.

    An append removes exact duplicates. A merge also deduplicates by key.
    """
    per_key = (
        deduplicate_with_counts(df)
        .groupBy(*map(quoted, keys))
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_records"))
    )
    counts = per_key.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_in",
        "coalesce(sum(n_records), 0) AS n_records",
        "count(*) AS n_keys",
    )
    per_mode = counts.selectExpr(
        "*", "stack(2, 'append', n_records, 'merge', n_keys) AS (write_mode, n_out)"
    )
    return per_mode.selectExpr(
        "write_mode",
        "n_in",
        "n_in - n_records AS n_exact_dups",
        "n_records - n_out AS n_key_dups",
        "n_out",
    )
