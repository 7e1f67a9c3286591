"""Compute write batch sizes and assign records to batches."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
)

from ledgerlake.functions.names import quoted
from ledgerlake.operators.ordered import with_row_number

_MEBIBYTE = 1024 * 1024

# Target 15 MiB per batch, clamped to between 1,000 and 200,000 records.
TARGET_BATCH_BYTES = 15 * _MEBIBYTE
MIN_BATCH_ROWS = 1_000
MAX_BATCH_ROWS = 200_000


class BatchPlan(NamedTuple):
    """The batching plan for one write. Each output file has at most ``batch_size`` rows."""

    n_records: int
    record_size: int
    batch_size: int
    total_batches: int

    @classmethod
    def of(
        cls,
        n_records: int,
        size_estimates: Sequence[int],
        batch_rows: int | None = None,
    ) -> Self:
        """Build a plan from ``estimate_batch_size`` output; ``batch_rows`` overrides batch size."""
        record_size, estimated_batch_size = size_estimates
        rows_per_batch = batch_rows or estimated_batch_size
        return cls(
            n_records, record_size, rows_per_batch, ceil(n_records / rows_per_batch)
        )


def estimate_batch_size(fields: Sequence[str]) -> Column:
    """Return ``[record_size, batch_size]``, measuring each field as the text ``name=value, ``."""
    length_sql = " + ".join(
        f"length(coalesce(string({quoted(name)}), 'null'))" for name in fields
    )
    record_size = expr(length_sql) + sum(len(f"{name}=, ") for name in fields)
    return array(record_size, batch_size(record_size))


def batch_size(record_size: Column) -> Column:
    """Return the number of records per batch for the given record size."""
    target_rows = floor(TARGET_BATCH_BYTES / greatest(record_size, lit(1)))
    return least(greatest(target_rows, lit(MIN_BATCH_ROWS)), lit(MAX_BATCH_ROWS)).cast(
        "int"
    )


def plan_batches(
    df: DataFrame, group_by: str, order_by: str, record_text: Column
) -> DataFrame:
    """Size the batches of each group from the length of its first row's ``record_text``."""
    sizes_df = df.groupBy(group_by).agg(
        count("*").alias("n_records"),
        min_by(length(record_text), order_by).alias("record_size"),
    )
    return sizes_df.withColumn("batch_size", batch_size(col("record_size"))).selectExpr(
        "*",
        "(n_records + batch_size - 1) div batch_size AS total_batches",
        f"double(n_records) * record_size / {_MEBIBYTE} AS size_mb",
    )


def assign_batches(
    df: DataFrame, order_by: Sequence[str], rows_per_batch: int
) -> DataFrame:
    """Add 1-based ``batch_no`` and ``batch_position``. Only the last batch may be partial."""
    return with_row_number(df, order_by, "_number").selectExpr(
        "* EXCEPT (_number)",
        f"(_number - 1) div {int(rows_per_batch)} + 1 AS batch_no",
        f"int((_number - 1) % {int(rows_per_batch)} + 1) AS batch_position",
    )
