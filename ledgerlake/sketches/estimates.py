"""Approximate distinct counts and quantiles using Spark's built-in sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from ledgerlake.functions.amounts import is_finite
from ledgerlake.functions.wall_clock import day_no

# 2**14 registers: at most 16 KiB per sketch, and a standard error below 1%.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def sketch_daily_origins(transactions: DataFrame) -> DataFrame:
    """Compute each day's exact ``n_rows`` and a HyperLogLog sketch of its ``origins``."""
    # Hash the IDs first, because the sketch ignores empty strings.
    origins_sketch = hll_sketch_agg(xxhash64("origin_id"), _HLL_LOG_REGISTERS)
    return (
        transactions.dropna(subset=["step", "origin_id"])
        .groupBy(day_no(col("step")).alias("day_no"))
        .agg(count("*").alias("n_rows"), origins_sketch.alias("origins"))
    )


def estimate_active_origins(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct origins using only the daily sketches."""
    exploded = sketches.selectExpr(
        "*", "explode(sequence(day_no, day_no + 6)) AS last_day"
    )
    last_day_filter = "FILTER (WHERE day_no = last_day)"
    rolling_estimates = exploded.groupBy("last_day").agg(
        expr(f"max(n_rows) {last_day_filter} AS n_rows"),
        expr(f"max(hll_sketch_estimate(origins)) {last_day_filter} AS origins_1d"),
        expr("hll_sketch_estimate(hll_union_agg(origins)) AS origins_7d"),
    )
    return rolling_estimates.where("n_rows IS NOT NULL").withColumnRenamed(
        "last_day", "day_no"
    )


def daily_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts by day and type, with at most 0.1% rank error."""
    quantiles = percentile_approx("amount", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        transactions.where(is_finite("amount"))
        .groupBy(day_no(col("step")).alias("day_no"), "type")
        .agg(count("*").alias("n_rows"), quantiles.alias("p"))
        .selectExpr(
            "day_no", "type", "n_rows", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
        )
    )
