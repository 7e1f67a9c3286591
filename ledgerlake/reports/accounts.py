"""Account-level activity reports.

Transactions are heavily skewed toward a few accounts. Every window function here therefore runs
on rows pre-aggregated by hour, which bounds each window partition by the number of hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    when,
)

from ledgerlake.functions.amounts import finite_or_null, is_positive, total
from ledgerlake.functions.wall_clock import STEPS_PER_DAY


def account_activity_summary(transactions: DataFrame) -> DataFrame:
    """Summarize each account's sent and received volume, counterparties and fraud count."""
    unpivot_roles = """stack(2, true, origin_id, destination_id, false, destination_id, origin_id)
               AS (is_origin, account_id, other_id)"""
    account_rows = (
        transactions.withColumn("amount", finite_or_null("amount"))
        .selectExpr(unpivot_roles, "step", "amount", "fraud")
        .where("account_id IS NOT NULL")
    )
    is_origin = col("is_origin")
    is_self_transfer = expr("account_id <=> other_id")
    return account_rows.groupBy("account_id").agg(
        count_if(is_origin).alias("n_as_origin"),
        count_if(~is_origin).alias("n_as_destination"),
        total(when(is_origin, col("amount"))).alias("amount_as_origin"),
        total(when(~is_origin, col("amount"))).alias("amount_as_destination"),
        count_distinct(when(~is_self_transfer, col("other_id"))).alias(
            "n_counterparties"
        ),
        count_if(col("fraud") & (is_origin | ~is_self_transfer)).alias("n_fraud"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def transaction_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 24-hour volume and steps since the last activity, per origin and step."""
    hourly_totals = (
        transactions.dropna(subset=["origin_id", "step"])
        .groupBy("origin_id", col("step").cast("long").alias("hour"))
        .agg(
            count("*").alias("n_rows"),
            total(when(is_positive("amount"), col("amount"))).alias("amount"),
        )
    )
    origin_window = Window.partitionBy("origin_id").orderBy("hour")
    window_24h = origin_window.rangeBetween(1 - STEPS_PER_DAY, 0)
    return hourly_totals.select(
        "origin_id",
        col("hour").cast("int").alias("step"),
        "n_rows",
        F.sum("n_rows").over(window_24h).alias("n_rows_24h"),
        F.sum("amount").over(window_24h).alias("amount_24h"),
        (col("hour") - lag("hour").over(origin_window)).alias("steps_since_previous"),
    )


def fan_in(transactions: DataFrame, min_origins: int = 3) -> DataFrame:
    """Count distinct and first-time senders over a rolling 24 hours, per destination and step.

    To avoid collecting sets of senders, each sender emits +1 on entering the window and -1 a day
    after its last payment. A running sum of these deltas gives the exact distinct count.
    """
    payments = (
        transactions.where("step IS NOT NULL AND origin_id != destination_id")
        .selectExpr("destination_id", "origin_id", "bigint(step) AS hour")
        .distinct()
    )
    pair_window = Window.partitionBy("destination_id", "origin_id").orderBy("hour")
    payment_flags = payments.withColumns(
        {
            "before": lag("hour").over(pair_window),
            "after": lead("hour").over(pair_window),
        }
    ).selectExpr(
        "destination_id",
        "hour",
        "int(before IS NULL) AS is_new",
        f"int(before IS NULL OR hour - before > {STEPS_PER_DAY}) AS enters",
        f"int(after IS NULL OR after - hour > {STEPS_PER_DAY}) AS leaves",
    )
    deltas = payment_flags.selectExpr(
        "destination_id",
        f"""stack(2, hour, enters, is_new, true, hour + {STEPS_PER_DAY}, -leaves, -is_new, false)
            AS (hour, change, change_of_new, has_payment)""",
    )
    hourly_deltas = deltas.groupBy("destination_id", "hour").agg(
        F.sum("change").alias("change"),
        F.sum("change_of_new").alias("change_of_new"),
        bool_or("has_payment").alias("has_payment"),
    )
    cumulative_window = Window.partitionBy("destination_id").orderBy("hour")
    counts = hourly_deltas.withColumns(
        {
            "n_origins_24h": F.sum("change").over(cumulative_window),
            "n_new_origins_24h": F.sum("change_of_new").over(cumulative_window),
        }
    )
    return counts.where(
        col("has_payment") & (col("n_origins_24h") >= min_origins)
    ).selectExpr(
        "destination_id", "int(hour) AS step", "n_origins_24h", "n_new_origins_24h"
    )
