"""Detect transaction patterns that suggest fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.functions.amounts import is_positive
from ledgerlake.functions.wall_clock import STEPS_PER_DAY, day_no
from ledgerlake.operators.quantiles import with_quantile
from ledgerlake.schema import MERGE_KEY


def find_cashed_out_transfers(transactions: DataFrame) -> DataFrame:
    """Match transfers to the recipient's first cash-out of the same amount within 24 hours.

    Cash-outs are deduplicated by account, amount and hour, and the join key includes the day. Each
    transfer therefore joins to at most two days of hourly rows, even for a high-volume account.
    """
    valid = transactions.dropna(subset=list(MERGE_KEY)).where(is_positive("amount"))
    transfers = valid.where("type = 'TRANSFER'").select(*MERGE_KEY, "amount").distinct()
    cash_outs = (
        valid.where("type = 'CASH_OUT'")
        .groupBy("origin_id", "amount", "step")
        .agg(F.min("destination_id").alias("agent_id"))
        .withColumn("day", day_no(col("step")))
        .selectExpr(
            "origin_id AS destination_id",
            "amount",
            "explode(array(day - 1, day)) AS transfer_day",
            "struct(step AS cash_out_step, agent_id) AS cash_out",
        )
    )
    candidates = (
        transfers.withColumn("transfer_day", day_no(col("step")))
        .join(cash_outs, ["destination_id", "amount", "transfer_day"])
        .where(f"cash_out.cash_out_step - bigint(step) BETWEEN 0 AND {STEPS_PER_DAY}")
    )
    earliest_matches = candidates.groupBy(transfers.columns).agg(
        F.min("cash_out").alias("cash_out")
    )
    return earliest_matches.select(*transfers.columns, "cash_out.*")


def find_amount_outliers(
    transactions: DataFrame, factor: float = 10, min_rows: int = 5
) -> DataFrame:
    """Return transactions whose amount exceeds ``factor`` times their origin's median.

    Origins with fewer than ``min_rows`` positive amounts are skipped as too small a sample.
    """
    output_columns = ["step", "type", "origin_id", "destination_id", "amount", "fraud"]
    valid = transactions.where(
        col("origin_id").isNotNull() & is_positive("amount")
    ).select(output_columns)
    amount = col("amount")
    median = col("median_amount")
    return (
        with_quantile(valid, "origin_id", "amount", "median_amount", percent=50)
        .where((col("n_rows") >= min_rows) & (amount > factor * median))
        .select(*output_columns, median, (amount / median).alias("times_median"))
    )
