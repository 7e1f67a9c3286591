"""Transaction volume, amount and fraud aggregates by time and type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from ledgerlake.functions.amounts import finite_or_null, total
from ledgerlake.functions.names import quote_qualified_name
from ledgerlake.functions.wall_clock import STEPS_PER_DAY, day_no

FRAUD_BY_TYPE_SQL = """
    SELECT type, fraud, count(*) AS n_rows,
           sum(amount) AS total_amount, avg(amount) AS mean_amount, max(amount) AS max_amount
    FROM (
        SELECT type, fraud, IF(abs(amount) < double('inf'), amount, NULL) AS amount
        FROM {table}
    )
    GROUP BY type, fraud
"""


def fraud_by_type(spark: SparkSession, table: str) -> DataFrame:
    """Query a catalog table for row counts and finite amount statistics by type and fraud label."""
    return spark.sql(FRAUD_BY_TYPE_SQL.format(table=quote_qualified_name(table)))


def hourly_trend(transactions: DataFrame) -> DataFrame:
    """Compute volume and fraud counts per step, with rolling 24-hour and cumulative metrics.

    The unpartitioned windows process one row per hour, regardless of transaction volume.
    """
    hourly_counts = (
        transactions.where("step IS NOT NULL")
        .groupBy("step")
        .agg(
            count("*").alias("n_rows"),
            count("fraud").alias("n_labelled"),
            count_if("fraud").alias("n_fraud"),
        )
    )
    cumulative_window = Window.orderBy(col("step").cast("long"))
    window_24h = cumulative_window.rangeBetween(1 - STEPS_PER_DAY, 0)
    n_fraud = F.sum("n_fraud").over(window_24h)
    n_labelled = F.sum("n_labelled").over(window_24h)
    return hourly_counts.withColumns(
        {
            "n_rows_24h": F.sum("n_rows").over(window_24h),
            "fraud_rate_24h": try_divide(n_fraud, n_labelled),
            "n_fraud_to_date": F.sum("n_fraud").over(cumulative_window),
        }
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute totals by day and type, by day, by type and overall, identified by ``grain``.

    Rows are pre-aggregated by day, type and origin to limit row expansion in the grouping sets.
    """
    by_origin = transactions.groupBy(
        day_no(col("step")).alias("day_no"), "type", "origin_id"
    ).agg(
        count("*").alias("n_rows"),
        count_if("fraud").alias("n_fraud"),
        total(finite_or_null("amount")).alias("total_amount"),
        total(when(col("fraud"), finite_or_null("amount"))).alias("fraud_amount"),
    )
    metrics = ["n_rows", "n_fraud", "total_amount", "fraud_amount"]
    sums = [F.sum(name).alias(name) for name in metrics]
    grains = {
        "day_type": ["day_no", "type"],
        "day": ["day_no"],
        "type": ["type"],
        "all": [],
    }
    grain = lit(list(grains))[grouping("type") + 2 * grouping("day_no")]
    grouping_sets = [[*columns, "origin_id"] for columns in grains.values()]
    by_grain = by_origin.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"), *sums
    )
    # Ensure a grand total row exists even if the input is empty.
    zero_totals = transactions.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS grain", *(f"0 AS {name}" for name in metrics)
    )
    return (
        by_grain.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("grain", "day_no", "type")
        .agg(*sums[:2], count("origin_id").alias("n_origins"), *sums[2:])
    )


def busiest_destinations(transactions: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top ``places`` destinations by row count, with their daily share."""
    valid = transactions.dropna(subset=["step", "destination_id"])
    with_day = valid.withColumn("day_no", day_no(col("step")))
    destinations = with_day.groupBy("day_no", "destination_id").agg(
        count("*").alias("n_rows"),
        count_distinct("origin_id").alias("n_origins"),
        total(finite_or_null("amount")).alias("total_amount"),
    )
    # Spark applies the rank limit per task before the shuffle, so no task receives a whole day.
    rank_window = Window.partitionBy("day_no").orderBy(desc("n_rows"), "destination_id")
    top_destinations = destinations.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= places)
    daily_counts = with_day.groupBy("day_no").agg(count("*").alias("n_day_rows"))
    return top_destinations.join(daily_counts, "day_no").selectExpr(
        "day_no", "place", *destinations.columns[1:], "n_rows / n_day_rows AS day_share"
    )
