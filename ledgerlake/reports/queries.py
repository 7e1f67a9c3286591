"""Report queries over the transaction lake in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.amounts import is_finite
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.reports import accounts, patterns, volumes
from ledgerlake.sources.datasets import read_lake


def hourly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and rolling 24-hour volume and fraud metrics."""
    return volumes.hourly_trend(read_lake(spark, data_dir))


def daily_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud losses and active accounts by day and type, with all subtotals."""
    return volumes.daily_totals(read_lake(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten destination accounts by transaction count."""
    return volumes.busiest_destinations(read_lake(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 amounts by type and fraud label."""
    transactions = read_lake(spark, data_dir).where(is_finite("amount"))
    return exact_quantiles(
        transactions, ["type", "fraud"], "amount", {"p50": 50, "p90": 90, "p99": 99}
    )


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity as both origin and destination."""
    return accounts.account_activity_summary(read_lake(spark, data_dir))


def origin_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin account's rolling 24-hour transaction velocity."""
    return accounts.transaction_velocity(read_lake(spark, data_dir))


def destination_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts paid by three or more distinct senders within 24 hours."""
    return accounts.fan_in(read_lake(spark, data_dir))


def transfer_cash_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that were cashed out in full within 24 hours."""
    return patterns.find_cashed_out_transfers(read_lake(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that exceed ten times their sender's median amount."""
    return patterns.find_amount_outliers(read_lake(spark, data_dir))
