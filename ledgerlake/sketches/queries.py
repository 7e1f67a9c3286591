"""Approximate queries over the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.coerce import to_string
from ledgerlake.operators.frequent import find_frequent_values
from ledgerlake.schema import MERGE_KEY
from ledgerlake.sketches import estimates, key_filter
from ledgerlake.sources.datasets import read_corrections, read_dataset, read_lake
from ledgerlake.tables import scratch

# Midpoint between 0.2% (must be reported) and 0.1% (anything lower must not be reported).
HEAVY_HITTER_MIN_SHARE = 0.0015


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and rolling 7-day distinct senders."""
    sketch_table = scratch.create_table_from_rows(
        estimates.sketch_daily_origins(read_lake(spark, data_dir))
    )
    return estimates.estimate_active_origins(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by day and type."""
    return estimates.daily_amount_quantiles(read_lake(spark, data_dir))


def heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter destination accounts in the feed."""
    feed = read_dataset(spark, data_dir, "txn_feed")
    heavy_hitters = find_frequent_values(
        feed, to_string(col("namedest")), HEAVY_HITTER_MIN_SHARE
    )
    return heavy_hitters.withColumnRenamed("value", "destination_id")


def merge_match_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the lake's keys and flag correction keys that are definitely new."""
    filter_table = scratch.create_table_from_rows(
        key_filter.build_bloom_filter(read_lake(spark, data_dir), MERGE_KEY)
    )
    correction_keys = read_corrections(spark, data_dir).select(*MERGE_KEY).distinct()
    return key_filter.screen(correction_keys, MERGE_KEY, filter_table.read())
