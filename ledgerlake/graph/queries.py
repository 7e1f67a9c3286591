"""Graph queries over the transaction lake in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.graph.communities import detect_communities
from ledgerlake.graph.components import find_components
from ledgerlake.graph.flow_rank import compute_flow_rank
from ledgerlake.graph.trails import find_round_trips, trace_fraud
from ledgerlake.sources.datasets import read_lake


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by transfers."""
    return find_components(read_lake(spark, data_dir))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected account communities that may contain money mule rings."""
    return detect_communities(read_lake(spark, data_dir))


def fraud_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that stolen funds could have reached."""
    return trace_fraud(read_lake(spark, data_dir))


def transfer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles completed within a day."""
    return find_round_trips(read_lake(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts using PageRank weighted by money flow."""
    return compute_flow_rank(read_lake(spark, data_dir))
