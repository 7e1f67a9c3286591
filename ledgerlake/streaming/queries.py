"""Queries that run each stream over a data directory into scratch tables and return the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlake.functions.wall_clock import STEPS_PER_DAY
from ledgerlake.models.fraud import FraudModel
from ledgerlake.schema import RECORD_SCHEMA
from ledgerlake.sources.datasets import read_lake, stream_dataset
from ledgerlake.sources.feed import Feed
from ledgerlake.staging import new_staging_path
from ledgerlake.streaming import alerts, ingest, sessions, totals
from ledgerlake.streaming.runner import StreamRunner
from ledgerlake.tables import scratch

LAST_TRAINING_STEP = 25 * STEPS_PER_DAY


def stream_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the deduplicated valid records."""
    table = scratch.create_empty_table(spark, RECORD_SCHEMA, "step")
    raw_df = stream_dataset(spark, data_dir, "txn_feed")
    ingest.ingest_feed(
        raw_df, table, scratch.create_quarantine_table(spark), _new_runner(spark)
    ).awaitTermination()
    return table.read()


def stream_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake after upserting the correction with the highest ``change_no`` per key."""
    lake = scratch.create_lake_table(spark, data_dir, ingest.CORRECTED_SCHEMA)
    raw_df = stream_dataset(spark, data_dir, "txn_corrections")
    quarantine = scratch.create_quarantine_table(spark)
    ingest.apply_corrections(
        raw_df, lake, quarantine, _new_runner(spark)
    ).awaitTermination()
    return lake.read().drop("change_no")


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and dead-lettered messages, one row per message with its outcome."""
    table = scratch.create_empty_table(spark, ingest.MESSAGE_RECORDS_SCHEMA, "sent_ts")
    dead_letters = scratch.create_quarantine_table(spark)
    raw_df = stream_dataset(spark, data_dir, "txn_messages")
    ingest.ingest_messages(
        raw_df, table, dead_letters, _new_runner(spark)
    ).awaitTermination()
    rejected_df = dead_letters.read().selectExpr(
        "bigint(source_id) AS message_id", "received_ts AS sent_ts", "reason AS outcome"
    )
    loaded_df = table.read().withColumn("outcome", lit("loaded"))
    return rejected_df.unionByName(loaded_df, allowMissingColumns=True)


def stream_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per 4-hour interval and transaction type."""
    return _read_result(totals.interval_totals(_stream_feed(spark, data_dir)))


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running state of each origin account."""
    return _read_result(totals.account_state(_stream_feed(spark, data_dir)))


def stream_origin_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-hour sliding windows in which an account sent four or more transactions."""
    return _read_result(totals.bursts(_stream_feed(spark, data_dir)))


def stream_origin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions of each origin account."""
    sessions_table = scratch.create_empty_table(spark, sessions.PARTIAL_SESSIONS_SCHEMA)
    sessions.track_sessions(
        _stream_feed(spark, data_dir), sessions_table, _new_runner(spark)
    ).awaitTermination()
    return sessions.read_sessions(sessions_table)


def stream_cash_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for transfers that were 50-100% cashed out within four hours."""
    legs_table = scratch.create_empty_table(spark, alerts.LEGS_SCHEMA, "event_ts")
    alerts_table = scratch.create_empty_table(spark, alerts.ALERTS_SCHEMA)
    alerts.detect_cash_outs(
        _stream_feed(spark, data_dir), legs_table, alerts_table, _new_runner(spark)
    ).awaitTermination()
    return alerts_table.read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid feed record with a fraud model trained on the lake's first 25 days."""
    model_path = new_staging_path(spark, "model")
    training_df = read_lake(spark, data_dir).where(col("step") <= LAST_TRAINING_STEP)
    FraudModel.train(training_df).save(spark, model_path)
    scores_table = scratch.create_empty_table(spark, alerts.SCORES_SCHEMA)
    alerts.score_feed(
        _stream_feed(spark, data_dir), model_path, scores_table, _new_runner(spark)
    ).awaitTermination()
    return scores_table.read()


def _stream_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(stream_dataset(spark, data_dir, "txn_feed"))


def _new_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(new_staging_path(spark, "stream"))


def _read_result(aggregation: totals.StreamingAggregation) -> DataFrame:
    spark = aggregation.rows.sparkSession
    table = scratch.create_empty_table(spark, aggregation.schema)
    aggregation.keep_in(table, _new_runner(spark)).awaitTermination()
    return aggregation.read(table)
