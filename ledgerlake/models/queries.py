"""Queries that train and apply the models on the datasets in a data directory."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.wall_clock import STEPS_PER_DAY
from ledgerlake.models.anomalies import AnomalyModel
from ledgerlake.models.fraud import FraudModel, area_under_roc
from ledgerlake.models.segments import segment_accounts
from ledgerlake.models.volume import forecast_volume
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.plans.month import MONTH_WINDOW
from ledgerlake.schema import FIELD_NAMES
from ledgerlake.sources.datasets import read_lake
from ledgerlake.sources.feed import Feed
from ledgerlake.staging import new_staging_path

logger = logging.getLogger(__name__)

LAST_TRAINING_STEP = 20 * STEPS_PER_DAY


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 20 days, save the model, and use it to score the later rows."""
    lake_df = read_lake(spark, data_dir).select(*FIELD_NAMES)
    model_path = new_staging_path(spark, "model")
    FraudModel.train(lake_df.where(col("step") <= LAST_TRAINING_STEP)).save(
        spark, model_path
    )
    scored_df = FraudModel.load(spark, model_path).score(
        lake_df.where(col("step") > LAST_TRAINING_STEP)
    )
    logger.info(
        "area under the ROC curve on the later rows: %s", area_under_roc(scored_df)
    )
    return scored_df


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the origin accounts into six segments."""
    return segment_accounts(read_lake(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake row with its anomaly score and top contributing feature."""
    lake_df = read_lake(spark, data_dir).select(*FIELD_NAMES)
    return AnomalyModel.fit(lake_df).score(lake_df)


def interval_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual record counts per interval for the last week of the month."""
    history = TimeWindow(MONTH_WINDOW.start, datetime(2024, 3, 25))
    return forecast_volume(Feed.read(spark, data_dir), history, ahead=timedelta(days=7))
