"""Tests for model accuracy on held-out data and handling of edge-case rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.models.anomalies import AnomalyModel, build_features
from ledgerlake.models.fraud import FraudModel, area_under_roc
from ledgerlake.models.volume import forecast_volume
from ledgerlake.schema import FIELD_NAMES, RECORD_SCHEMA
from tests import plain_python as plain
from tests.feed_rows import START, make_feed, hour, hour_window
from tests.helpers import assert_same_rows, frame, read_rows, runs

ALL_SIZES = ("large_sample", "awkward", "empty")


def compute_pairwise_auc(rows: list[dict]) -> float:
    """Return the fraction of (fraud, non-fraud) pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        np.array([row["score"] for row in rows if row["fraud"] is label])
        for label in (True, False)
    )
    return float(
        np.mean([np.mean(np.sign(score - negatives) + 1) / 2 for score in positives])
    )


def read_lake_records(data_dir: str) -> list[tuple]:
    rows = read_rows(data_dir, "lake_transactions")
    return [tuple(row[name] for name in FIELD_NAMES) for row in rows]


def scores_are_probabilities(result: pa.Table) -> bool:
    return all(0 <= score <= 1 for score in result["score"].to_pylist())


@runs("fraud_classifier", on=ALL_SIZES)
def test_predicts_probability_for_every_held_out_row(result, data_dir):
    held_out = (
        record for record in read_lake_records(data_dir) if (record[0] or 0) > 480
    )
    assert_same_rows(result.drop_columns("score"), held_out)
    assert scores_are_probabilities(result)


@runs("stream_fraud_scoring", on=("awkward", "empty"))
def test_predicts_probability_for_every_valid_feed_record(result, data_dir):
    valid_rows = (
        (row, record.values)
        for row, record in plain.feed(data_dir)
        if not record.failed
    )
    expected = ((row["record_no"], values[0], values[-1]) for row, values in valid_rows)
    assert_same_rows(result.drop_columns("score"), expected)
    assert scores_are_probabilities(result)


@runs("fraud_classifier", "stream_fraud_scoring", on=["large_sample"])
def test_fraud_model_meets_auc_threshold_on_held_out_rows(query, result):
    last_training_step = 480 if query == "fraud_classifier" else 600
    held_out = [
        row for row in result.to_pylist() if (row["step"] or 0) > last_training_step
    ]
    assert compute_pairwise_auc(held_out) >= 0.88


def test_model_trained_on_single_class_saves_loads_and_scores(spark, tmp_path):
    train_df = frame(
        spark, RECORD_SCHEMA, [dict(type="PAYMENT", amount=5.0, fraud=False), {}]
    )
    model = FraudModel.train(train_df)
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    assert FraudModel.load(spark, path) == model
    assert scores_are_probabilities(model.score(train_df).toArrow())
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_auc_counts_ties_as_half(spark):
    rng = random.Random(4)
    labels = rng.choices([True, False, None], k=200)
    rows = [
        dict(fraud=label, score=rng.randrange(6 if label else 4) / 8)
        for label in labels
    ]
    scored_df = frame(spark, "fraud boolean, score double", rows)
    assert area_under_roc(scored_df) == pytest.approx(compute_pairwise_auc(rows))
    assert area_under_roc(scored_df.where("fraud")) is None


@runs("account_segments")
def test_accounts_are_nearest_to_own_segment_centroid(result, data_dir):
    amounts = defaultdict(list)
    for row in read_rows(data_dir, "lake_transactions"):
        if row["origin_id"] is not None and 0 < (row["amount"] or 0) < math.inf:
            amounts[row["origin_id"]].append(row["amount"])
    stats = (
        (acct, len(vals), sum(vals) / len(vals), max(vals))
        for acct, vals in amounts.items()
    )
    assert_same_rows(result.drop_columns("segment"), stats)
    if not amounts:
        return

    points = np.log1p([result[name].to_numpy() for name in result.column_names[1:4]]).T
    segment_ids, assignments = np.unique(result["segment"], return_inverse=True)
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
    if len(np.unique(points, axis=0)) >= 100:
        assert segment_ids.tolist() == list(range(6))
        assert (
            assigned_distances.sum()
            <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
        )


@runs("interval_volume_forecast", on=("sample", *ALL_SIZES))
def test_forecast_outperforms_mean_baseline(result, data_dir):
    event_times = (
        row["event_ts"] for row in read_rows(data_dir, "txn_feed") if row["event_ts"]
    )
    counts_by_interval = Counter(
        (ts - START) // timedelta(hours=4) for ts in event_times
    )
    horizon_counts = [(hour(4 * i), counts_by_interval[i]) for i in range(144, 186)]
    assert_same_rows(result.drop_columns("n_expected"), horizon_counts)
    actual = result["n_actual"].to_numpy()
    predicted = result["n_expected"].to_numpy()
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    history = [counts_by_interval[i] for i in range(144)]
    if sum(history) >= 5_000:
        assert (
            np.abs(actual - predicted).mean()
            <= 0.6 * np.abs(actual - np.mean(history)).mean()
        )


def test_forecast_repeats_seasonal_pattern_and_ignores_future_data(spark):
    seasonal_records = [
        (24 * day + step, "1") for day in range(14) for step in (1, 13, 13, 13)
    ]
    feed = make_feed(spark, *seasonal_records, *[(24 * 14 + 1, "1")] * 50)
    forecast_df = forecast_volume(
        feed, hour_window(0, 24 * 14), timedelta(days=1), timedelta(hours=12)
    )
    assert_same_rows(
        forecast_df, [(hour(24 * 14), 50, 1.0), (hour(24 * 14 + 12), 0, 3.0)]
    )


@runs("anomaly_scores")
def test_every_row_has_finite_anomaly_score(result, data_dir):
    assert_same_rows(result.select(FIELD_NAMES), read_lake_records(data_dir))
    assert all(0 <= score < math.inf for score in result["score"].to_pylist())
    assert set(result["oddest_trait"].to_pylist()) <= {*build_features(), None}


@runs("anomaly_scores", on=["sample"])
def test_unsupervised_anomaly_scores_rank_fraud_higher(result):
    assert compute_pairwise_auc(result.to_pylist()) >= 0.75


def test_amount_above_training_range_scores_highest_and_reports_top_feature(spark):
    def make_payments(*amounts: float):
        return frame(
            spark, RECORD_SCHEMA, (dict(type="PAYMENT", amount=x) for x in amounts)
        )

    model = AnomalyModel.fit(make_payments(*[10.0] * 6, *[100.0] * 3))
    df = model.score(make_payments(-5.0, 10.0, 100.0, 1e300))[
        "amount", "score", "oddest_trait"
    ]
    anomalies = [
        (100.0, math.log(10 / 4), "large_amount"),
        (1e300, math.log(10), "large_amount"),
    ]
    assert_same_rows(df, [(-5.0, 0.0, None), (10.0, 0.0, None), *anomalies])
