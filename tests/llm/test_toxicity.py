"""Test ordinal regression parameter recovery and severity prediction on held-out texts."""

from random import Random

import numpy as np
import pytest

from ledgerlake.llm.ordinal import SparseRows, fit_ordinal
from ledgerlake.llm.queries import IS_HELD_OUT, read_table
from ledgerlake.llm.toxicity import score_severity, train_severity_model
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import random_text, make_texts_df

GRADES_SCHEMA = "doc_id bigint, grade int"
# Synthetic placeholders for mildly and severely abusive words.
TOXIC_WORDS_BY_GRADE = {0: [], 1: ["grumbit", "snarfle"], 2: ["blörgax", "vextrog"]}


def make_graded_texts(rng: Random, doc_ids: range) -> list[tuple]:
    vocabulary = random_text(Random(0), 2_000).split()
    rows = []
    for doc_id in doc_ids:
        grade = rng.choice([0, 0, 0, 1, 2])
        words = rng.choices(vocabulary, k=rng.randint(60, 400))
        words += (
            rng.choices(TOXIC_WORDS_BY_GRADE[grade], k=len(words) // 30)
            if grade
            else []
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), grade))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    """Train a severity model with 5% label noise."""
    rows = make_graded_texts(Random(12), range(1_500))
    noisy_labels = [
        (doc_id, grade if doc_id % 20 else (grade + 1) % 3) for doc_id, _, grade in rows
    ]
    grades_df = frame(
        spark,
        GRADES_SCHEMA,
        [*noisy_labels, (None, 1), (1, None), (2, 7), (3, -1), (9_999, 2)],
    )
    docs_df = make_texts_df(spark, [row[:2] for row in rows])
    return train_severity_model(docs_df, grades_df, n_grades=3, max_examples=800)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = SparseRows(len(features), *np.nonzero(features), features.ravel())
    fitted = fit_ordinal(examples, grades, n_features=3, n_grades=4, ridge=0.1)
    assert fitted.weights == pytest.approx(weights, abs=0.06)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.06)


def test_predicts_grades_of_held_out_texts(spark, model):
    held_out = make_graded_texts(Random(13), range(500))
    scored_df = score_severity(
        frame(spark, "doc_id bigint, text string, truth int", held_out), model
    )
    assert scored_df.where("grade = truth").count() >= 475
    assert scored_df.where("truth = 0 AND toxic").isEmpty()
    mean_severities = dict(
        scored_df.groupBy("truth").avg("expected_severity").collect()
    )
    assert mean_severities == pytest.approx({0: 0, 1: 1, 2: 2}, abs=0.25)
    assert len(model.vocabulary) < 20


def test_scoring_handles_case_punctuation_and_long_or_empty_text(spark, model):
    abusive = [
        (1, "“BLÖRGAX”—Vextrog!"),
        (None, "calm words " * 100_000 + "vextrog " * 9_000),
    ]
    clean = [(2, None), (3, ""), (3, ""), (4, "calm words " * 100_000 + "vextrog")]
    scored_df = score_severity(make_texts_df(spark, abusive + clean), model)
    expected = [(row[0], row in abusive) for row in abusive + clean]
    assert_same_rows(scored_df.select("doc_id", "toxic"), expected)


def test_unseen_inflections_are_matched_by_stem(spark, model):
    docs_df = make_texts_df(spark, [(1, "such vextroggish vextrogs")])
    assert score_severity(docs_df, model).first().toxic


def test_predicts_held_out_labels_of_sample_data(spark, data_dirs):
    docs_df, labels_df = (
        read_table(spark, data_dirs["large_sample"], name)
        for name in ("documents", "labels")
    )
    grades_df = labels_df.selectExpr(
        "doc_id", "toxic AS grade", f"{IS_HELD_OUT} AS held_out"
    )
    trained_model = train_severity_model(
        docs_df, grades_df.where("NOT held_out"), n_grades=2
    )
    held_out_df = docs_df.join(
        grades_df.where("held_out").withColumnRenamed("grade", "truth"), "doc_id"
    )
    positive_rates_df = (
        score_severity(held_out_df, trained_model).groupBy("truth").avg("grade")
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_texts_df(spark, [(1, "vextrog")])
    untrained_model = train_severity_model(
        docs_df, frame(spark, GRADES_SCHEMA, []), n_grades=4
    )
    assert not score_severity(docs_df, untrained_model).first().toxic
