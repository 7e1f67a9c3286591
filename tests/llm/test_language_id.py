"""Tests for Viterbi decoding and for language and span detection on unseen texts."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from ledgerlake.llm.viterbi import decode_spans
from tests.helpers import assert_same_rows, frame, get_physical_plan
from tests.llm.corpus import random_text, make_texts_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages: two that share most of their letters, and two in other scripts.
ALPHABETS = {"aa": "abcdefgh", "bb": "defghijké", "ru": "абвгде", "hi": "कखगघ"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(14)
    rows = [
        (doc_id, random_text(rng, 80, ALPHABETS[lang]), lang)
        for doc_id in range(40)
        for lang in ALPHABETS
    ]
    edge_cases = [(None, None, "aa"), (1, "123", "digits"), (2, "λόγος", None)]
    return train_language_model(
        frame(spark, LABELLED_SCHEMA, rows + edge_cases), examples_per_language=20
    )


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    ),
    st.integers(0, 5),
)
def test_viterbi_path_is_optimal(sequences, penalty):
    def score_path(items, labels) -> int:
        n_switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(item[label] for item, label in zip(items, labels, strict=True))
            - penalty * n_switches
        )

    scores = np.array(sum(sequences, []), np.float32).reshape(-1, 3).T
    bounds = np.cumsum([0, *map(len, sequences)])
    starts, labels = decode_spans(scores, bounds, penalty)
    paths = np.split(np.repeat(labels, np.diff([*starts, bounds[-1]])), bounds[1:-1])
    for items, path in zip(sequences, paths, strict=True):
        candidate_paths = product(range(3), repeat=len(items))
        assert score_path(items, path) == max(
            score_path(items, candidate) for candidate in candidate_paths
        )


@given(
    st.lists(st.integers(0, 80), min_size=1, max_size=4),
    st.sampled_from([0, 2, 1_000]),
    st.integers(1, 9),
)
def test_segmented_decoding_matches_unsegmented(lengths, penalty, min_segment):
    scores = (
        np.random.default_rng(lengths).normal(size=(3, sum(lengths))).astype(np.float32)
    )
    bounds = np.cumsum([0, *lengths])
    unsegmented = decode_spans(scores, bounds, penalty, min_segment=1_000)
    assert np.array_equal(
        decode_spans(scores, bounds, penalty, min_segment), unsegmented
    )


def test_accuracy_on_held_out_sample_documents(spark, corpus_dirs):
    docs_df = queries.read_table(spark, corpus_dirs["sample"], "documents")
    predictions_df = queries.language_id(spark, corpus_dirs["sample"]).join(
        docs_df, "doc_id"
    )
    held_out_df = predictions_df.where("held_out")
    n_docs, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_docs > 200 and accuracy >= 0.98


def test_splits_spans_on_foreign_passages_but_not_loanwords(spark, model):
    rng = Random(15)
    parts = [
        (
            "aa",
            f"{random_text(rng, 60, 'abcd')} dekd {random_text(rng, 60, 'abcd').upper()}",
        ),
        ("bb", random_text(rng, 30, "ijké")),
        ("ru", "Вга"),
        ("hi", "कि"),
    ]
    text = "🙂 " + ". ".join(part for _, part in parts)
    row = identify_languages(make_texts_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "aa" and row.score == pytest.approx(724 / 909)


def test_edge_case_texts_get_documented_predictions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "λόγος"),
        (None, "где " * 300_000),
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 5L AS doc_id, string(X'FFD0B0D0B1C0') AS text")
    docs_df = make_texts_df(spark, rows).unionByName(
        invalid_utf8_df, allowMissingColumns=True
    )
    expected = [(doc_id, "und", 0.0) for doc_id in (1, 2, 2, 3)]
    expected += [(4, "aa", 0.0), (5, "ru", 1.0), (None, "ru", 1.0)]
    assert model.languages == ["aa", "bb", "hi", "ru"]
    assert_same_rows(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score"),
        expected,
    )


def test_filter_preserves_rows_and_evaluates_udf_once(spark, model, capsys):
    docs_df = make_texts_df(
        spark, [(1, "где"), (2, "λόγος где"), (3, None), (4, "कखग")]
    )
    filtered_df = filter_by_language(docs_df, model, languages=["ru"])
    assert get_physical_plan(filtered_df, capsys).count(") ArrowEvalPython") == 1
    assert_same_rows(filtered_df, docs_df.where("doc_id = 1"))


def test_model_without_languages_predicts_undetermined(spark):
    empty_model = train_language_model(
        frame(spark, LABELLED_SCHEMA, [(1, "text", None)])
    )
    docs_df = make_texts_df(spark, [(1, "text")])
    assert identify_languages(docs_df, empty_model).first().lang_pred == "und"
    assert filter_by_language(docs_df, empty_model).isEmpty()
