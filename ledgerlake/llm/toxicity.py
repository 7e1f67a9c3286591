"""Document toxicity scoring using ordinal regression on term frequencies.

Terms are words and their stems, so unseen inflections still match. Feature selection runs in Spark
and keeps terms significantly associated with the grade, which prevents overfitting to rare words
when labels are noisy. The regression is then fitted on a bounded sample, and scoring a corpus takes
one pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    desc,
    lit,
    mode,
    size,
    try_divide,
    var_pop,
)

from ledgerlake.llm.batches import Columns, as_lists, map_chunks, with_chunk_results
from ledgerlake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from ledgerlake.llm.rows import sample_by_hash, packed, unpack_rows, valid_utf8_text
from ledgerlake.llm.words import NOT_PUNCTUATION, TokenizedTexts
from ledgerlake.staging import StagedResult, stage

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = 5
# Frequencies are per 100 words, with the text length smoothed to limit the impact of a single word.
_RATE_WORDS = 100
_SMOOTHING_WORDS = 20
# Effective number of supporting documents a term must exceed. Fewer could all be mislabeled.
_MIN_TERM_SUPPORT = 3


class _Terms(NamedTuple):
    """The hash and text index of each term in a batch, and the word count of each text."""

    hashes: np.ndarray
    text_of: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """The hashes of the selected terms and an ordinal regression with one weight per term."""

    vocabulary: np.ndarray
    regression: OrdinalModel


def train_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    ridge: float = 0.2,
) -> SeverityModel:
    """Fit the model to ``grades``, which maps ``doc_id`` to a ``grade`` from 0 (clean) upwards.

    Trains on at most ``max_examples`` documents and keeps at most ``max_terms`` terms. Labels with
    a null, an out-of-range grade or no matching document are skipped. A document with several
    labels gets the highest, and duplicate texts count once, with their most frequent grade. With no
    labels, the model predicts every text as clean.
    """
    valid_grades = grades.select("doc_id", col("grade").cast("int")).dropna()
    valid_grades = valid_grades.where(col("grade").between(0, n_grades - 1))
    max_grades = valid_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_grades = broadcast(sample_by_hash(max_grades, max_examples))
    texts = docs.select("doc_id", valid_utf8_text()).join(sampled_grades, "doc_id")
    sample = (
        texts.groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            mode("grade", deterministic=True).alias("grade"),
        )
    )
    with stage(sample, mean=avg("grade"), variance=var_pop("grade")) as examples:
        vocabulary = _select_informative_terms(examples, max_terms)
        ddl = (
            "doc_id bigint, grade int, cells array<struct<feature: int, value: float>>"
        )
        matrix = map_chunks(
            examples.rows, partial(_build_training_examples, vocabulary=vocabulary), ddl
        ).toArrow()
    matrix = matrix.sort_by("doc_id")
    cells = matrix["cells"].combine_chunks()
    columns = (cells.value_parent_indices(), *cells.flatten().flatten())
    features = SparseRows(len(cells), *(column.to_numpy() for column in columns))
    regression = fit_ordinal(
        features, matrix["grade"].to_numpy(), len(vocabulary), n_grades, ridge
    )
    return SeverityModel(vocabulary, regression)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the ``expected_severity``, ``p_toxic``, ``grade`` and ``toxic`` columns.

    ``p_toxic`` is the probability of a grade above 0, ``grade`` is the median grade, and ``toxic``
    is whether that median is above 0. Null and empty texts score like texts with no selected terms.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        probs = model.regression.exceedance(
            _compute_term_features(_extract_terms(batch), model.vocabulary)
        )
        return {"above": as_lists(probs.ravel(), np.full(len(probs), probs.shape[1]))}

    scored = with_chunk_results(
        packed(docs, valid_utf8_text()), predict_batch, "above array<double>", "text"
    )
    exceedance_probs = col("found.above")
    return unpack_rows(
        scored,
        expected_severity=aggregate(exceedance_probs, lit(0.0), lambda acc, p: acc + p),
        p_toxic=exceedance_probs[0],
        grade=size(F.filter(exceedance_probs, lambda p: p > 0.5)),
        toxic=exceedance_probs[0] > 0.5,
    )


def _select_informative_terms(examples: StagedResult, max_terms: int) -> np.ndarray:
    """Select terms whose score test statistic exceeds the maximum expected by chance."""
    if not examples.metrics["variance"]:
        return np.empty(0, np.uint64)
    compute_moments = partial(
        _compute_term_moments, mean_grade=examples.metrics["mean"]
    )
    ddl = "term bigint, evidence double, evidence_squares double, value_squares double"
    by_term = map_chunks(examples.rows, compute_moments, ddl).groupBy("term")
    squared_score = F.sum("evidence") ** 2
    statistics = by_term.agg(
        (squared_score / F.sum("value_squares") / examples.metrics["variance"]).alias(
            "chi_square"
        ),
        try_divide(squared_score, F.sum("evidence_squares")).alias("n_witnesses"),
    )
    with stage(statistics) as staged:
        is_significant = col("chi_square") > 2 * log(staged.n_rows + 1)
        informative = staged.rows.where(
            is_significant & (col("n_witnesses") > _MIN_TERM_SUPPORT)
        )
        top_terms = (
            informative.orderBy(desc("chi_square"), "term").limit(max_terms).toArrow()
        )
    return np.sort(top_terms["term"].to_numpy()).view(np.uint64)


def _extract_terms(batch: pa.RecordBatch) -> _Terms:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    words = TokenizedTexts(texts, NOT_PUNCTUATION)
    stemmed = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    starts = np.append(words.starts, words.starts[stemmed])
    ends = np.append(words.ends, words.starts[stemmed] + _STEM_BYTES)
    text_idx = np.append(words.text_of, words.text_of[stemmed])
    return _Terms(words.byte_hashes(starts, ends), text_idx, words.counts)


def _compute_term_features(terms: _Terms, vocabulary: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix of square-root term frequencies over the vocabulary."""
    term_idx = pc.index_in(terms.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocab = term_idx >= 0
    keys, counts = np.unique(
        terms.text_of[in_vocab] << 32 | term_idx[in_vocab], return_counts=True
    )
    rows, features = np.divmod(keys, 1 << 32)
    frequencies = _RATE_WORDS * counts / (terms.n_words[rows] + _SMOOTHING_WORDS)
    return SparseRows(len(terms.n_words), rows, features, np.sqrt(frequencies))


def _compute_term_moments(batch: pa.RecordBatch, mean_grade: float) -> Columns:
    terms = _extract_terms(batch)
    vocabulary = pc.unique(terms.hashes).to_numpy()
    _, rows, features, values = _compute_term_features(terms, vocabulary)
    scores = values * (batch["grade"].to_numpy()[rows] - mean_grade)
    return {
        "term": vocabulary.view(np.int64),
        "evidence": np.bincount(features, scores),
        "evidence_squares": np.bincount(features, scores**2),
        "value_squares": np.bincount(features, values**2),
    }


def _build_training_examples(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Columns:
    n_rows, rows, features, values = _compute_term_features(
        _extract_terms(batch), vocabulary
    )
    cells = {"feature": features, "value": values.astype(np.float32)}
    return {
        "doc_id": batch["doc_id"],
        "grade": batch["grade"],
        "cells": as_lists(cells, np.bincount(rows, minlength=n_rows)),
    }
