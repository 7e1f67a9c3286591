"""Document-level and span-level language identification.

Each word's candidate languages are those that use its script, scored by character n-gram frequency.
Viterbi decoding then finds the best label sequence under a language switch penalty, so a loanword
gets the language of its sentence while a quoted paragraph gets its own span. Inference takes a
single pass over the corpus with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, pmod, xxhash64

from ledgerlake.llm.batches import (
    Columns,
    as_lists,
    limit_arrow_batch_size,
    iter_chunks,
    with_chunk_results,
)
from ledgerlake.llm.rows import (
    array_literal,
    packed,
    row_key,
    unpack_rows,
    valid_utf8_text,
)
from ledgerlake.llm.scripts import N_BUCKETS, N_KINDS, ScriptWords, script_table
from ledgerlake.llm.viterbi import decode_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PREDICTIONS_DDL = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)
_N_CELLS = N_BUCKETS + N_KINDS
_MIN_SCRIPT_SHARE = 0.01
_UNSEEN_SHARE = 0.01
_EXCLUDED_SCORE = -1e6


@dataclass(frozen=True)
class LanguageModel:
    """Script usage and n-gram bucket log probabilities for each language."""

    languages: list[str]
    uses_script: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, examples_per_language: int = 20_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to about ``examples_per_language`` rows each.

    Rows with a null ``lang`` are skipped, as are languages whose texts contain no letters.
    More than ``MAX_LANGUAGES`` languages raise ``ValueError``, which caps the model at 128 MiB.
    """
    labelled_df = docs.select(
        row_key(), valid_utf8_text(), col("lang").cast("string")
    ).dropna(subset="lang")
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_idx = (
        array_position(array_literal(list(doc_counts), "string"), col("lang")).cast(
            "int"
        )
        - 1
    )
    doc_count = array_literal(list(doc_counts.values()), "bigint")[lang_idx]
    sample_df = labelled_df.where(
        pmod(xxhash64("row_key"), doc_count) < examples_per_language
    )
    cell_counts = (
        limit_arrow_batch_size(sample_df.select("text", lang_idx.alias("language")))
        .mapInArrow(
            partial(_count_cells, table=script_table()), "cell bigint, n bigint"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), _N_CELLS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    has_counts = counts.any(axis=1)
    parts = np.hsplit(counts[has_counts], [N_BUCKETS])
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True) for part in parts
    )
    return LanguageModel(
        languages=[
            name
            for name, include in zip(doc_counts, has_counts, strict=True)
            if include
        ],
        uses_script=script_freqs >= _MIN_SCRIPT_SHARE,
        log_probabilities=np.log(
            ngram_freqs + _UNSEEN_SHARE / N_BUCKETS, dtype=np.float32
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from ``text`` only.

    Each span has a ``lang`` and covers the zero-based code point range ``[start, end)``.

    A language's score is the fraction of the text's letters in its spans, each weighted by its
    label probability. The top-scoring language is predicted, with ties broken by name. Letters in
    a script that no language uses add to no language's score. Texts without letters, including
    nulls, get ``und`` with score 0, as do all texts if the model has no languages.
    """
    predict = partial(_label, model=model, table=script_table(), penalty=switch_penalty)
    return unpack_rows(
        with_chunk_results(
            packed(docs, valid_utf8_text()), predict, _PREDICTIONS_DDL, "text"
        ),
        lang_pred=col("found.lang"),
        score=col("found.score"),
        spans=col("found.spans"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: the model's) at ``min_score`` or above."""
    predictions_df = identify_languages(packed(docs, col("text")), model)
    is_target_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_rows(
        predictions_df.where(is_target_language & (col("score") >= min_score))
    )


def _count_cells(
    batches: Iterable[pa.RecordBatch], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells of a partition's count matrix, keyed by flat index.

    The matrix has one row per language, holding n-gram bucket counts followed by script counts.
    """
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            counts = counts_by_language.setdefault(
                language, np.zeros(_N_CELLS, np.int64)
            )
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                words = ScriptWords(chunk["text"], table)
                for buckets in words.ngram_buckets():
                    counts += np.bincount(buckets, minlength=_N_CELLS)
                np.add.at(counts[N_BUCKETS:], words.scripts, words.lengths)
    for language, counts in counts_by_language.items():
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": language * _N_CELLS + nonzero_idx, "n": counts[nonzero_idx]}
        )


def _label(
    chunk: pa.RecordBatch, model: LanguageModel, table: np.ndarray, penalty: float
) -> Columns:
    words = ScriptWords(chunk["text"], table)
    n_texts = len(chunk)
    if not model.languages or not len(words.starts):
        return {
            "lang": [UNDETERMINED] * n_texts,
            "score": [0.0] * n_texts,
            "spans": [[]] * n_texts,
        }
    scores, has_known_script = _score_words(words, model)
    starts, labels = decode_spans(scores, words.first, penalty)
    span_scores = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    confidence = np.exp(
        span_scores[labels, np.arange(len(labels))] - np.logaddexp.reduce(span_scores)
    )
    support = np.zeros((n_texts, len(model.languages)))
    text_idx = words.text_of[starts]
    n_known_letters = np.add.reduceat(words.lengths * has_known_script, starts)
    np.add.at(support, (text_idx, labels), confidence * n_known_letters)
    n_letters = np.bincount(words.text_of, words.lengths, n_texts)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    start, end = words.offsets(starts, np.append(starts[1:], len(words.starts)))
    spans = {"start": start, "end": end, "lang": lang_names.take(labels)}
    return {
        "lang": lang_names.take(
            np.where(n_letters, support.argmax(axis=1), len(model.languages))
        ),
        "score": np.minimum(support.max(axis=1) / np.maximum(n_letters, 1), 1),
        "spans": as_lists(spans, np.bincount(text_idx, minlength=n_texts)),
    }


def _score_words(
    words: ScriptWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's scores relative to its best language, and a known-script mask."""
    is_candidate = model.uses_script.take(words.scripts, axis=1)
    has_known_script = is_candidate.any(axis=0)
    buckets_by_order = words.ngram_buckets()
    word_offsets = np.cumsum(words.lengths) - words.lengths
    scores = np.full(is_candidate.shape, -np.inf, np.float32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        # A letter's n-grams overlap, so average across orders to avoid overcounting evidence.
        letter_scores = sum(
            map(model.log_probabilities[language].take, buckets_by_order)
        )
        word_scores = np.add.reduceat(letter_scores, word_offsets) / len(
            buckets_by_order
        )
        np.copyto(scores[language], word_scores, where=is_candidate[language])
    scores[:, ~has_known_script] = 0
    return np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE), has_known_script
