"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document that meets the containment threshold must contain one of the first few shingles (the very
first for a verbatim match), so only those prefix shingles are joined. Each match gives a candidate
position for the window. If enough of the window fits in the document at that position, containment
is verified word by word.

The corpus is scanned twice and never shuffled. Scan tasks prefilter shingles with a bounded-size
bitmap, whose false positives are removed by the joins.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    translate,
)

from ledgerlake.llm.batches import Columns, as_lists, map_chunks
from ledgerlake.llm.rows import (
    ROW_KEY_DDL,
    join_text_results,
    join_salted,
    select_keyed_texts,
    merge_spans,
    packed,
    row_key,
    total_length,
    unpack_rows,
    text_or_empty,
)
from ledgerlake.llm.words import NOT_PUNCTUATION, TokenizedTexts, ranges
from ledgerlake.staging import StagedResult, stage

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SHINGLES_DDL = "window string, width int, n_shingles int, offset int, token bigint"
_OCCURRENCES_DDL = (
    "array<struct<token: bigint, position: int, first: int, context: binary>>"
)
_BITS_PER_TOKEN = 1024
_MAX_SCREEN_BITS = 1 << 27
_EPSILON = 1e-9


@dataclass(frozen=True)
class OverlapRules:
    """Settings for matching benchmark items against documents.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Attributes:
        window_words: Sliding window size in words. A shorter item forms a single window, and an
            item without words has none.
        shingle_words: Shingle size in words. A shorter window forms a single shingle.
        containment: Minimum fraction of a window's shingles that a document must contain at the
            same relative positions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0


def find_contamination(
    docs: DataFrame, items: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Report each row's overlap with the benchmark ``items``, which have ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``spans``. The
    spans cover the zero-based word positions inside any matched window; ``n_hit`` counts them.
    Null text has no words. Item ids are deduplicated, and an item with a null id still matches but
    isn't listed. If ``items`` is empty, nothing matches.
    """
    scanned, overlaps = _find_overlaps(docs, items, rules)
    spans = coalesce("spans", array())
    return join_text_results(scanned.rows, overlaps.rows).select(
        "row_key.doc_id",
        "n_words",
        total_length(spans).alias("n_hit"),
        isnotnull("spans").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    scanned, overlaps = _find_overlaps(docs, items, rules)
    scanned.discard()
    with overlaps:
        contaminated = stage(overlaps.rows.select("row_key"))
    return unpack_rows(
        contaminated.join_to(packed(docs, row_key()), "row_key", how="anti")
    )


@dataclass(frozen=True)
class _TokenBitmap:
    """A bitmap prefilter of at most 16 MiB, with one bit set per target token."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: StagedResult) -> Self:
        n_bits = min(
            _MAX_SCREEN_BITS,
            1 << (_BITS_PER_TOKEN * (shingles.n_rows + 1)).bit_length(),
        )
        blocks = (
            shingles.rows.groupBy(expr(f"pmod(token, {n_bits}) div 64 AS no"))
            .agg(expr("bit_or(shiftleft(1L, int(pmod(token, 64)))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, "<i8")
        bits[blocks["no"].to_numpy()] = blocks["bits"].to_numpy()
        return cls(bits.view(np.uint8), sorted(shingles.metrics["widths"]))

    def passing(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word positions and tokens of candidate shingles, sorted by position."""
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            tokens = words.shingles(width).view(np.int64)
            bitmap_bytes = self.bits.take((tokens >> 3) & (len(self.bits) - 1))
            positions = np.flatnonzero(bitmap_bytes)
            positions = words.with_room(
                positions[
                    (bitmap_bytes[positions] >> (tokens[positions] & 7)) & 1 == 1
                ],
                width,
            )
            candidates.append(np.stack([positions, tokens[positions]]))
        positions, tokens = np.concatenate(candidates, axis=1)
        order = np.argsort(positions)
        return positions[order], tokens[order]


def _find_overlaps(
    docs: DataFrame, items: DataFrame, rules: OverlapRules
) -> tuple[StagedResult, StagedResult]:
    """Stage ``row_key`` and ``n_words`` per row, and ``spans`` and ``item_ids`` per matched key."""
    texts = select_keyed_texts(docs)
    with (
        stage(_build_windows(items, rules.window_words)) as windows,
        _select_prefix_shingles(windows.rows, texts, rules) as prefixes,
    ):
        find_occurrences = partial(
            _find_prefix_occurrences,
            screen=_TokenBitmap.of(prefixes),
            reach=rules.window_words,
        )
        scanned = stage(
            map_chunks(
                texts,
                find_occurrences,
                f"{ROW_KEY_DDL}, n_words bigint, seen {_OCCURRENCES_DDL}",
            )
        )
        occurrences = scanned.rows.select("row_key", "n_words", inline("seen"))
        with stage(
            _verify_candidates(prefixes.join_to(occurrences, "token"))
        ) as matches:
            item_matches = windows.join_to(
                matches.rows.select("row_key", "window").distinct(), "window"
            )
            item_ids = sort_array(collect_set("item_id")).alias("item_ids")
            item_ids_by_key = item_matches.groupBy("row_key").agg(item_ids)
            return scanned, stage(
                merge_spans(matches.rows).join(item_ids_by_key, "row_key")
            )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _build_windows(items: DataFrame, n_words: int) -> DataFrame:
    """Return distinct ``item_id`` and ``window`` pairs, with window words joined by spaces."""
    words = _split_words(translate(text_or_empty(), ascii_uppercase, ascii_lowercase))
    starts = f"sequence(1, greatest(1, size(words) - {n_words} + 1))"
    windows = (
        f"transform({starts}, start -> array_join(slice(words, start, {n_words}), ' '))"
    )
    return (
        items.select("item_id", words.alias("words"))
        .selectExpr("item_id", f"explode({windows}) AS window")
        .where("window != ''")
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, rules: OverlapRules
) -> StagedResult:
    """Select each window's k + 1 rarest shingles, where k is the number a match may be missing.

    Shingles that never occur in the corpus are then dropped, which prunes most windows.
    """
    distinct_windows = windows.selectExpr("window AS text").distinct()
    shingled = map_chunks(
        distinct_windows,
        partial(_extract_shingles, max_width=rules.shingle_words),
        _SHINGLES_DDL,
    )
    with stage(shingled, widths=collect_set("width")) as shingles:
        count_tokens = partial(_count_tokens, screen=_TokenBitmap.of(shingles))
        counts = map_chunks(texts, count_tokens, "token bigint, n bigint")
        frequencies = counts.groupBy("token").agg(F.sum("n").alias("frequency"))
        by_frequency = Window.partitionBy("window").orderBy(
            "frequency", "token", "offset"
        )
        prefixes = (
            join_salted(shingles.rows, frequencies, "token", how="left")
            .withColumn(
                "n_needed", ceil(col("n_shingles") * rules.containment - _EPSILON)
            )
            .withColumn("rank", row_number().over(by_frequency))
            .where("rank <= n_shingles - n_needed + 1 AND frequency IS NOT NULL")
        )
        return stage(prefixes.drop("rank", "frequency"), widths=collect_set("width"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Check containment and return ``row_key``, ``window``, ``start`` and ``end`` of each match."""
    is_long_enough = "n_words - width + 1 >= n_needed"
    max_overlap = "least(offset, position) + least(n_shingles - offset, n_words - width + 1 - position)"
    is_word_match = "words[no + skip] <=> get(around, start - first + no + skip)"
    is_shingle_match = f"forall(sequence(0, width - 1), skip -> {is_word_match})"
    matched_shingles = f"filter(sequence(0, n_shingles - 1), no -> {is_shingle_match})"
    # Use a generator instead of a projection so texts are tokenized once, not once per word.
    tokenized = struct(
        _split_words(col("window")).alias("words"),
        _split_words(col("context").cast("string")).alias("around"),
    )
    return (
        candidates.where(f"{is_long_enough} AND {max_overlap} >= n_needed")
        .select("*", expr("position - offset AS start"), inline(array(tokenized)))
        .where(f"size({matched_shingles}) >= n_needed")
        .selectExpr(
            "row_key",
            "window",
            "greatest(start, 0) AS start",
            "int(least(start + size(words), n_words)) AS end",
        )
    )


def _extract_shingles(chunk: pa.RecordBatch, max_width: int) -> Columns:
    words = TokenizedTexts(chunk["text"], NOT_PUNCTUATION)
    widths = np.minimum(words.counts, max_width)
    counts = words.counts - widths + 1
    positions = ranges(words.first[:-1], counts)
    window_indices = words.text_of[positions]
    return {
        "window": chunk["text"].take(window_indices),
        "width": widths[window_indices],
        "n_shingles": counts[window_indices],
        "offset": positions - words.first[window_indices],
        "token": words.span_hashes(positions, positions + widths[window_indices]).view(
            np.int64
        ),
    }


def _count_tokens(chunk: pa.RecordBatch, screen: _TokenBitmap) -> Columns:
    _, tokens = screen.passing(TokenizedTexts(chunk["text"], NOT_PUNCTUATION))
    distinct_tokens, counts = np.unique(tokens, return_counts=True)
    return {"token": distinct_tokens, "n": counts}


def _find_prefix_occurrences(
    chunk: pa.RecordBatch, screen: _TokenBitmap, reach: int
) -> Columns:
    """Find candidate prefix shingles and their context, which starts at word position ``first``."""
    words = TokenizedTexts(chunk["text"], NOT_PUNCTUATION)
    positions, tokens = screen.passing(words)
    text_indices = words.text_of[positions]
    text_starts = words.first[text_indices]
    context_first = np.maximum(positions - reach + 1, text_starts)
    context_last = np.minimum(positions + reach, words.first[text_indices + 1]) - 1
    byte_ranges = zip(
        words.starts[context_first].tolist(),
        words.ends[context_last].tolist(),
        strict=True,
    )
    contexts = [words.data[start:end].tobytes() for start, end in byte_ranges]
    occurrences = {
        "token": tokens,
        "position": positions - text_starts,
        "first": context_first - text_starts,
        "context": pa.array(contexts, pa.binary()),
    }
    return {
        "row_key": chunk["row_key"],
        "n_words": words.counts,
        "seen": as_lists(occurrences, np.bincount(text_indices, minlength=len(chunk))),
    }
