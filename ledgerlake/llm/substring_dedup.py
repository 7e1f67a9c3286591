"""Remove passages duplicated from earlier documents using paragraph-level MinHash banding.

Each paragraph gets a banded MinHash signature. Collisions are verified by exact Jaccard similarity,
and each connected component of similar paragraphs is kept only in its earliest document.

Paragraph similarity misses passages that are pasted into the middle of a paragraph or span many
short ones. Every sliding window of ``passage_words`` words is therefore also treated as a
paragraph, with a single band of one minimum hash, and is verified by equality. Adjacent windows
usually share a minimum and are grouped into one segment; only colliding segments are expanded.

Paragraphs and segments are both called units. Exact copies of a unit share one node, and only its
earliest document is reread for verification. Words, shingles and passages are identified by 64-bit
hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgerlake.llm.batches import (
    Columns,
    as_bytes,
    as_lists,
    map_chunks,
    with_chunk_results,
)
from ledgerlake.llm.minhash import Banding, find_similar_components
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
)
from ledgerlake.llm.words import NOT_SPACE, TokenizedTexts, ranges
from ledgerlake.staging import StagedResult, stage

_UNITS_DDL = f"{ROW_KEY_DDL}, node bigint, is_paragraph boolean, start int"
_MAX_DOC_ID = 2**63 - 1
# Fraction of a window covered by its minimum hash, long enough to avoid matching common phrases.
_ANCHOR_SHARE = 0.25


@dataclass(frozen=True)
class PassageRules:
    """Passage deduplication settings.

    Paragraphs end at line feeds. Words are split on ASCII whitespace, with A-Z lowercased.

    Attributes:
        paragraph_words: Minimum paragraph length. Shorter paragraphs are removed only as part of a
            duplicate passage.
        passage_words: Window length. Any window also found in an earlier document is removed.
        shingle_words, similarity: Shingle length and Jaccard threshold for linking paragraphs.
        recall: Minimum probability that two such paragraphs collide in at least one band.
        max_block: Approximate number of paragraphs compared pairwise in one task.
    """

    paragraph_words: int = 30
    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    max_block: int = 128

    def __post_init__(self):
        if self.paragraph_words < self.shingle_words:
            raise ValueError("a paragraph must hold at least one shingle")


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove paragraphs and passages that also appear in a document with a smaller id.

    Adds ``n_removed`` (word count), ``removed`` (spans of zero-based word offsets) and
    ``copied_from`` (ids of the earliest source documents). Whitespace around a span is preserved,
    as are duplicates within a document or between rows with the same id. Texts with nothing to
    remove, including nulls, are returned unchanged.
    """
    with _find_spans_to_remove(docs, rules) as spans:
        copied_from = sort_array(collect_set("owner")).alias("copied_from")
        merged_spans = stage(merge_spans(spans.rows, copied_from))
    has_spans = col("spans").isNotNull()
    removed = coalesce("spans", array())
    input_text = when(has_spans, col("row.text")).otherwise("").alias("text")
    joined = join_text_results(packed(docs, row_key()), merged_spans.rows)
    return unpack_rows(
        with_chunk_results(
            joined, _remove_spans, "text binary", input_text, removed.alias("spans")
        ),
        text=when(has_spans, col("found.text").cast("string")).otherwise(
            col("row.text")
        ),
        n_removed=total_length(removed),
        removed=removed,
        copied_from=coalesce("copied_from", array()),
    )


def _rank() -> Column:
    return coalesce("row_key.doc_id", lit(_MAX_DOC_ID))


def _find_spans_to_remove(docs: DataFrame, rules: PassageRules) -> StagedResult:
    """Return ``row_key``, ``start``, ``end`` and ``owner`` for spans seen in earlier documents."""
    signature_fn = partial(_compute_unit_signatures, rules=rules)
    signatures = map_chunks(
        select_keyed_texts(docs),
        signature_fn,
        f"{_UNITS_DDL}, end int, bands array<bigint>",
    )
    with stage(signatures) as units:
        collisions = stage(_find_band_collisions(units.rows))
        candidates = stage(_find_candidates(units.rows.drop("bands"), collisions.rows))
    with collisions, candidates, stage(
        _build_candidate_shingles(docs, candidates.rows, rules)
    ) as shingled:
        paragraphs = shingled.rows.where("is_paragraph").dropDuplicates(["node"])
        sets = paragraphs.select("node", array_distinct("shingles").alias("shingles"))
        colliding = collisions.rows.where("is_paragraph").drop("is_paragraph")
        with find_similar_components(
            colliding, sets, rules.similarity, rules.max_block
        ) as labels:
            spans = _assign_component_owners(candidates.rows, labels.rows).unionByName(
                _find_duplicate_runs(
                    shingled.rows.where("NOT is_paragraph"), rules.passage_words
                )
            )
            return stage(spans.where(_rank() > col("owner")))


def _find_band_collisions(units: DataFrame) -> DataFrame:
    """Return the distinct members of band buckets that contain more than one node."""
    members = units.select("node", "is_paragraph", explode("bands").alias("band"))
    is_shared = (F.min("node") != F.max("node")).alias("is_shared")
    buckets = members.groupBy("band").agg(is_shared).where("is_shared")
    return join_salted(members, buckets, "band", how="semi").distinct()


def _find_candidates(units: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return units found in several documents or with a band collision, with their ``owner``."""
    occurrences = units.select("node", _rank().alias("rank"))
    nodes = (
        occurrences.unionByName(collisions.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("rank").alias("owner"),
            F.max("rank").alias("last"),
            bool_or(isnull("rank")).alias("collides"),
        )
    )
    return join_salted(
        units, nodes.where("collides OR owner < last").drop("last"), "node"
    )


def _build_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Hash the shingles of each colliding paragraph and the windows of each colliding segment."""
    units_to_verify = (
        candidates.where(col("collides") & (_rank() == col("owner")))
        .groupBy("row_key")
        .agg(collect_set(struct("node", "is_paragraph", "start", "end")).alias("units"))
    )
    owner_texts = join_text_results(
        select_keyed_texts(docs), units_to_verify, how="inner"
    )
    ddl = f"{_UNITS_DDL}, shingles array<bigint>"
    return map_chunks(owner_texts, partial(_compute_unit_shingles, rules=rules), ddl)


def _assign_component_owners(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return candidate spans, assigning linked paragraphs to their component's earliest owner."""
    linked = (
        candidates.where("collides AND is_paragraph").select("node", "owner").distinct()
    )
    by_label = linked.join(labels.hint("merge"), "node").groupBy("label")
    earliest = join_salted(
        labels, by_label.agg(F.min("owner").alias("earliest")), "label"
    )
    return join_salted(candidates, earliest, "node", how="left").select(
        "row_key", "start", "end", coalesce("earliest", "owner").alias("owner")
    )


def _find_duplicate_runs(segments: DataFrame, n_words: int) -> DataFrame:
    """Return the spans of segment windows that appear in more than one document."""
    windows = segments.select(
        "row_key", "start", posexplode("shingles").alias("skipped", "run")
    )
    owners = windows.groupBy("run").agg(
        F.min(_rank()).alias("owner"), F.max(_rank()).alias("last")
    )
    return join_salted(
        windows, owners.where("owner < last").drop("last"), "run"
    ).selectExpr(
        "row_key",
        "start + skipped AS start",
        f"start + skipped + {n_words} AS end",
        "owner",
    )


def _compute_unit_signatures(batch: pa.RecordBatch, rules: PassageRules) -> Columns:
    """Compute paragraph and segment signatures, emitting bands for only one copy per batch."""
    words = TokenizedTexts(batch["text"], NOT_SPACE)
    banding = Banding.tuned(rules.similarity, rules.recall)
    paragraphs = _extract_paragraphs(words, rules, banding)
    segments = _extract_segments(words, rules)
    starts, ends, bands = map(np.concatenate, zip(paragraphs, segments, strict=True))
    is_paragraph = np.arange(len(starts)) < len(paragraphs[0])
    text_idx = words.text_of[starts]
    n_bands = np.where(is_paragraph, banding.n_bands, 1)
    nodes = (words.span_hashes(starts, ends) + is_paragraph).view(np.int64)
    is_first = np.zeros(len(nodes), bool)
    is_first[np.unique(nodes, return_index=True)[1]] = True
    return {
        "row_key": batch["row_key"].take(text_idx),
        "node": nodes,
        "is_paragraph": is_paragraph,
        "start": starts - words.first[text_idx],
        "end": ends - words.first[text_idx],
        "bands": as_lists(
            bands[np.repeat(is_first, n_bands)].view(np.int64), n_bands * is_first
        ),
    }


def _extract_paragraphs(
    words: TokenizedTexts, rules: PassageRules, banding: Banding
) -> tuple[np.ndarray, ...]:
    """Return start and end word offsets and band keys for paragraphs meeting the minimum length."""
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    boundaries = np.union1d(words.first, line_starts)
    eligible = np.flatnonzero(np.diff(boundaries) >= rules.paragraph_words)
    starts = boundaries[eligible]
    ends = boundaries[eligible + 1]
    keys = banding.keys(
        words.shingles(rules.shingle_words), starts, ends - rules.shingle_words + 1
    )
    return starts, ends, keys.ravel()


def _extract_segments(
    words: TokenizedTexts, rules: PassageRules
) -> tuple[np.ndarray, ...]:
    """Return the start and end word offsets and the minimum hash of each segment."""
    width = max(1, int(_ANCHOR_SHARE * rules.passage_words))
    min_hashes, n_hashes = words.shingles(width), 1
    while step := min(n_hashes, rules.passage_words - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width, n_hashes = width + step, n_hashes + step
    windows = words.with_room(np.arange(len(min_hashes)), rules.passage_words)
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (np.diff(min_hashes[windows]) != 0) | (
        np.diff(words.text_of[windows]) != 0
    )
    starts = windows[is_boundary[:-1]]
    return starts, windows[is_boundary[1:]] + rules.passage_words, min_hashes[starts]


def _compute_unit_shingles(batch: pa.RecordBatch, rules: PassageRules) -> Columns:
    words = TokenizedTexts(batch["text"], NOT_SPACE)
    units = batch["units"]
    nodes, is_paragraph, starts, ends = (
        np.asarray(field) for field in units.flatten().flatten()
    )
    text_idx = np.repeat(np.arange(len(units)), np.diff(units.offsets))
    widths = np.where(is_paragraph, rules.shingle_words, rules.passage_words)
    counts = ends - starts - widths + 1
    shingle_starts = ranges(words.first[text_idx] + starts, counts)
    shingles = words.span_hashes(
        shingle_starts, shingle_starts + np.repeat(widths, counts)
    )
    return {
        "row_key": batch["row_key"].take(text_idx),
        "node": nodes,
        "is_paragraph": is_paragraph,
        "start": starts,
        "shingles": as_lists(shingles.view(np.int64), counts),
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove the given word spans from each text."""
    words = TokenizedTexts(batch["text"], NOT_SPACE)
    counts = np.diff(batch["spans"].offsets)
    text_starts = np.repeat(words.first[:-1], counts)
    starts, ends = (
        text_starts + field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    byte_spans = np.split(
        np.stack(words.offsets(starts, ends), axis=1), np.cumsum(counts)[:-1]
    )
    return {
        "text": [
            b"".join(
                text[start:end]
                for start, end in batched([0, *spans.flat, len(text)], 2)
            )
            for text, spans in zip(as_bytes(batch["text"]), byte_spans, strict=True)
        ]
    }
