"""Cluster shingle sets using MinHash LSH for candidates and exact Jaccard for verification.

Sets in the same LSH bucket are compared in bounded-size blocks, each emitting only a spanning
forest of its edges. Oversized buckets are hash-partitioned into multiple blocks. This almost always
connects the bucket; otherwise an exact prefix-filter join finds the edges between its components.
Buckets are therefore never truncated or expanded into all pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlake.graph.components import label_connected_components
from ledgerlake.graph.contraction import relabel
from ledgerlake.graph.forest import UnionFind
from ledgerlake.llm.batches import Columns, limit_arrow_batch_size, map_chunks
from ledgerlake.llm.rows import join_salted
from ledgerlake.llm.words import mix_bits
from ledgerlake.staging import StagedResult, stage

_MAX_HASHES = 48
_EPSILON = 1e-9


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all ``n_rows`` MinHash values match in any band."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float) -> Self:
        """Pick the most selective banding in the hash budget with ``recall`` at ``similarity``."""
        if similarity >= 1:
            return cls(1, _MAX_HASHES)
        best = None
        for n_rows in range(1, _MAX_HASHES + 1):
            n_bands = ceil(log(1 - recall) / log(1 - similarity**n_rows))
            if best and n_bands * n_rows > _MAX_HASHES:
                break
            best = cls(n_bands, n_rows)
        return best

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute a row of band keys for each non-empty range of shingle hashes."""
        hashes = np.append(shingles, np.uint64(0)).astype(np.uint32)
        bounds = np.stack([starts, ends], axis=1).ravel()
        seeds = mix_bits(
            mix_bits(np.arange(1, self.n_bands * self.n_rows + 1, dtype=np.uint64))
        )
        keys = np.tile(seeds[: self.n_bands], (len(starts), 1))
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes = np.minimum.reduceat(hashes * multiplier, bounds)[::2]
            keys[:, i % self.n_bands] = mix_bits(keys[:, i % self.n_bands] + min_hashes)
        return keys


def find_similar_components(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: float, max_block: int
) -> StagedResult:
    """Return ``node`` and its component ``label`` for each set connected to another.

    Args:
        collisions: Distinct ``band`` and ``node`` pairs.
        shingle_sets: Each ``node`` and its distinct ``shingles``.
        similarity: Minimum Jaccard similarity for an edge between sets that share a band.
        max_block: Approximate maximum number of sets compared pairwise in one task.
    """
    block_counts = collisions.groupBy("band").agg(
        F.ceil(count("*") / max_block).alias("n_blocks")
    )
    with stage(block_counts.where("n_blocks > 1")) as oversized_buckets:
        part = pmod(xxhash64("band", "node"), "n_blocks").alias("part")
        assignments = oversized_buckets.join_to(collisions, "band", how="left").select(
            "node", "band", part
        )
        labels = label_connected_components(
            _find_edges_within_blocks(assignments, shingle_sets, similarity)
        )
        if not oversized_buckets.n_rows:
            return labels
        members = assignments.where("part IS NOT NULL").withColumn("label", col("node"))
        unresolved_blocks = stage(
            _find_unresolved_blocks(relabel(members, labels, "label"), shingle_sets)
        )
    with unresolved_blocks:
        if not unresolved_blocks.n_rows:
            return labels
        missed_edges = _find_cross_component_edges(unresolved_blocks.rows, similarity)
    with missed_edges:
        if not missed_edges.n_rows:
            return labels
        with labels:
            return label_connected_components(missed_edges.rows.union(labels.rows))


def _compute_min_overlap(size_a, size_b, similarity: float):
    """Return the minimum intersection size needed to reach the given Jaccard similarity."""
    return (size_a + size_b) * (similarity / (1 + similarity)) - _EPSILON


def _find_edges_within_blocks(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    # Near-duplicates collide in most bands, so deduplicate blocks to verify each only once.
    blocks = (
        assignments.groupBy("band", "part")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
        .select(xxhash64("nodes").alias("block"), explode("nodes").alias("node"))
    )
    return (
        limit_arrow_batch_size(blocks.join(shingle_sets.hint("merge"), "node"))
        .groupBy("block")
        .agg(collect_list(struct("node", "shingles")).alias("members"))
        .mapInArrow(
            partial(_verify_blocks, similarity=similarity), "a bigint, b bigint"
        )
    )


def _verify_blocks(
    batches: Iterable[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, shingle_sets = batch["members"].values.flatten()
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy()
        forest = UnionFind(len(nodes))
        for start, end in pairwise(batch["members"].offsets.to_pylist()):
            block_shingles = shingles[offsets[start] : offsets[end]]
            block_forest = UnionFind(end - start)
            block_forest.link(
                *_find_similar_pairs(
                    block_shingles, np.diff(offsets[start : end + 1]), similarity
                )
            )
            forest.roots[start:end] = start + block_forest.roots
        yield pa.record_batch(forest.edges(nodes.to_numpy()))


def _find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, similarity: float
) -> tuple:
    """Find similar pairs within a block, using shingle bitmaps to compute intersection sizes."""
    vocabulary, bit_idx = np.unique(shingles, return_inverse=True)
    bitmaps = np.zeros((len(sizes), len(vocabulary) // 64 + 1), np.int64)
    np.bitwise_or.at(
        bitmaps,
        (np.repeat(np.arange(len(sizes)), sizes), bit_idx // 64),
        1 << bit_idx % 64,
    )
    bitmaps = bitmaps.view(np.uint64)
    overlaps = np.stack(
        [np.bitwise_count(bitmaps & bitmap).sum(axis=1) for bitmap in bitmaps]
    )
    return np.nonzero(
        overlaps >= _compute_min_overlap(sizes, sizes[:, None], similarity)
    )


def _find_unresolved_blocks(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each member of a bucket spanning multiple components to exactly one ``block``."""
    spans_components = (F.min("label") != F.max("label")).alias("is_mixed")
    buckets = members.groupBy("band").agg(spans_components).where("is_mixed")
    return (
        join_salted(members, buckets, "band", how="semi")
        .groupBy("node", "label")
        .agg(xxhash64(F.min("band"), min_by("part", "band")).alias("block"))
        .join(shingle_sets, "node")
        .groupBy("block")
        .agg(collect_list(struct("node", "label", "shingles")).alias("members"))
    )


def _select_prefix_shingles(blocks: DataFrame, similarity: float) -> StagedResult:
    """Select the rarest shared shingles of each ``node`` for prefix filtering.

    The prefix ends when too few shingles remain (``room``) to reach the similarity threshold. Sets
    in a block overlap heavily, so each shingle is counted and looked up only once per block.
    """
    block_tokens = blocks.select("block", flatten("members.shingles").alias("tokens"))
    token_counts = map_chunks(
        block_tokens, _count_tokens, "block bigint, token bigint, n bigint", by="tokens"
    )
    prefix_length_sql = (
        f"size(shared) - int(ceil(size(shingles) * {similarity}D - {_EPSILON})) + 1"
    )
    prefix_sql = f"slice(shared, 1, greatest({prefix_length_sql}, 0))"
    group_key_sql = "struct(token, label, size(shingles) AS size, size(shared) - place AS room) AS kind"
    with stage(token_counts) as counts:
        totals = (
            counts.rows.groupBy("token")
            .agg(F.sum("n").alias("total"))
            .where("total > 1")
        )
        return stage(
            join_salted(counts.rows, totals, "token")
            .groupBy("block")
            .agg(
                sort_array(collect_list(struct("total", "token"))).token.alias(
                    "by_rarity"
                )
            )
            .join(blocks, "block")
            .select("by_rarity", inline("members"))
            .withColumn("shared", array_intersect("by_rarity", "shingles"))
            .select("*", posexplode(expr(prefix_sql)).alias("place", "token"))
            .selectExpr("node", group_key_sql)
        )


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    blocks = chunk["block"].take(chunk["tokens"].value_parent_indices())
    pairs = pa.table({"block": blocks, "token": chunk["tokens"].flatten()})
    counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    block, token, n = (
        counts[name].to_numpy() for name in ("block", "token", "count_all")
    )
    return {"block": block, "token": token, "n": n}


def _find_cross_component_edges(blocks: DataFrame, similarity: float) -> StagedResult:
    """Return an edge (``a``, ``b``) for every pair of similar sets with different labels.

    Uses positional filtering: with shingles sorted rarest first, both sets must have enough left
    (``room``) at their first common shingle to reach the required overlap. The filter runs on
    groups with the same shingle, label, size and room, so members of a large component are never
    compared with each other.
    """

    def can_reach_min_overlap(a: Column, b: Column) -> Column:
        return least(a.room, b.room) >= _compute_min_overlap(
            a["size"], b["size"], similarity
        )

    a, b = col("kind_a"), col("kind_b")
    shingle_sets = blocks.select(inline("members"))
    with _select_prefix_shingles(blocks, similarity) as prefixes:
        group_keys = prefixes.rows.select("kind").distinct()
        smaller_set_keys = group_keys.toDF("kind_b").where(can_reach_min_overlap(b, b))
        join_condition = (
            (a.token == b.token) & (a.label != b.label) & (a["size"] >= b["size"])
        )
        candidate_pairs = (
            group_keys.toDF("kind_a")
            .join(smaller_set_keys, join_condition & can_reach_min_overlap(a, b))
            .join(prefixes.rows.toDF("a", "kind_a"), "kind_a")
            .join(prefixes.rows.toDF("b", "kind_b"), "kind_b")
            .select("a", "b")
            .distinct()
            .join(shingle_sets.selectExpr("node AS a", "shingles AS set_a"), "a")
            .join(shingle_sets.selectExpr("node AS b", "shingles AS set_b"), "b")
        )
        min_overlap = _compute_min_overlap(size("set_a"), size("set_b"), similarity)
        is_similar = size(array_intersect("set_a", "set_b")) >= min_overlap
        return stage(candidate_pairs.where(is_similar).select("a", "b"))
