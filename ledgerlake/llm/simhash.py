"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

If two fingerprints differ in at most d bits, they match on at least one block of any partition of
the bits into d + 1 blocks. Distinct fingerprints are therefore bucketed by each block, and
distances are verified within buckets. Oversized buckets are split the same way, using the bits on
which their members still differ. No edge is missed, and every bucket compared has a bounded size.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from ledgerlake.graph.components import label_connected_components
from ledgerlake.graph.forest import UnionFind
from ledgerlake.llm.batches import Columns, as_bytes, map_chunks
from ledgerlake.llm.rows import (
    ROW_KEY_DDL,
    join_salted,
    select_keyed_texts,
    select_one_row_per_key,
)
from ledgerlake.staging import StagedResult, stage

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 0xFFFF


@dataclass(frozen=True)
class SimHashRules:
    """SimHash settings. Texts are tokenized on ASCII whitespace, with A-Z lowercased.

    Attributes:
        shingle_words: Words per shingle. A fingerprint bit is set if it is set in over half of the
            shingles' XXH64 hashes. A shorter text is one shingle, and a text with no words has
            fingerprint zero.
        max_distance: Maximum Hamming distance at which two fingerprints are linked.
        max_bucket: Maximum bucket size for pairwise comparison. Does not affect the results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_bucket: int = 1024

    def __post_init__(self):
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "max_bucket must be at least 2 ** max_distance, or no split may help"
            )


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null, empty and blank texts share fingerprint zero and are linked like any others.
    """
    hashed, representatives = _find_representatives(docs, rules)
    return join_salted(hashed.rows, representatives.rows, "fingerprint").select(
        "row_key.doc_id",
        lower(lpad(F.hex("fingerprint"), _BITS // 4, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep exactly one row with the smallest id in each component, preserving all columns."""
    hashed, representatives = _find_representatives(docs, rules)
    with hashed, representatives:
        joined = join_salted(hashed.rows, representatives.rows, "fingerprint")
        return select_one_row_per_key(docs, joined.where("row_key = keeper"))


def cluster_fingerprints(fingerprints: DataFrame, rules: SimHashRules) -> StagedResult:
    """Return ``node`` and component ``label`` for each distinct ``fingerprint`` with an edge."""
    find_pairs = partial(_find_close_pairs, max_distance=rules.max_distance)
    block_masks = _build_block_masks(col("varying"), rules.max_distance + 1).alias(
        "blocks"
    )
    initial_masks = _build_initial_block_masks(rules.max_distance + 1).alias("blocks")
    pending = fingerprints.select("fingerprint", lit(0).alias("bucket"), initial_masks)
    edges = []
    with ExitStack() as stack:
        while True:
            members = pending.withColumn("block", explode("blocks")).selectExpr(
                "fingerprint", "xxhash64(bucket, block, fingerprint & block) AS bucket"
            )
            stats = members.groupBy("bucket").agg(
                count("*").alias("n"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            oversized_df = stats.where(col("n") > rules.max_bucket).select(
                "bucket", block_masks
            )
            oversized = stack.enter_context(stage(oversized_df))
            buckets = (
                oversized.join_to(members, "bucket", how="anti")
                .groupBy("bucket")
                .agg(collect_list("fingerprint").alias("members"))
                .where("size(members) > 1")
            )
            edges.append(
                map_chunks(buckets, find_pairs, "a bigint, b bigint", by="members")
            )
            if not oversized.n_rows:
                return label_connected_components(reduce(DataFrame.union, edges))
            pending = stack.enter_context(
                stage(oversized.join_to(members, "bucket"))
            ).rows


def _find_representatives(
    docs: DataFrame, rules: SimHashRules
) -> tuple[StagedResult, StagedResult]:
    """Return each row's ``fingerprint`` and each fingerprint's representative (``keeper``).

    The representative is the smallest row key in the component, with null ids sorted last.
    """
    hash_fn = partial(_compute_fingerprints, shingle_words=rules.shingle_words)
    hashed = stage(
        map_chunks(
            select_keyed_texts(docs), hash_fn, f"{ROW_KEY_DDL}, fingerprint bigint"
        )
    )
    min_key = F.min(struct(isnull("row_key.doc_id").alias("is_last"), "row_key"))
    with (
        stage(
            hashed.rows.groupBy("fingerprint").agg(min_key.alias("lowest"))
        ) as distinct,
        cluster_fingerprints(distinct.rows, rules) as labels,
    ):
        linked = labels.rows.withColumnRenamed("node", "fingerprint").hint("merge")
        by_label = distinct.rows.join(linked, "fingerprint").groupBy("label")
        component_mins = join_salted(
            linked, by_label.agg(F.min("lowest").alias("lowest")), "label"
        )
        candidates = distinct.rows.unionByName(component_mins.drop("label"))
        representatives = stage(
            candidates.groupBy("fingerprint").agg(
                F.min("lowest").row_key.alias("keeper")
            )
        )
    return hashed, representatives


def _build_initial_block_masks(n_blocks: int) -> Column:
    """Distribute all bits round-robin across ``n_blocks`` masks."""
    masks = [
        sum(1 << i for i in range(offset, _BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _build_block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Distribute the bits set in ``varying_bits`` round-robin across ``n_blocks`` masks."""
    single_bits = array(*(shiftleft(lit(1).cast("bigint"), i) for i in range(_BITS)))
    bits = F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block_idx: Column) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % n_blocks == block_idx)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    buffer = b"".join(
        _compute_fingerprint(text, shingle_words) for text in as_bytes(batch["text"])
    )
    return {"row_key": batch["row_key"], "fingerprint": np.frombuffer(buffer, np.int64)}


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Columns:
    """Return enough edges to connect all pairs within ``max_distance`` in each bucket."""
    members = batch["members"].flatten().to_numpy()
    bits = members.view(np.uint64)
    sizes = np.diff(batch["members"].offsets)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    union_find = UnionFind(len(members))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        union_find.link(matches, matches + offset)
    return union_find.edges(members)
