"""Test SimHash connected components against a brute-force pairwise comparison."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad, xxhash64
from xxhash import xxh64_intdigest

from ledgerlake.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    brute_force_components,
    replace_random_words,
    components_from_labels,
    edge_case_texts,
    random_text,
    make_texts_df,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def are_close(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 3


@pytest.fixture(scope="module")
def judged() -> list[tuple]:
    """Return (ID, text, fingerprint, component) for edge cases and successively edited copies."""
    rng = Random(3)
    docs, text = edge_case_texts(), random_text(rng, 300)
    for doc_id in range(100, 160):
        docs.append((doc_id, text := replace_random_words(rng, text, 1)))
    fingerprints = [fingerprint(text) for _, text in docs]
    component_ids = {}
    for component in brute_force_components(fingerprints, are_close):
        ids = {
            member_id
            for (member_id, _), fp in zip(docs, fingerprints, strict=True)
            if fp in component
        }
        component_ids |= dict.fromkeys(component, min(ids - {None}, default=None))
    return [
        (*doc, fp, component_ids[fp])
        for doc, fp in zip(docs, fingerprints, strict=True)
    ]


def test_components_match_brute_force(cluster_like, judged):
    actual_df = find_near_duplicate_groups(
        make_texts_df(cluster_like, [row[:2] for row in judged])
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, f"{fp:016x}", component_id)
            for doc_id, _, fp, component_id in judged
        ],
    )


def test_keeps_one_row_per_component_with_duplicate_input_rows(spark, judged):
    docs_df = make_texts_df(spark, [row[:2] for row in judged] * 2)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    component_ids = {fp: doc_id for _, _, fp, doc_id in judged}
    expected = [
        (component_ids[min(component)],)
        for component in brute_force_components(component_ids, are_close)
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    actual_df = find_near_duplicate_groups(make_texts_df(spark, [(1, " Two\tWÖRDS\n")]))
    spark_hash = lower(lpad(F.hex(xxhash64(lit("two wÖrds"))), 16, "0"))
    assert actual_df.where(col("fingerprint") == spark_hash).count() == 1


@pytest.mark.parametrize("max_bucket", [8, 1024])
def test_splitting_oversized_buckets_preserves_components(spark, max_bucket):
    rng = Random(4)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 2))]
    fingerprints = {
        sum(rng.sample(bit_masks, rng.choice([4, 5, 6]))) for _ in range(900)
    }
    fingerprints_df = frame(spark, "fingerprint bigint", [(fp,) for fp in fingerprints])
    actual = cluster_fingerprints(fingerprints_df, SimHashRules(max_bucket=max_bucket))
    expected = {
        component
        for component in brute_force_components(fingerprints, are_close)
        if len(component) > 1
    }
    assert len(expected) > 5 and components_from_labels(actual.rows) == expected
