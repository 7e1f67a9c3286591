"""Tests for Patricia tries and exact deduplication, with and without spilling."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from ledgerlake.llm.patricia import PatriciaTrie
from tests.helpers import assert_same_rows
from tests.llm.corpus import edge_case_texts, random_text, make_texts_df

ENTRIES = st.lists(
    st.tuples(
        st.text("ab", max_size=7).map(str.encode), st.none() | st.integers(), st.just(1)
    )
)


def aggregate_entries(entries: list[tuple]) -> set[tuple]:
    return {
        (
            text,
            min(
                (
                    doc_id
                    for entry_text, doc_id, _ in entries
                    if entry_text == text and doc_id is not None
                ),
                default=None,
            ),
            sum(count for entry_text, _, count in entries if entry_text == text),
        )
        for text, _, _ in entries
    }


@given(ENTRIES, st.sets(st.integers(0, 30)))
def test_each_key_is_fully_aggregated_in_trie_or_fully_spilled(entries, spill_after):
    trie, spilled = PatriciaTrie(), []
    for i, entry in enumerate(entries):
        if not trie.insert(*entry):
            spilled.append(entry)
        if i in spill_after:
            spilled += trie.spill()
    assert set(trie) | aggregate_entries(spilled) == aggregate_entries(entries)
    assert bool(list(trie)) == bool(entries)


def test_trie_compresses_shared_prefix_and_supports_deep_nesting():
    trie = PatriciaTrie()
    for length in range(1_500):
        trie.insert(b"p" * 100_000 + b"a" * length, length, 1)
    assert trie.n_bytes < 1_000_000
    assert sorted(entry.smallest for entry in trie) == list(range(1_500))


@pytest.mark.parametrize("max_trie_bytes", [1 << 20, 5_000])
def test_duplicate_groups_match_with_and_without_spilling(spark, max_trie_bytes):
    rng = Random(2)
    texts = [f"<html>{random_text(rng, 3, 'ab')}" for _ in range(100)]
    docs = [
        (doc_id, texts[0] if doc_id % 3 else rng.choice(texts))
        for doc_id in range(-300, 300)
    ]
    ids_by_text = {
        text: [doc_id for doc_id, doc_text in docs if doc_text == text]
        for text in texts
    }
    groups_df = find_exact_duplicate_groups(
        make_texts_df(spark, docs), max_trie_bytes=max_trie_bytes
    )
    expected = [
        (
            doc_id,
            ids_by_text[text][0],
            len(ids_by_text[text]),
            doc_id == ids_by_text[text][0],
        )
        for doc_id, text in docs
    ]
    assert_same_rows(groups_df.drop("text_sha256"), expected)


def test_keeps_one_row_per_text_even_with_identical_rows(spark):
    docs_df = make_texts_df(spark, edge_case_texts())
    deduped_df = drop_exact_duplicates(docs_df, keep="largest")
    assert deduped_df.columns == docs_df.columns
    texts = [text or "" for text in deduped_df.toArrow()["text"].to_pylist()]
    assert sorted(texts) == sorted({text or "" for _, text in edge_case_texts()})
