"""Test paragraph and passage deduplication against a brute-force reference implementation."""

from random import Random

import numpy as np
import pytest

from ledgerlake.llm.minhash import Banding, find_similar_components
from ledgerlake.llm.substring_dedup import PassageRules, drop_repeated_passages
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    brute_force_components,
    replace_random_words,
    components_from_labels,
    random_text,
    make_texts_df,
)


def are_similar(a: frozenset, b: frozenset) -> bool:
    return 5 * len(a & b) >= 4 * len(a | b)


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def brute_force_dedup(docs: list[tuple]) -> dict[int, list[str]]:
    """Return each document's words after deduplication. `docs` must be sorted by ID."""
    passages = []
    for doc_id, text in docs:
        start = 0
        for words in map(str.split, text.split("\n")):
            if len(words) >= 30:
                span = range(start, start + len(words))
                passages.append((doc_id, span, frozenset(word_ngrams(words, 5))))
            start += len(words)
        ngrams = enumerate(word_ngrams(text.split(), 50))
        passages += [
            (doc_id, range(start, start + 50), ngram) for start, ngram in ngrams
        ]
    first_doc_ids = {content: doc_id for doc_id, _, content in reversed(passages)}
    paragraphs = [
        content for content in first_doc_ids if isinstance(content, frozenset)
    ]
    for component in brute_force_components(paragraphs, are_similar):
        first_doc_ids |= dict.fromkeys(
            component, min(map(first_doc_ids.get, component))
        )
    removed = {
        (doc_id, i)
        for doc_id, span, content in passages
        if first_doc_ids[content] < doc_id
        for i in span
    }
    return {
        doc_id: [
            word for i, word in enumerate(text.split()) if (doc_id, i) not in removed
        ]
        for doc_id, text in docs
    }


@pytest.mark.parametrize("max_block", [128, 3])
def test_removals_match_brute_force(spark, max_block):
    rng = Random(5)
    shared_texts = [
        random_text(rng, n_words) for n_words in (29, 30, 49, 50, 51, 70, 120, 200)
    ]

    def make_paragraph() -> str:
        copy = replace_random_words(
            rng, rng.choice(shared_texts), rng.choice([0, 0, 1, 2, 4])
        )
        embedded_copy = (
            f"{random_text(rng, rng.randint(1, 60))} {copy} {random_text(rng, 9)}"
        )
        return rng.choice(
            [random_text(rng, 40), copy, copy.replace("a ", "a\n"), embedded_copy]
        )

    docs = [
        (doc_id, "\n".join(make_paragraph() for _ in range(4))) for doc_id in range(80)
    ]
    actual_df = drop_repeated_passages(
        make_texts_df(spark, docs), PassageRules(max_block=max_block)
    )
    rows = actual_df.collect()
    expected = brute_force_dedup(docs)
    assert {row.doc_id: row.text.split() for row in rows} == expected
    n_removed = {
        doc_id: len(text.split()) - len(expected[doc_id]) for doc_id, text in docs
    }
    assert {row.doc_id: row.n_removed for row in rows} == n_removed


def test_handles_edge_case_rows(spark):
    rng = Random(6)
    passage = "Ünï " + random_text(rng, 59)
    repeated_line = random_text(rng, 60)
    suffix = random_text(rng, 20)
    docs = [
        (1, passage),
        (1, passage),
        (2, f"é  é {passage.replace('a', 'A')}\t{suffix}"),
        (None, passage),
        (3, f"{repeated_line}\n{repeated_line}"),
        (4, None),
        (5, ""),
        (6, "again " * 30_000),
        (7, "again " * 50),
    ]
    actual_df = drop_repeated_passages(make_texts_df(spark, docs))
    assert_same_rows(
        actual_df.selectExpr(
            "doc_id", "text", "removed.start", "removed.end", "copied_from"
        ),
        [
            *((*doc, [], [], []) for doc in docs if doc[0] in (1, 3, 4, 5, 6)),
            (2, f"é  é \t{suffix}", [2], [62], [1]),
            (None, "", [0], [60], [1]),
            (7, " ", [0], [50], [6]),
        ],
    )


def test_tuned_banding_meets_target_recall_at_similarity_threshold():
    banding = Banding.tuned(similarity=0.8, recall=0.995)
    shingles = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    starts = np.arange(0, len(shingles), 100)
    base_keys, similar_keys, dissimilar_keys = (
        banding.keys(shingles, starts + start_offset, starts + end_offset)
        for start_offset, end_offset in ((0, 90), (10, 100), (80, 100))
    )
    assert banding.recall(0.8) >= 0.995
    assert (base_keys == similar_keys).any(axis=1).mean() >= 0.99
    assert (base_keys == dissimilar_keys).any(axis=1).mean() <= 0.01


def test_sparsely_connected_hot_bucket_preserves_components(cluster_like):
    rng = Random(8)
    sets = list(
        {frozenset([*range(14), *rng.sample(range(20, 45), 5)]) for _ in range(60)}
    )
    sets += [
        frozenset([*range(14), *range(100 * i, 100 * i + i % 7)]) for i in range(1, 7)
    ]
    rows = [(0, node, list(shingles)) for node, shingles in enumerate(sets)]
    nodes_df = frame(
        cluster_like, "band bigint, node bigint, shingles array<bigint>", rows
    )
    actual = find_similar_components(
        nodes_df.drop("shingles"), nodes_df.drop("band"), 0.9, max_block=4
    )
    components = brute_force_components(
        range(len(sets)),
        lambda a, b: 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]),
    )
    expected = {component for component in components if len(component) > 1}
    assert len(expected) > 1 and components_from_labels(actual.rows) == expected
