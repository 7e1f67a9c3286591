"""Tests that the prefix-filtered decontamination join matches a brute-force search."""

from random import Random

import pytest

from ledgerlake.llm import decontamination
from ledgerlake.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import make_texts_df

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str, items: list[tuple], rules: OverlapRules
) -> tuple[int, list[int]]:
    words = text.split()
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        for window_start in range(max(1, len(item.split()) - rules.window_words + 1)):
            window = item.split()[window_start : window_start + rules.window_words]
            shingle_size = min(len(window), rules.shingle_words)
            offsets = range(len(window) - shingle_size + 1)
            for start in range(-len(window), len(words)):
                n_contained = sum(
                    start + offset >= 0
                    and words[start + offset :][:shingle_size]
                    == window[offset : offset + shingle_size]
                    for offset in offsets
                )
                if n_contained >= rules.containment * len(offsets):
                    hit_positions.update(
                        range(max(start, 0), min(start + len(window), len(words)))
                    )
                    item_ids.add(item_id)
    return len(hit_positions), sorted(item_ids)


def make_small_vocabulary_texts(rng: Random, lengths: list[int]) -> list[tuple]:
    """Generate texts from a small vocabulary so that partial matches are common."""
    return [(i, " ".join(rng.choices("abcd", k=n))) for i, n in enumerate(lengths)]


@pytest.mark.parametrize(
    ("rules", "item_lengths", "screen_bits"),
    [
        (OverlapRules(window_words=5), [2, 3, 4, 5, 9, 20], 1 << 27),
        (OverlapRules(window_words=5), [1, 12, 30], 64),
        (
            OverlapRules(window_words=9, shingle_words=2, containment=0.625),
            [7, 9, 15],
            1 << 27,
        ),
    ],
)
def test_hits_match_brute_force(
    cluster_like, monkeypatch, rules, item_lengths, screen_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SCREEN_BITS", screen_bits)
    rng = Random(9)
    docs = make_small_vocabulary_texts(rng, list(range(70)))
    items = make_small_vocabulary_texts(rng, item_lengths)
    result_df = find_contamination(
        make_texts_df(cluster_like, docs),
        frame(cluster_like, ITEMS_SCHEMA, items),
        rules,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, rules))
        for doc_id, text in docs
    ]
    assert 10 < sum(n_hit > 0 for _, n_hit, _ in expected) < len(docs)
    assert_same_rows(result_df.select("doc_id", "n_hit", "item_ids"), expected)


def test_drops_only_rows_matching_a_full_window(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean_rows = [
        (1, item.replace("six", "6")),
        (2, "one two three four five"),
        (3, item[24:]),
    ]
    clean_rows += [(4, None), (4, None), (None, "")]
    contaminated_rows = [
        (1, f"So: {item[4:].upper()}!"),
        (None, item.replace(" ", ",\n")),
    ]
    docs_df = make_texts_df(spark, clean_rows + contaminated_rows, n_partitions=1)
    clean_df = drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, [(7, item)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert (
        drop_contaminated(docs_df, frame(spark, ITEMS_SCHEMA, [])).count()
        == docs_df.count()
    )
