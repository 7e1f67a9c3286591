"""Test the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledgerlake.llm.batches import iter_chunks
from ledgerlake.llm.lbfgs import minimize
from ledgerlake.llm.rows import sample_by_hash, merge_spans
from ledgerlake.llm.words import NOT_PUNCTUATION, NOT_SPACE, TokenizedTexts
from tests.helpers import frame

TEXTS = st.lists(st.text("abAB é\n\t,\x00", max_size=30), min_size=1, max_size=6)


def words_by_text(tokens: TokenizedTexts) -> list[list[bytes]]:
    words = [
        tokens.data[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    return [
        words[offset : offset + n]
        for offset, n in zip(tokens.first, tokens.counts, strict=False)
    ]


@given(TEXTS)
def test_tokenization_matches_plain_python(texts):
    lowered = [text.encode().lower() for text in texts]
    assert words_by_text(TokenizedTexts(pa.array(texts), NOT_SPACE)) == [
        text.split() for text in lowered
    ]
    expected = [re.findall(rb"[a-z\x80-\xff]+", text) for text in lowered]
    assert words_by_text(TokenizedTexts(pa.array(texts), NOT_PUNCTUATION)) == expected


@given(TEXTS)
def test_shingle_hashes_are_collision_free_and_stable_across_batches(texts):
    seen = set()
    for batch in (texts, ["some other text", *texts][::-1]):
        tokens = TokenizedTexts(pa.array(batch), NOT_SPACE)
        words, hashes = sum(words_by_text(tokens), []), tokens.shingles(2)
        starts = tokens.with_room(np.arange(len(hashes)), 2)
        assert len(starts) == sum(max(0, count - 1) for count in tokens.counts)
        seen |= {(tuple(words[start : start + 2]), hashes[start]) for start in starts}
    assert (
        len(seen) == len(dict(seen)) == len({shingle_hash for _, shingle_hash in seen})
    )


def test_chunks_preserve_rows_and_split_at_about_one_megabyte():
    batch = pa.record_batch(
        {"text": ["x" * 3_000_000, None, *["y" * 100_000] * 25, ""]}
    )
    chunks = list(iter_chunks([batch, batch[:0]]))
    assert pa.concat_batches(chunks) == batch
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= 11


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    spans = [(1, 0, 10), (1, 2, 4), (1, 10, 12), (1, 13, 15), (1, 13, 15), (2, 5, 6)]
    merged_df = merge_spans(frame(spark, "row_key int, start int, end int", spans))
    assert dict(merged_df.collect()) == {1: [(0, 12), (13, 15)], 2: [(5, 6)]}


def test_hash_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    samples = [
        sample_by_hash(spark.range(0, 5_000, 1, n), 50).collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert sample_by_hash(spark.range(30), 50).count() == 30


def test_optimizer_minimizes_ill_conditioned_quadratic():
    scales = np.geomspace(1, 1e3, 12)
    optimum = np.arange(12.0)

    def loss_and_gradient(point):
        return 1 + scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert np.allclose(
        minimize(loss_and_gradient, np.zeros(12), 300, 1e-14), optimum, atol=1e-4
    )
