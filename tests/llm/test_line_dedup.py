"""Tests for cuckoo filters and for line index correctness across inserts and deletes."""

from collections import defaultdict
from dataclasses import replace
from itertools import chain, islice, repeat
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm.cuckoo import CuckooFilter
from ledgerlake.llm.line_dedup import (
    LineIndex,
    LineRules,
    drop_repeated_lines,
    probe_in_order,
)
from ledgerlake.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import random_text, make_texts_df

FOOTER = "a footer of over twenty characters"


def brute_force_dedup(docs: list[tuple]) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        return len(doc_ids_by_line[line]) < 3 or doc_id == max(doc_ids_by_line[line])

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in docs
    ]


def assert_deduplicates(index: LineIndex, docs: list[tuple]) -> None:
    deduped_df = index.deduplicate(make_texts_df(index.counts.sparkSession, docs))
    assert_same_rows(deduped_df.select("doc_id", "text"), brute_force_dedup(docs))


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = Random(1)
    lines = [random_text(rng, 4) for _ in range(300)]
    return [(doc_id, "\n".join(rng.choices(lines, k=12))) for doc_id in range(90)]


def test_filter_retains_members_after_deletes_with_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    full_filter = CuckooFilter(bytes(CuckooFilter.of(members)))
    assert (
        full_filter.may_contain(members).all()
        and full_filter.may_contain(non_members).sum() < 10
    )
    half_filter = full_filter.without_keys(members[::2])
    assert (
        half_filter.may_contain(members[1::2]).all()
        and half_filter.may_contain(members[::2]).sum() < 10
    )
    assert not any(bytes(half_filter.without_keys(members[1::2])))


def test_filter_inserts_with_evictions_and_returns_none_when_full():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 2_100)
    small_filter = CuckooFilter.of(keys[:1_000])
    assert small_filter.with_keys(keys[1_000:1_850]).may_contain(keys[:1_850]).all()
    assert small_filter.with_keys(keys[1_000:]) is None


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_incremental_index_matches_full_recompute(request, session, docs, tmp_path):
    spark = request.getfixturevalue(session)
    initial_index = LineIndex.empty(spark).insert(make_texts_df(spark, docs[:20]))
    full_index = initial_index.insert(make_texts_df(spark, docs[10:]))
    assert_deduplicates(full_index, docs)
    deleted_ids_df = frame(
        spark, "doc_id bigint", [(doc_id,) for doc_id in range(50, 200)]
    )
    full_index.delete(deleted_ids_df).save(str(tmp_path))
    reloaded_index = LineIndex.load(spark, str(tmp_path))
    assert_deduplicates(reloaded_index, docs[:50])
    assert_deduplicates(
        reloaded_index.insert(make_texts_df(spark, docs[70:])), docs[:50] + docs[70:]
    )
    assert_deduplicates(initial_index, docs[:20])


def test_shards_are_added_as_the_index_grows(spark, docs):
    initial_index = LineIndex.empty(spark, LineRules(lines_per_shard=5)).insert(
        make_texts_df(spark, docs[:20])
    )
    full_index, deduped_df = initial_index.insert_and_deduplicate(
        make_texts_df(spark, docs)
    )
    assert (
        initial_index.n_shards == 16
        and full_index.n_shards >= full_index.n_repeated / 5 > 16
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), brute_force_dedup(docs))


def test_probe_streams_batches_without_buffering_the_shard():
    schema = pa.schema({"shard": pa.int32(), "low": pa.int64(), "slots": pa.binary()})
    member, non_member = 7 << 40, 9 << 40
    filter_batch = pa.record_batch(
        [[3], [None], [bytes(CuckooFilter.of(np.array([member])))]], schema
    )
    lines_batch = pa.record_batch([[3, 3], [non_member, member], [None, None]], schema)
    output_batches = islice(
        probe_in_order(chain([filter_batch], repeat(lines_batch))), 4
    )
    assert [batch["low"].to_pylist() for batch in output_batches] == [
        [],
        [member],
        [member],
        [member],
    ]


def test_shard_filter_is_reused_across_arrow_batches(spark, docs):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs_with_footer = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in docs]
    deduped_df = drop_repeated_lines(make_texts_df(session, docs_with_footer))
    assert_same_rows(
        deduped_df.select("doc_id", "text"), brute_force_dedup(docs_with_footer)
    )


def test_deleting_every_document_empties_the_filters(spark, docs):
    docs_df = make_texts_df(spark, [*docs, (None, docs[0][1])])
    empty_index = (
        LineIndex.empty(spark, LineRules(min_docs=1))
        .insert(docs_df)
        .delete(docs_df)
        .delete(docs_df)
    )
    assert not any(any(slots) for _, slots in empty_index.filters.rows.collect())


def test_exact_counts_reject_filter_false_positives(spark, docs):
    docs_df = make_texts_df(spark, docs)
    match_all_filters = (
        LineIndex.empty(spark, LineRules(min_docs=1)).insert(docs_df).filters
    )
    assert_deduplicates(
        replace(LineIndex.empty(spark).insert(docs_df), filters=match_all_filters), docs
    )


def test_duplicate_ids_count_once_and_null_ids_never_own_a_line(spark):
    rare_line = "only two documents hold this line"
    input_rows = [
        (1, f"{FOOTER}\n{rare_line}"),
        (1, f"{FOOTER}\n{rare_line}"),
        (2, f" {FOOTER.upper()}\r\n{rare_line}\n{FOOTER}"),
        (None, FOOTER),
        (3, None),
    ]
    deduped_df = drop_repeated_lines(make_texts_df(spark, input_rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "dropped"),
        [
            (1, rare_line, 2, 1, "dropped"),
            (1, rare_line, 2, 1, "dropped"),
            (*input_rows[2], 3, 0, "dropped"),
            (None, "", 1, 1, "dropped"),
            (3, None, 1, 0, "dropped"),
        ],
    )
