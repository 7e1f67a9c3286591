"""Test that each pipeline stage consumes the previous output and affects only the intended rows."""

from random import Random

import pytest

import corpus_pipeline
from ledgerlake.llm.queries import read_table
from ledgerlake.staging import stage
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, random_text, write_tables


def test_stages_drop_expected_documents_and_keep_clean_ones(spark, tmp_path):
    rng = Random(17)
    clean = {doc_id: random_text(rng, 2_000) for doc_id in range(12)}
    footer = random_text(rng, 8)
    benchmark_text = random_text(rng, 15)
    dirty = {
        20: "1234 !!!",
        21: f"{clean[0]}\n{footer}",
        22: f"{footer}\n{random_text(rng, 99)}",
        23: f"{random_text(rng, 99)}\n{footer}",
        24: clean[1] + " more",
        25: f"{random_text(rng, 99)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2}", len(text))
        for doc_id, text in (clean | dirty).items()
    ]
    data_dir = write_tables(
        tmp_path, {"documents": rows, "benchmark": [(1, benchmark_text)]}
    )
    docs_df, texts, dropped_ids = (
        read_table(spark, data_dir, "documents"),
        clean | dirty,
        {},
    )
    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, data_dir)).rows
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_df.where("n_chars != length(text)").isEmpty()
        )
        assert all(
            output_df.first()[column] == column for column in CONFLICTING_COLUMN_NAMES
        )
        previous_texts, docs_df, texts = (
            texts,
            output_df,
            dict(output_df.select("doc_id", "text").collect()),
        )
        dropped_ids[name] = previous_texts.keys() - texts.keys()
    assert list(dropped_ids.values()) == [{20}, set(), {21, 24}, {25}]
    assert texts == clean | {22: dirty[22].split("\n")[1], 23: dirty[23]}
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()
    n_words = sum(len(text.split()) for text in texts.values())
    assert all(row.text == texts[row.doc_id] and row.copy_no <= 2 for row in mixed_rows)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, abs=1_000
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dirs, name, data):
    docs_df = read_table(spark, corpus_dirs[data], "documents")
    result = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dirs[data])
    )
    assert result.rows.drop("copy_no").dtypes == docs_df.dtypes
    assert bool(result.n_rows) == (data == "odd")
