"""Tests for per-source mixing targets and unbiased document sampling."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit

from ledgerlake.llm.mixing import MixRules, assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import assert_same_rows, frame, get_physical_plan

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Return skewed documents, with about a third of the rows in one source."""
    rng = Random(10)
    sources = ["hot"] * 3 + ["B", "a", "c", "d", "é", None]
    return [
        (doc_id, rng.choice(sources), "w " * rng.randint(0, 40))
        for doc_id in range(3_000)
    ]


def test_weights_cycle_by_code_point_with_null_last(cluster_like, docs):
    weights_df = assign_cyclic_weights(
        frame(cluster_like, DOCS_SCHEMA, docs), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "B": 5,
        "a": 2,
        "c": 1,
        "d": 5,
        "hot": 2,
        "é": 1,
        None: 5,
    }


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {
        "tiny": 10,
        "small": 50,
        "large": 100,
        None: 30,
        "unwanted": 10,
        "blank": 0,
    }
    docs_df = frame(
        spark, DOCS_SCHEMA, [(1, source, "w " * size) for source, size in sizes.items()]
    )
    weights = [
        ("tiny", 5.0),
        ("small", 2.0),
        ("large", 1.0),
        (None, 0.25),
        ("blank", 3.0),
    ]
    plan_df = plan_mix(
        docs_df, frame(spark, WEIGHTS_SCHEMA, weights), MixRules(total_share=1.5)
    )
    expected = {
        "tiny": 20,
        "small": 100,
        "large": 144,
        None: 36,
        "unwanted": 0,
        "blank": 0,
    }
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_deep_tree_meets_targets_within_half_a_document_for_any_partitioning(
    cluster_like, docs
):
    docs_df = frame(cluster_like, DOCS_SCHEMA, docs)
    rules = MixRules(total_share=1.5, fan_in=6)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df.repartition(5), weights_df, rules)
    deviations_df = plan_df.groupBy("source").agg(
        F.abs(F.sum("taken") - first("target"))
    )
    assert max(deviation for _, deviation in deviations_df.collect()) <= 20
    assert plan_df.where("taken != size * copies OR copies NOT IN (0, 1, 2)").isEmpty()
    assert_same_rows(
        plan_df,
        plan_mix(frame(cluster_like, DOCS_SCHEMA, docs[::-1]), weights_df, rules),
    )


def test_sampling_is_not_biased_by_document_length(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "repeat('w ', int(pow(6, id % 4))) AS text"
    )
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), MixRules(total_share=0.3)
    )
    sampling_rates = [
        rate for _, rate in plan_df.groupBy("size").avg("copies").collect()
    ]
    assert sampling_rates == pytest.approx([0.3] * 4, abs=0.025)


def test_mix_replicates_rows_as_planned_without_python_udfs(spark, docs, capsys):
    edge_cases = [
        (None, "a", "no id"),
        (-1, "a", None),
        (-2, "a", "twice"),
        (-2, "a", "twice"),
    ]
    docs_df = frame(spark, DOCS_SCHEMA, docs[:200] + edge_cases).withColumn(
        "key", lit("carried along")
    )
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    rules = MixRules(total_share=1.5)
    plan_df = plan_mix(docs_df, weights_df, rules)
    mixed_df = mix_sources(docs_df, weights_df, rules)
    expected = [
        (row.doc_id, i + 1) for row in plan_df.collect() for i in range(row.copies)
    ]
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert_same_rows(mixed_df.select("doc_id", "copy_no"), expected)
    assert "Python" not in get_physical_plan(mixed_df, capsys) + get_physical_plan(
        plan_df, capsys
    )
