"""Tests for the physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerlake import named_queries
from ledgerlake.operators.merge import MergeRule, merge_rows
from ledgerlake.staging import stage
from tests.helpers import get_physical_plan

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan(spark, data_dirs, capsys):
    return lambda name: get_physical_plan(
        named_queries.get_queries()[name](spark, data_dirs["sample"]), capsys
    )


def test_load_window_pushes_down_filters_and_prunes_columns(plan):
    plan_text = plan("load_window")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan_text
    )
    assert "memo" not in plan_text and "Exchange" not in plan_text


def test_each_value_is_cast_once(plan):
    assert plan("shape_transactions").count("cast(amount#") == 1


@pytest.mark.parametrize(
    "name", ["interval_row_counts", "missed_records", "batch_assign"]
)
def test_range_joins_and_row_numbers_avoid_nested_loops_and_single_partition(
    plan, name
):
    assert not re.search("NestedLoop|Cartesian|SinglePartition", plan(name))


@pytest.mark.parametrize(
    "name", ["dedup_keep_last", "dedup_report", "load_reconciliation"]
)
def test_hot_keys_are_partially_aggregated_before_shuffle(plan, name):
    plan_text = plan(name)
    assert "partial_" in plan_text and not re.search("Window|Join", plan_text)


def test_small_merge_dry_run_scans_lake_once_and_shuffles_only_counts(plan):
    plan_text = plan("merge_report")
    assert (
        plan_text.count("lake_transactions.parquet") == 1
        and "SortMergeJoin" not in plan_text
    )
    assert re.findall(r"hashpartitioning\((\w+)#", plan_text) == ["change_no"]


@pytest.mark.parametrize(
    "name", ["load_window", "scan_transactions", "shape_json_records"]
)
def test_cast_codegen_stays_below_jit_method_size_limit(spark, data_dirs, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    named_queries.get_queries()[name](session, data_dirs["sample"]).explain("codegen")
    codegen_text = capsys.readouterr().out
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_text)))
        < MAX_JIT_METHOD_BYTES
    )


def test_large_merge_distributes_hot_key_across_partitions(cluster_like):
    ids_df = cluster_like.range(100_000, numPartitions=20)
    target_df = ids_df.selectExpr("IF(id % 2 = 0, 0, id) AS key", "'old' AS note")
    with stage(ids_df.selectExpr("id AS key", "'new' AS note")) as source:
        merged_df = merge_rows(target_df, source, MergeRule(["key"], ["note"]))
        merged_pdf = merged_df.withColumn("task", spark_partition_id()).toPandas()
    assert merged_pdf.value_counts(["note", "merge_action"]).to_dict() == {
        ("new", "update"): 100_000,
        ("new", "insert"): 49_999,
    }
    assert merged_pdf[merged_pdf["key"] == 0].value_counts("task").max() < 15_000
