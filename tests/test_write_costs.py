"""Test that the cost of a write scales with the batch size, not the table size."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from ledgerlake.jobs import interval_loads
from ledgerlake.jobs.writes import upsert
from ledgerlake.operators.blocks import join_in_blocks
from ledgerlake.operators.merge import MergeRule
from ledgerlake.sources.datasets import stream_files
from ledgerlake.sources.feed import Feed
from ledgerlake.streaming import totals
from ledgerlake.streaming.runner import MicroBatch, StreamRunner
from ledgerlake.tables import VersionedTable, scratch
from tests.feed_rows import make_feed, hour, hour_window
from tests.helpers import (
    assert_same_rows,
    get_input_files,
    frame,
    get_physical_plan,
    rows_moved,
)

ROWS_PER_DAY, N_DAYS = 2_400, 10


def entries(ids_df: DataFrame, note: str) -> DataFrame:
    return ids_df.selectExpr(
        f"int(id * 24 div {ROWS_PER_DAY} + 1) AS step", "id", f"'{note}' AS note"
    )


def create_lake_from_existing_files(spark: SparkSession, folder) -> VersionedTable:
    """Create a versioned table from external Parquet files, one per day."""
    df = entries(spark.range(0, ROWS_PER_DAY * N_DAYS, 1, N_DAYS), "old")
    df.write.parquet(f"{folder}/files")
    return VersionedTable.create(
        spark, f"{folder}/lake", df.schema, "step", f"{folder}/files"
    )


def test_single_day_merge_skips_other_days_and_shuffles_no_existing_rows(
    spark, tmp_path, capsys
):
    lake = create_lake_from_existing_files(spark, tmp_path)
    outlier_df = spark.range(10**6, 10**6 + 1)
    source_df = entries(spark.range(2_500, 4_500, 100).union(outlier_df), "new")
    plan = get_physical_plan(lake.read_near(source_df, ["step", "id"]), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(step,26\).*Equal\(step,45\)", plan
    )
    files_before = set(get_input_files(lake.read()))
    with rows_moved(spark) as metrics:
        assert upsert(lake, source_df, MergeRule(["step", "id"], ["note"])) == (20, 1)
    assert len(files_before - set(get_input_files(lake.read()))) == 1
    assert metrics.shuffled < 100 and metrics.read < 2.2 * ROWS_PER_DAY
    assert metrics.written < 1.1 * ROWS_PER_DAY


def test_batch_too_large_to_broadcast_shuffles_only_matching_table_rows(
    cluster_like, tmp_path
):
    lake = create_lake_from_existing_files(cluster_like, tmp_path)
    ids_across_steps_df = cluster_like.range(0, ROWS_PER_DAY * N_DAYS, 100)
    batch_df = entries(ids_across_steps_df, "old").union(
        entries(ids_across_steps_df, "late")
    )
    with rows_moved(cluster_like) as metrics:
        MicroBatch(batch_df, "stream", 0).append_missing(lake, batch_df)
    assert lake.read().count() == ROWS_PER_DAY * N_DAYS + 240
    assert metrics.shuffled < 5 * batch_df.count()


def test_large_merge_applies_updates_and_inserts_in_one_pass(cluster_like, tmp_path):
    lake = create_lake_from_existing_files(cluster_like, tmp_path)
    n_existing = ROWS_PER_DAY * N_DAYS
    n_source = 5 * n_existing
    first_id = n_existing - ROWS_PER_DAY
    source_df = entries(cluster_like.range(first_id, first_id + n_source), "new")
    files_before = set(get_input_files(lake.read()))
    with rows_moved(cluster_like) as metrics:
        counts = upsert(lake, source_df, MergeRule(["step", "id"], ["note"]))
    assert counts == (ROWS_PER_DAY, n_source - ROWS_PER_DAY)
    assert len(files_before - set(get_input_files(lake.read()))) == 1
    # The other three passes stage the records, build the bitmap and look up the keys.
    assert metrics.read < 4.2 * n_source and metrics.shuffled < 4.2 * n_source


def test_totals_micro_batch_writes_only_changed_accounts(spark, tmp_path):
    state = totals.account_state(
        Feed(stream_files(spark, f"{tmp_path}/feed*", "txn_feed"))
    )
    table = scratch.create_empty_table(spark, state.schema)
    raw_df = make_feed(spark, *[(1, "5")] * 200).raw

    def ingest_and_list_files(batch_df: DataFrame) -> set:
        accounts_df = batch_df.withColumn("nameorig", expr("'C' || record_no"))
        accounts_df.write.parquet(f"{tmp_path}/feed", mode="append")
        state.keep_in(table, StreamRunner(f"{tmp_path}/checkpoint")).awaitTermination()
        return set(get_input_files(table.read()))

    assert ingest_and_list_files(raw_df) < ingest_and_list_files(
        raw_df.where("record_no = 7")
    )
    assert table.read().count() == 201
    state.compact(table)
    assert table.read().count() == 200
    assert_same_rows(
        state.read(table).where("n_records = 2").select("origin_id"), [("C7",)]
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_block_join_spreads_hot_key_across_tasks_without_losing_pairs(request, session):
    spark = request.getfixturevalue(session)
    left_df = spark.range(330).selectExpr("IF(id < 300, -1, id) AS key", "id AS a")
    right_df = spark.range(320).selectExpr("IF(id < 200, -1, id) AS key", "id AS b")
    with join_in_blocks(left_df, right_df, ["key"], rows_per_block=50) as joined_df:
        pairs = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(pairs) == len(pairs[["a", "b"]].drop_duplicates()) == 300 * 200 + 20
    assert pairs.value_counts("task").max() < len(pairs) / 4


def test_backfill_shuffles_each_record_once(spark):
    table = scratch.create_catalog_table(
        spark, "load", interval_loads.INTERVALS_SCHEMA, "interval_start"
    )
    feed = make_feed(spark, *((i % 12 + 1, str(i)) for i in range(600)))
    with rows_moved(spark) as metrics:
        interval_loads.load_intervals(
            feed, table, scratch.create_quarantine_table(spark), hour_window(0, 12)
        )
    assert metrics.shuffled == metrics.written == 600


def test_backfill_deduplicates_hot_record_before_shuffle(spark):
    table = scratch.create_catalog_table(
        spark, "load", interval_loads.INTERVALS_SCHEMA, "interval_start"
    )
    feed = make_feed(
        spark, *[(1, "5")] * 3_000, *((i % 12 + 1, f"{i}.5") for i in range(50))
    )
    with rows_moved(spark) as metrics:
        interval_loads.load_intervals(
            feed, table, scratch.create_quarantine_table(spark), hour_window(0, 12)
        )
    assert table.read().count() == 51 and metrics.shuffled < 300


def test_scheduled_run_scans_only_its_day_partition(spark, capsys):
    table = scratch.create_catalog_table(
        spark, "runs", interval_loads.RUNS_SCHEMA, "window_day"
    )
    run_df = frame(spark, "request_id bigint, window_day date", [(1, hour(0).date())])
    plan = get_physical_plan(table.read_near(run_df, run_df.columns), capsys)
    assert re.search(
        r"PartitionFilters: .*window_day#\d+ >= 2024-03-01.* < 2024-03-02", plan
    )
