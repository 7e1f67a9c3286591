"""Tests for staging intermediate results in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from ledgerlake import staging
from tests.helpers import failing, get_input_files, get_physical_plan


def test_rows_are_staged_in_checkpoint_dir_and_removed_after_use(spark):
    with staging.stage(spark.range(10), total=F.sum("id")) as staged:
        staged_files = get_input_files(staged.rows)
        assert (staged.n_rows, staged.metrics) == (10, {"total": 45})
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in staged_files
        )
    assert staged_files and not any(path.exists() for path in staged_files)


def test_staging_cleans_up_on_failure(spark):
    staging_root = Path(staging.get_staging_root(spark))
    paths_before = set(staging_root.glob("staged-*"))
    with pytest.raises(Exception, match="made up"):
        staging.stage(failing(spark.range(0)))
    assert set(staging_root.glob("staged-*")) == paths_before


def test_broadcasts_only_when_uncompressed_size_is_small(spark, capsys):
    def get_join_plan(n_rows: int) -> str:
        text_df = spark.range(n_rows).withColumn("text", repeat(lit("x"), 100_000))
        with staging.stage(text_df) as staged:
            return get_physical_plan(
                staged.join_to(spark.range(2_000), "id", how="left"), capsys
            )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(1_000)


def test_size_estimate_includes_nested_values(spark):
    nested_expr = "array(named_struct('text', repeat('x', 5000), 'numbers', sequence(1, 1000)), NULL)"
    with staging.stage(
        spark.range(10).selectExpr(f"{nested_expr} AS nested")
    ) as staged:
        assert 10 * (5_000 + 4 * 1_000) < staged.n_bytes < 10 * 25_000


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_staging_root(SimpleNamespace(conf={}, sparkContext=context))
