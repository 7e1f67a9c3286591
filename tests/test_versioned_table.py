"""Tests for versioned table history, rollback and transactions."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import IntegerType, StringType, StructType

from ledgerlake.errors import CommitConflictError
from ledgerlake.jobs.writes import upsert
from ledgerlake.operators.merge import MergeRule
from ledgerlake.schema import columns
from ledgerlake.tables import VersionedTable
from tests.helpers import assert_same_rows, get_input_files, frame

SCHEMA = StructType(columns(step=IntegerType(), note=StringType()))
INITIAL_ROWS = [(1, "first day"), (30, "second day"), (None, "no day")]
MERGE_RULE = MergeRule(["step"], ["note"])


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable.create(spark, str(tmp_path / "table"), SCHEMA, "step")
    table.append(frame(spark, SCHEMA, INITIAL_ROWS), maxRecordsPerFile=1)
    return table


def test_supports_time_travel_and_rollback(spark, table):
    upsert(table, frame(spark, SCHEMA, [(1, "changed")]), MERGE_RULE)
    table.rollback()
    assert_same_rows(table.read(), INITIAL_ROWS)
    assert_same_rows(table.read(version=2), [(1, "changed"), *INITIAL_ROWS[1:]])
    operations = [version.operation for version in table.history().collect()]
    assert operations == ["rollback", "merge", "append", "create"]
    with pytest.raises(ValueError, match="no version 9"):
        table.rollback(9)


def test_each_rollback_undoes_one_change_and_skips_compaction(spark, table):
    for note in ("bad", "worse"):
        upsert(table, frame(spark, SCHEMA, [(1, note), (2, note)]), MERGE_RULE)
        table.gather()
    table.rollback()
    assert_same_rows(table.read(), [(1, "bad"), (2, "bad"), *INITIAL_ROWS[1:]])
    table.rollback()
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.rollback()
    with pytest.raises(ValueError, match="no change left"):
        table.rollback()


def test_merge_rewrites_only_files_with_matching_rows(spark, table):
    files_before = set(get_input_files(table.read()))
    upsert(table, frame(spark, SCHEMA, [(30, "changed")]), MERGE_RULE)
    (rewritten_file,) = files_before - set(get_input_files(table.read()))
    assert_same_rows(spark.read.parquet(str(rewritten_file)), [(30, "second day")])


def test_empty_append_is_noop(spark, table):
    paths_before = set(Path(table.name).rglob("*"))
    assert table.append(frame(spark, SCHEMA, [])) == 0
    assert set(Path(table.name).rglob("*")) == paths_before


def test_transaction_commits_rows_and_progress_atomically(spark, table):
    def write(progress: dict) -> None:
        table.append(frame(spark, SCHEMA, [(2, "added")]))
        upsert(table, frame(spark, SCHEMA, [(2, "then changed")]), MERGE_RULE)
        progress["done"] = True

    with pytest.raises(KeyboardInterrupt), table.transaction("load") as progress:
        write(progress)
        raise KeyboardInterrupt
    assert (table.version().number, table.version().progress) == (1, {})
    with table.transaction("load") as progress:
        write(progress)
        assert VersionedTable(spark, table.name).version().number == 1
    assert (table.version().number, table.version().progress) == (2, {"done": True})
    assert_same_rows(table.read(), [*INITIAL_ROWS, (2, "then changed")])


def test_slower_concurrent_writer_conflicts_and_commits_nothing(spark, table):
    with pytest.raises(CommitConflictError), table.transaction("slow"):
        table.append(frame(spark, SCHEMA, [(2, "slow")]))
        VersionedTable(spark, table.name).append(frame(spark, SCHEMA, [(2, "quick")]))
    assert_same_rows(table.read(), [*INITIAL_ROWS, (2, "quick")])


def test_compaction_merges_small_files_and_skips_large_files(spark, table, monkeypatch):
    monkeypatch.setattr("ledgerlake.tables.versioned._SMALL_FILE_BYTES", 5_000)
    small_files = set(get_input_files(table.read()))
    table.append(spark.range(1_000).selectExpr("1 AS step", "sha(string(id)) AS note"))
    large_files = set(get_input_files(table.read())) - small_files
    expected = table.read().toArrow()
    table.gather()
    assert (
        large_files < set(get_input_files(table.read()))
        and len(get_input_files(table.read())) == 2
    )
    assert_same_rows(table.read(), expected)


def test_external_files_are_read_in_place_and_never_modified(spark, tmp_path):
    source_dir = tmp_path / "100% original"
    source_dir.mkdir()
    pq.write_table(
        frame(spark, SCHEMA, INITIAL_ROWS).toArrow(), source_dir / "a file+é.parquet"
    )
    contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = VersionedTable.create(
        spark, str(tmp_path / "table"), SCHEMA, "step", str(source_dir)
    )
    upsert(table, frame(spark, SCHEMA, [(1, "changed")]), MERGE_RULE)
    assert_same_rows(table.read(), [(1, "changed"), *INITIAL_ROWS[1:]])
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents


def test_copied_directory_is_an_independent_table(spark, table, tmp_path):
    copy_dir = shutil.copytree(table.name, tmp_path / "copy")
    df = VersionedTable(spark, str(copy_dir)).read()
    assert_same_rows(df, INITIAL_ROWS)
    assert all(path.is_relative_to(copy_dir) for path in get_input_files(df))


def test_creating_existing_table_or_opening_missing_table_raises(
    spark, table, tmp_path
):
    with pytest.raises(FileExistsError):
        VersionedTable.create(spark, table.name, SCHEMA)
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "elsewhere"))
