"""Tests that tables resolve by name across runs with no persistent catalog. Inputs are synthetic."""

import os
import subprocess
import sys
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StringType, StructType

import ledgerlake
from ledgerlake.jobs import maintenance
from ledgerlake.schema import columns
from ledgerlake.tables import Warehouse
from tests.helpers import assert_same_rows, frame
from tests.plain_python import HEADER

SCHEMA = StructType(columns(note=StringType(), day=IntegerType()))


@pytest.fixture
def name() -> str:
    return f"schema_{uuid4().hex}.transactions"


def simulate_catalog_restart(warehouse_dir: Path, spark, name: str) -> Warehouse:
    """Drop the table's catalog entry and return a new Warehouse for the same directory."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return Warehouse(spark, str(warehouse_dir))


def test_load_retry_load_merge_and_sql_work_as_separate_processes(spark, tmp_path):
    def run_cli(*args: str) -> None:
        package_root = str(Path(ledgerlake.__file__).parent.parent)
        command = [sys.executable, "-m", "ledgerlake", "--method", *args]
        env = os.environ | {"PYTHONPATH": package_root}
        subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        ",".join(HEADER) + "\n7,DEBIT,1.5,,,,,,,0\nshort"
    )
    frame(spark, "step int, amount double", [(7, 2.5)]).write.parquet(
        f"{tmp_path}/corrections"
    )
    for day in (1, 1, 2):
        window = (
            f"--fetch_start=2024-03-0{day}T00:00:00",
            f"--fetch_end=2024-03-0{day}T04:00:00",
        )
        run_cli(
            "load_transactions",
            "--source=files",
            "--quarantine=monitor.rejects",
            *window,
        )
    run_cli(
        "merge", "--source=corrections", "--merge_columns=step", "--set_columns=amount"
    )
    statement = "SELECT amount, (SELECT count(*) FROM monitor.rejects) n FROM monitor.transactions"
    run_cli("sql", "--output=result", f"--statement={statement}")
    assert_same_rows(pq.read_table(tmp_path / "result"), [(2.5, 1)] * 2)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_data_and_schema_changes_persist_across_catalog_restarts(
    spark, tmp_path, name, partition_by
):
    def reopen_table():
        return simulate_catalog_restart(warehouse_dir, spark, name).table(
            name, SCHEMA, None, partition_by
        )

    warehouse_dir = tmp_path / "hourly"
    reopen_table().append(
        frame(spark, SCHEMA, [("kept", 1), ("replaced", 2), ("cleared", 3)])
    )
    reopen_table().replace_where(
        col("day") > 1, frame(spark, SCHEMA, [("new", 2), ("newer", 4)])
    )
    reopen_table().append_run(
        "monday", frame(spark, SCHEMA, [("late", 2), ("last", 5)])
    )
    reopen_table().add_columns(columns(extra=IntegerType()))
    assert reopen_table().has_run("monday") and not reopen_table().has_run("tuesday")
    simulate_catalog_restart(warehouse_dir, spark, name).register_all()
    expected = [("kept", 1), ("new", 2), ("late", 2), ("newer", 4), ("last", 5)]
    assert_same_rows(
        spark.sql(f"SELECT note, day FROM {name} WHERE extra IS NULL"), expected
    )


def test_table_is_recovered_from_existing_data_files(spark, tmp_path, name):
    frame(spark, SCHEMA, [("left", 1)]).write.parquet(
        f"{tmp_path}/{name.replace('.', '.db/')}"
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).table(name, SCHEMA).read(), [("left", 1)]
    )


def test_reset_schema_also_drops_unregistered_tables(spark, tmp_path, name):
    schema = name.partition(".")[0]
    for table_name in (name, f"{schema}.other"):
        df = frame(spark, SCHEMA, [("old", 1)])
        Warehouse(spark, str(tmp_path)).table(table_name, SCHEMA).append_run(
            "monday", df
        )
        spark.sql(f"DROP TABLE {table_name}")
    assert not maintenance.reset_schema(
        Warehouse(spark, str(tmp_path)), schema
    ).has_run("monday")
    simulate_catalog_restart(tmp_path, spark, name).register_all()
    assert spark.table(name).isEmpty() and not spark.catalog.tableExists(
        f"{schema}.other"
    )
