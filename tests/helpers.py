"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.datasets import SCHEMAS, dataset_path


def runs(*queries: str, on: Sequence[str] = ("sample", "awkward", "empty")):
    """Parametrize a test to receive the ``result`` of each named query on each ``data_dir``."""
    cases = [(query, data) for data in on for query in queries]
    return pytest.mark.parametrize(("query", "data"), cases)


def frame(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that fails at execution time."""
    failing_df = df.sparkSession.range(1).where(
        assert_true(col("id") < 0, "made up").isNull()
    )
    return df.union(failing_df.select().to(df.schema.toNullable()))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as a string."""
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows ``read``, ``shuffled`` and ``written`` by jobs in the block (set on exit)."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.written = sum(task["Output Metrics"]["Records Written"] for task in tasks)


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the sorted local paths of the DataFrame's input files."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run the SQL in DuckDB against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a dataset as a list of dicts."""
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    float_mask = [isinstance(value, float) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        float_mask,
        [(1, 0) if math.isnan(value) else (0, value) for value in floats],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error in sums."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running the SQL in DuckDB."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_duckdb(sql, data_dir)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert_same_rows(
        _except_all(actual_table, expected_table),
        _except_all(expected_table, actual_table),
    )


def _except_all(left: pa.Table, right: pa.Table) -> pa.Table:
    """Return ``left EXCEPT ALL right``, the multiset difference under exact equality."""
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("those", right)
        return pa.table(connection.sql("FROM these EXCEPT ALL FROM those"))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
