"""Shared fixtures for the Spark session, test data directories and query results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ledgerlake import named_queries
from ledgerlake.operators.lookup import BROADCAST_LIMIT_SETTING
from ledgerlake.session import build_session
from tests import awkward_data

# The tests run many short jobs, so compilation dominates their runtime.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
_MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            **_FAST_STARTUP_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark) -> SparkSession:
    """Return a session without broadcasts or partition coalescing, to test large-data paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two typical samples, edge cases and empty datasets."""
    edge_case_tables = awkward_data.generate_datasets(seed=1)
    empty_tables = {name: table.slice(0, 0) for name, table in edge_case_tables.items()}
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "large_sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        "awkward": awkward_data.write(
            tmp_path_factory.mktemp("awkward"), edge_case_tables
        ),
        "empty": awkward_data.write(tmp_path_factory.mktemp("empty"), empty_tables),
    }


@pytest.fixture
def data_dir(data_dirs, data) -> str:
    """Return the data directory for a test parametrized with ``helpers.runs``."""
    return data_dirs[data]


@pytest.fixture
def result(running_queries, query, data) -> pa.Table:
    """Return the query result for a test parametrized with ``helpers.runs``."""
    return running_queries[query, data].result()


@pytest.fixture(scope="module")
def running_queries(
    request, spark, cluster_like, data_dirs
) -> Iterator[dict[tuple, Future]]:
    """Run the module's queries concurrently, since a single query leaves most cores idle."""

    def run_query(query: str, data: str) -> pa.Table:
        session = cluster_like if data == "awkward" else spark
        return named_queries.get_queries()[query](session, data_dirs[data]).toArrow()

    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
