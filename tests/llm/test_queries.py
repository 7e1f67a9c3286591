"""Test that corpus queries return one row per input row and match their reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor, wait
from itertools import product

import duckdb
import pyarrow as pa
import pytest

from ledgerlake.llm import queries
from ledgerlake.sources.datasets import dataset_path
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import SCHEMAS

QUERIES_WITH_SQL = [
    "line_dedup",
    "exact_dedup",
    "warc_round_trip",
    "benchmark_contamination",
]
QUERIES = [
    *QUERIES_WITH_SQL,
    "toxicity",
    "source_mix",
    "substring_dedup",
    "simhash_groups",
    "language_id",
]
DATA_VARIANTS = ["sample", "odd", "empty"]
MAX_LOSSES = 15


@pytest.fixture(scope="module")
def results(spark, cluster_like, corpus_dirs):
    """Run all queries concurrently and yield their futures, keyed by query and data variant."""

    def run_query(name: str, variant: str) -> pa.Table:
        session = cluster_like if variant == "odd" else spark
        return getattr(queries, name)(session, corpus_dirs[variant]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case) for case in product(QUERIES, DATA_VARIANTS)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), list(product(QUERIES, DATA_VARIANTS)))
def test_query_returns_one_row_per_input_row(results, corpus_dirs, name, data):
    table, key = (
        ("pages", "page_id") if name == "warc_round_trip" else ("documents", "doc_id")
    )
    input_keys = [(row[key],) for row in read_rows(corpus_dirs[data], table)]
    assert_same_rows(results[name, data].result().select([key]), input_keys)


@pytest.mark.parametrize(
    ("name", "data"), list(product(QUERIES_WITH_SQL, DATA_VARIANTS))
)
def test_query_matches_duckdb_sql(results, corpus_dirs, name, data):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(dataset_path(corpus_dirs[data], table)).create_view(
                table
            )
        expected = pa.table(connection.sql(queries.get_duckdb_sql(name)))
    actual = results[name, data].result()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_results_are_unchanged_after_losing_all_shuffle_output(
    spark, results, corpus_dirs
):
    def run_query(name: str) -> pa.Table:
        return getattr(queries, name)(spark, corpus_dirs["sample"]).toArrow()

    wait(results.values())
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
        for _ in range(MAX_LOSSES):
            wait(futures.values(), timeout=0.7)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for name, future in futures.items():
        assert_same_rows(future.result(), results[name, "sample"].result())
