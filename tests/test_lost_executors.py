"""Jobs give the same result when finished work is lost under them, as with a lost executor."""

from concurrent.futures import ThreadPoolExecutor, wait

from ledgerlake import named_queries
from tests.helpers import assert_matches_sql

QUERIES = ["merge_upsert", "interval_load", "batch_assign", "balance_continuity_breaks"]
MAX_EXECUTOR_LOSSES = 20


def test_results_survive_the_loss_of_all_shuffle_output(cluster_like, data_dirs):
    def run(name: str):
        return named_queries.get_queries()[name](
            cluster_like, data_dirs["awkward"]
        ).toArrow()

    environment = cluster_like.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor() as pool:
        running = {name: pool.submit(run, name) for name in QUERIES}
        for _ in range(MAX_EXECUTOR_LOSSES):
            wait(running.values(), timeout=0.3)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
    for name, result in running.items():
        assert_matches_sql(
            result.result(), named_queries.load_duckdb_sql(name), data_dirs["awkward"]
        )
