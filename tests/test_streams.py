"""Tests that stream output is unaffected by arrival order, batching, restarts and batch replays.

Each stream receives the edge-case rows in two files. After the first, its checkpoint commit log is
cleared to simulate a crash between writing the tables and committing the batch, forcing a replay.
The second file has a much older modification time.
"""

import os
import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.models.fraud import FraudModel
from ledgerlake.named_queries import load_duckdb_sql
from ledgerlake.schema import RECORD_SCHEMA
from ledgerlake.sources import messages
from ledgerlake.sources.datasets import dataset_path, read_dataset, stream_dataset
from ledgerlake.sources.feed import Feed
from ledgerlake.streaming import alerts, ingest, sessions, totals
from ledgerlake.streaming.runner import StreamRunner
from ledgerlake.tables import Table, scratch
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.plain_python import HEADER


class StreamHarness:
    """Runs one stream on the edge-case data with isolated landing and checkpoint directories."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.run = StreamRunner(str(folder / "checkpoint"))

    def feed_in_parts(
        self, dataset: str, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        rows = pq.read_table(dataset_path(self.data_dir, dataset))
        shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))
        landing_dir = Path(dataset_path(str(self.folder), dataset))
        landing_dir.mkdir()

        def write_and_process(name: str, indices: list[int], mtime: int) -> None:
            pq.write_table(rows.take(pa.array(indices)), landing_dir / name)
            os.utime(landing_dir / name, (mtime, mtime))
            start_query(
                stream_dataset(self.spark, str(self.folder), dataset)
            ).awaitTermination()

        write_and_process("first.parquet", shuffled_indices[::2], mtime=1_700_000_000)
        self.forget_first_batch()
        write_and_process("second.parquet", shuffled_indices[1::2], mtime=1_000_000_000)

    def forget_first_batch(self) -> None:
        for commit_file in Path(self.run.checkpoint, "commits").iterdir():
            commit_file.unlink()

    def assert_like_query(self, df: DataFrame, query_name: str) -> None:
        assert_matches_sql(df, load_duckdb_sql(query_name), self.data_dir)


def feed_ingest(harness: StreamHarness) -> None:
    table = scratch.create_empty_table(harness.spark, RECORD_SCHEMA, "step")
    quarantine = scratch.create_quarantine_table(harness.spark)
    harness.feed_in_parts(
        "txn_feed",
        lambda raw_df: ingest.ingest_feed(raw_df, table, quarantine, harness.run),
    )
    harness.assert_like_query(table.read(), "stream_dedup_append")
    assert_same_rows(
        quarantine.read(), Feed.read(harness.spark, harness.data_dir).rejects()
    )


def message_ingest(harness: StreamHarness) -> None:
    table = scratch.create_empty_table(
        harness.spark, ingest.MESSAGE_RECORDS_SCHEMA, "sent_ts"
    )
    dead_letters = scratch.create_quarantine_table(harness.spark)
    harness.feed_in_parts(
        "txn_messages",
        lambda raw_df: ingest.ingest_messages(raw_df, table, dead_letters, harness.run),
    )
    batch_result = messages.shape(
        read_dataset(harness.spark, harness.data_dir, "txn_messages")
    )
    assert_same_rows(table.read(), batch_result.records("message_id", "sent_ts"))
    assert_same_rows(dead_letters.read(), batch_result.rejects())


def file_ingest(harness: StreamHarness) -> None:
    table = scratch.create_empty_table(harness.spark, ingest.FILE_RECORDS_SCHEMA)
    quarantine = scratch.create_quarantine_table(harness.spark)
    landing_dir = harness.folder / "landing"
    landing_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        lines = [",".join(HEADER), "1,,,,,,,,,", "1,,,,,,,,,", "made up and too short"]
        (landing_dir / name).write_text("\n".join(lines))
        ingest.ingest_files(
            str(landing_dir), table, quarantine, harness.run
        ).awaitTermination()
        if name == "a.csv":
            harness.forget_first_batch()
    stored_df = table.read().selectExpr("substring_index(file_id, '/', -1)", "step")
    assert_same_rows(stored_df, [("a.csv", 1), ("b.csv", 1)])
    assert_same_rows(quarantine.read().select("reason"), [("malformed_line",)] * 2)


def corrections(harness: StreamHarness) -> None:
    lake = scratch.create_lake_table(
        harness.spark, harness.data_dir, ingest.CORRECTED_SCHEMA
    )
    quarantine = scratch.create_quarantine_table(harness.spark)
    harness.feed_in_parts(
        "txn_corrections",
        lambda raw_df: ingest.apply_corrections(raw_df, lake, quarantine, harness.run),
    )
    harness.assert_like_query(lake.read().drop("change_no"), "stream_merge_upsert")
    null_key_sql = """SELECT change_no::VARCHAR AS source_id FROM txn_corrections
                     WHERE step IS NULL OR origin_id IS NULL OR destination_id IS NULL"""
    assert_matches_sql(
        quarantine.read().select("source_id"), null_key_sql, harness.data_dir
    )


def read_stored_totals(
    harness: StreamHarness, build_totals: Callable, table: Table | None = None
) -> DataFrame:
    batch_totals = build_totals(Feed.read(harness.spark, harness.data_dir))
    table = table or scratch.create_empty_table(harness.spark, batch_totals.schema)
    harness.feed_in_parts(
        "txn_feed",
        lambda raw_df: build_totals(Feed(raw_df)).keep_in(table, harness.run),
    )
    return batch_totals.read(table)


def interval_totals(harness: StreamHarness) -> None:
    stored_df = read_stored_totals(harness, totals.interval_totals)
    harness.assert_like_query(stored_df, "stream_interval_totals")


def account_state(harness: StreamHarness) -> None:
    stored_df = read_stored_totals(harness, totals.account_state)
    harness.assert_like_query(stored_df, "stream_account_state")


def totals_in_a_catalog(harness: StreamHarness) -> None:
    schema = totals.interval_totals(Feed.read(harness.spark, harness.data_dir)).schema
    table = scratch.create_catalog_table(harness.spark, "totals", schema)
    stored_df = read_stored_totals(harness, totals.interval_totals, table)
    harness.assert_like_query(stored_df, "stream_interval_totals")


def bursts(harness: StreamHarness) -> None:
    stored_df = read_stored_totals(harness, totals.bursts)
    harness.assert_like_query(stored_df, "stream_origin_bursts")


def account_sessions(harness: StreamHarness) -> None:
    partial_sessions = scratch.create_empty_table(
        harness.spark, sessions.PARTIAL_SESSIONS_SCHEMA
    )
    harness.feed_in_parts(
        "txn_feed",
        lambda raw_df: sessions.track_sessions(
            Feed(raw_df), partial_sessions, harness.run
        ),
    )
    harness.assert_like_query(
        sessions.read_sessions(partial_sessions), "stream_origin_sessions"
    )


def cash_out_alerts(harness: StreamHarness) -> None:
    legs_table = scratch.create_empty_table(
        harness.spark, alerts.LEGS_SCHEMA, "event_ts"
    )
    assert_alerts_match_query(
        harness,
        legs_table,
        scratch.create_empty_table(harness.spark, alerts.ALERTS_SCHEMA),
    )


def cash_out_alerts_in_a_catalog(harness: StreamHarness) -> None:
    legs_table = scratch.create_catalog_table(harness.spark, "legs", alerts.LEGS_SCHEMA)
    assert_alerts_match_query(
        harness,
        legs_table,
        scratch.create_catalog_table(harness.spark, "alerts", alerts.ALERTS_SCHEMA),
    )


def assert_alerts_match_query(
    harness: StreamHarness, legs_table: Table, alerts_table: Table
) -> None:
    harness.feed_in_parts(
        "txn_feed",
        lambda raw_df: alerts.detect_cash_outs(
            Feed(raw_df), legs_table, alerts_table, harness.run
        ),
    )
    harness.assert_like_query(alerts_table.read(), "stream_cash_out_alerts")


def fraud_scores(harness: StreamHarness) -> None:
    model = FraudModel(-2.0, {"is_transfer": 1.5, "at_night": 0.5})
    path = f"{harness.folder}/model"
    model.save(harness.spark, path)
    scores = scratch.create_empty_table(harness.spark, alerts.SCORES_SCHEMA)
    harness.feed_in_parts(
        "txn_feed",
        lambda raw_df: alerts.score_feed(Feed(raw_df), path, scores, harness.run),
    )
    batch_df = model.score(
        Feed.read(harness.spark, harness.data_dir).records("record_no")
    )
    assert_same_rows(scores.read(), batch_df.select(scores.schema.names))


STREAMS = [
    feed_ingest,
    message_ingest,
    file_ingest,
    corrections,
    interval_totals,
    account_state,
    totals_in_a_catalog,
    bursts,
    account_sessions,
    cash_out_alerts,
    cash_out_alerts_in_a_catalog,
    fraud_scores,
]


@pytest.fixture(scope="module")
def trials(
    request, spark, data_dirs, tmp_path_factory
) -> Iterator[dict[Callable, Future]]:
    """Run the selected stream scenarios concurrently, compacting files after every batch."""
    items = (item for item in request.session.items if item.module is request.module)
    selected_streams = (item.callspec.params["stream"] for item in items)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr("ledgerlake.streaming.runner.BATCHES_PER_GATHER", 1)
        patch.setattr("ledgerlake.streaming.alerts._LEGS_PER_BLOCK", 1)
        yield {
            stream: pool.submit(
                stream,
                StreamHarness(
                    spark, data_dirs["awkward"], tmp_path_factory.mktemp("t")
                ),
            )
            for stream in selected_streams
        }


@pytest.mark.parametrize("stream", STREAMS)
def test_restarted_stream_matches_batch_result(trials, stream):
    trials[stream].result()
