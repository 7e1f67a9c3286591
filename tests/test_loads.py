"""Tests that failed, interrupted or repeated loads neither lose nor duplicate rows."""

import logging
from collections.abc import Callable
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlake.errors import LoadFailedError
from ledgerlake.jobs import (
    file_loads,
    interval_loads,
    maintenance,
    repairs,
    retention,
    upserts,
)
from ledgerlake.jobs.interval_loop import run_intervals
from ledgerlake.jobs.retries import Retrier
from ledgerlake.jobs.writes import upsert
from ledgerlake.operators.merge import MergeRule
from ledgerlake.schema import TRANSACTIONS_SCHEMA
from ledgerlake.sources.csv_files import CsvFiles
from ledgerlake.sources.datasets import SCHEMAS
from ledgerlake.staging import get_staging_root
from ledgerlake.tables import VersionedTable, scratch
from tests.feed_rows import START, make_feed, hour, hour_window
from tests.helpers import assert_same_rows, get_input_files, frame, rows_moved
from tests.plain_python import HEADER


@pytest.fixture
def break_after(monkeypatch) -> Callable:
    """Return a helper that makes selected calls to a method (1-based) raise after completing."""

    def inject_failure(
        target, method_name: str, should_fail: Callable[[int], bool]
    ) -> None:
        original = getattr(target, method_name)
        call_counter = count(1)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            if should_fail(next(call_counter)):
                raise OSError("connection lost")
            return result

        monkeypatch.setattr(target, method_name, wrapper)

    return inject_failure


def create_lake_table(spark, *rows: tuple[int, float]) -> VersionedTable:
    lake = scratch.create_empty_table(spark, TRANSACTIONS_SCHEMA, "step")
    lake.append(frame(spark, "step int, amount double", rows))
    return lake


def test_retrier_logs_every_fifth_error_and_raises_with_cause(caplog):
    retrier = Retrier(max_retries=6, first_pause_seconds=0)
    attempt_counter = count(1)

    def succeed_on_fourth_attempt() -> str:
        if next(attempt_counter) != 4:
            raise OSError("connection lost")
        return "done"

    with caplog.at_level(logging.ERROR):
        assert retrier.run(succeed_on_fourth_attempt, "monday") == "done"
        with pytest.raises(LoadFailedError, match="tuesday failed 7 times") as exc_info:
            retrier.run(succeed_on_fourth_attempt, "tuesday")
    assert isinstance(exc_info.value.__cause__, OSError)
    assert [record.args[:2] for record in caplog.records] == [
        (5, "tuesday"),
        (10, "tuesday"),
    ]


def test_retried_backfill_writes_each_record_once(spark, break_after):
    table = scratch.create_catalog_table(
        spark, "load", interval_loads.INTERVALS_SCHEMA, "interval_start"
    )
    quarantine = scratch.create_quarantine_table(spark)
    break_after(table, "replace_where", lambda call: call <= 2)
    feed = make_feed(spark, (1, "5"), (1, " 5"), (2, "oops"), (5, "7"), (9, "too late"))
    retrier = Retrier(first_pause_seconds=0)
    interval_loads.load_intervals(
        feed, table, quarantine, hour_window(0, 8), retrier=retrier
    )
    assert retrier.n_errors == 2
    assert_same_rows(
        table.read()["interval_start", "amount"], [(hour(0), 5.0), (hour(4), 7.0)]
    )
    assert_same_rows(quarantine.read()["source_id", "bad_fields"], [("2", ["amount"])])


@pytest.mark.parametrize("kind", ["catalog", "versioned"])
def test_reload_replaces_whole_intervals_and_rejects_partial_overlap(spark, kind):
    table_args = interval_loads.INTERVALS_SCHEMA, "interval_start"
    table, quarantine = scratch.create_empty_table(
        spark, *table_args
    ), scratch.create_quarantine_table(spark)
    if kind == "catalog":
        table = scratch.create_catalog_table(spark, "load", *table_args)
    feed = make_feed(spark, (4, "3"), (6, "5"), (8, "7"), (10, "9"))

    def load(start_hour: int, end_hour: int, length: int = 4) -> list[tuple]:
        window = hour_window(start_hour, end_hour)
        interval_loads.load_intervals(
            feed, table, quarantine, window, timedelta(hours=length)
        )
        return sorted(
            (row.interval_start.hour, row.amount) for row in table.read().collect()
        )

    assert load(0, 6) == [(0, 3), (4, 5)]
    assert load(0, 8) == [(0, 3), (4, 5), (4, 7)]
    for partial_overlap in ((0, 6), (2, 6), (7, 11), (-1, 3), (0, 8, 2)):
        with pytest.raises(ValueError, match="would cut"):
            load(*partial_overlap)
    assert load(8, 11, 1) == [(0, 3), (4, 5), (4, 7), (9, 9)]
    assert load(0, 12, 12) == [(0, 3), (0, 5), (0, 7), (0, 9)]


def test_run_intervals_forwards_arguments_and_retries_custom_load(spark, break_after):
    table = scratch.create_table_from_rows(frame(spark, "key int, until int", [(1, 0)]))
    calls = []

    def load(start, end, key: int, *, rule: MergeRule) -> None:
        calls.append(start.hour)
        upsert(table, frame(spark, table.schema, [(key, end.hour)]), rule)

    break_after(table, "merge", lambda call: call == 2)
    rule = MergeRule(["key"], ["until"])
    retrier = Retrier(first_pause_seconds=0)
    run_intervals(
        load, hour_window(0, 7), timedelta(hours=3), 1, rule=rule, retrier=retrier
    )
    assert calls == [0, 3, 3, 6]
    assert_same_rows(table.read(), [(1, 7)])


def test_file_load_retry_after_append_creates_no_duplicates(
    spark, tmp_path, break_after
):
    (tmp_path / "made-up.csv").write_text(
        ",".join(HEADER) + "\n7,DEBIT,1.5,,,,,,,0\nshort"
    )
    table = scratch.create_catalog_table(spark, "lake", TRANSACTIONS_SCHEMA)
    quarantine = scratch.create_quarantine_table(spark)
    retrier = Retrier(first_pause_seconds=0)
    break_after(quarantine, "append", lambda call: call == 1)
    break_after(table, "append_run", lambda call: call == 1)
    file_loads.load_transactions(
        str(tmp_path), table, quarantine, hour_window(0, 4), retrier
    )
    assert (retrier.n_errors, table.read().count(), quarantine.read().count()) == (
        2,
        1,
        1,
    )


@pytest.fixture
def odd_delivery(tmp_path) -> str:
    """Create a directory of synthetic CSV files with 501 distinct records and 5 rejects."""
    records = [f"{step},DEBIT,1.5,,,,,,,0" for step in range(500)]
    lines = [*records, ",,,,,,,,,", "", "short", "x,DEBIT,1.5,,,,,,,0"]
    (tmp_path / "twice.csv").write_text("\n".join([",".join(HEADER), *lines, *lines]))
    (tmp_path / "refused.csv").write_text("step,type\n1,DEBIT")
    (tmp_path / "empty.csv").touch()
    return str(tmp_path)


def test_retry_repeats_only_the_failed_write(spark, odd_delivery, break_after):
    def load(n_failures: int):
        table = scratch.create_catalog_table(spark, "lake", TRANSACTIONS_SCHEMA)
        quarantine = scratch.create_quarantine_table(spark)
        retrier = Retrier(first_pause_seconds=0)
        break_after(table, "_write_aside", lambda call: call <= n_failures)
        with rows_moved(spark) as metrics:
            file_loads.load_transactions(
                odd_delivery, table, quarantine, hour_window(0, 4), retrier
            )
        assert (table.read().count(), quarantine.read().count()) == (501, 5)
        return metrics

    assert load(n_failures=2).written - load(n_failures=0).written == 2 * 501


def test_load_steps_share_retry_budget_and_clean_up_staging(
    spark, odd_delivery, break_after
):
    table = scratch.create_catalog_table(spark, "lake", TRANSACTIONS_SCHEMA)
    quarantine = scratch.create_quarantine_table(spark)
    retrier = Retrier(first_pause_seconds=0)
    staging_root = Path(get_staging_root(spark))
    staged_before = set(staging_root.glob("staged-*"))
    break_after(CsvFiles, "shape", lambda call: call == 1)
    break_after(quarantine, "append", lambda call: call == 1)
    break_after(table, "_write_aside", lambda call: True)
    with pytest.raises(LoadFailedError, match="failed 4 times"):
        file_loads.load_transactions(
            odd_delivery, table, quarantine, hour_window(0, 4), retrier
        )
    assert (table.read().count(), quarantine.read().count()) == (0, 5)
    assert set(staging_root.glob("staged-*")) == staged_before


@pytest.mark.parametrize("stop_after", ["append_run", "replace_where", "has_run"])
def test_interrupted_archiving_neither_loses_nor_duplicates_rows(
    spark, break_after, stop_after
):
    lake = create_lake_table(
        spark, (-1, 1.0), (2, 2.0), (2, 2.0), (5, 5.0), (None, 0.0)
    )
    archive = scratch.create_empty_table(spark, retention.build_archive_schema(lake))
    break_after(
        lake if stop_after == "replace_where" else archive, stop_after, lambda n: n == 1
    )
    with pytest.raises(OSError):
        retention.archive_expired(lake, archive, cutoff=3)
    lake.append(frame(spark, "step int, amount double", [(2, 2.0)]))
    for _ in range(2):
        retention.archive_expired(lake, archive, cutoff=5)
    assert_same_rows(lake.read().select("step"), [(5,), (None,)])
    assert_same_rows(
        archive.read()["step", "archive_cutoff"], [(-1, 3), (2, 3), (2, 3), (2, 5)]
    )


def test_backfill_reports_failed_interval_when_retries_are_exhausted(
    spark, break_after
):
    table = scratch.create_empty_table(spark, interval_loads.INTERVALS_SCHEMA)
    break_after(table, "replace_where", lambda call: call != 2)
    with pytest.raises(LoadFailedError, match=f"{hour_window(4, 6)} failed 2 times"):
        interval_loads.load_intervals(
            make_feed(spark, (1, "5")),
            table,
            scratch.create_quarantine_table(spark),
            hour_window(0, 6),
            retrier=Retrier(max_retries=1, first_pause_seconds=0),
        )
    assert_same_rows(table.read().select("amount"), [(5.0,)])


def test_retry_is_idempotent_but_overlapping_run_appends(spark, break_after):
    table = scratch.create_catalog_table(spark, "runs", interval_loads.RUNS_SCHEMA)
    break_after(table, "append", lambda call: call == 1)
    feed = make_feed(spark, (2, "1"), (3, "2"), (6, "3"), (7, "4"))
    interval_loads.load_last_hours(
        feed, table, 1, hour(4), retrier=Retrier(first_pause_seconds=0)
    )
    interval_loads.load_last_hours(feed, table, 2, hour(5))
    assert_same_rows(
        table.read()["request_id", "step"], [(1, 3), (1, 6), (2, 6), (2, 7)]
    )


def test_interrupted_load_resumes_after_last_commit(spark, break_after):
    lake = create_lake_table(spark, (1, 0.1), (1, 0.1), (5, 0.5), (9, 0.9), (None, 0.0))
    successful_attempt = dict(
        interval_start=hour(0), interval_end=hour(4), outcome="ok"
    )
    attempts_df = frame(spark, SCHEMAS["load_attempts"], [successful_attempt])

    def resume(table: VersionedTable, *records: tuple[int, str]) -> None:
        feed = make_feed(spark, *records)
        quarantine = scratch.create_quarantine_table(spark)
        interval_loads.resume_load(
            feed,
            attempts_df,
            table,
            quarantine,
            hour_window(0, 12),
            START,
            intervals_per_write=1,
        )

    break_after(lake, "replace_where", lambda call: call == 2)
    with pytest.raises(OSError):
        resume(lake, (1, "1"), (5, "5"), (9, "9"))
    assert lake.version().progress == {"finished_intervals": [str(hour_window(4, 8))]}
    resume(VersionedTable(spark, lake.name), (5, "55"))
    assert_same_rows(
        lake.read()["step", "amount"], [(1, 0.1), (1, 0.1), (5, 5.0), (None, 0.0)]
    )


def test_repeated_incremental_load_writes_nothing(spark):
    lake = create_lake_table(spark, (2, 0.2))
    feed = make_feed(spark, (1, "1"), (3, "3"), (3, "3"), (5, "5"))
    reports = [
        interval_loads.load_newer_steps(feed, lake, 4, hour(4)) for _ in range(2)
    ]
    assert [report.n_inserted for report in reports] == [1, 0]
    assert lake.version().number == 2
    assert_same_rows(lake.read()["created_ts", "step"], [(None, 2), (hour(4), 3)])


@pytest.mark.parametrize("days_per_commit", [1, 10])
def test_merge_by_day_is_idempotent(spark, days_per_commit):
    rows = [(1, "first", "a", 9, 0), (1, "last", "b", 2, 24), (1, "stale", "c", 1, 25)]
    rows += [(None, "daily", "d", 3, 1), (None, "daily", "e", 4, 26)]
    schema = "key int, note string, fixed string, no int, time timestamp_ntz"
    records_df = frame(spark, schema, ((*row[:-1], hour(row[-1])) for row in rows))
    table = scratch.create_empty_table(spark, records_df.drop("no", "time").schema)
    rule = MergeRule(["key"], ["note"])
    for _ in range(2):
        upserts.merge_by_day(
            table, records_df, "time", rule, ["no"], hour(48), days_per_commit
        )
    assert_same_rows(
        table.read(), [(1, "last", "a"), (None, "daily", "d"), (None, "daily", "e")]
    )
    assert table.version().progress == {
        "merged_days": {"2024-03-01": 2, "2024-03-02": 3}
    }


def test_merges_only_completed_days(spark, caplog):
    schema = "key int, time timestamp_ntz"
    table = scratch.create_empty_table(spark, frame(spark, schema, []).schema)

    def merge(cutoff: int, *hour_offsets: int) -> list[int]:
        records_df = frame(
            spark, schema, ((offset, hour(offset)) for offset in hour_offsets)
        )
        upserts.merge_by_day(
            table, records_df, "time", MergeRule(["key"]), ["key"], hour(cutoff)
        )
        return sorted(row.key for row in table.read().collect())

    assert merge(2, 1) == []
    assert merge(25, 1, 20, 24) == [1, 20]
    with caplog.at_level(logging.WARNING):
        assert merge(48, 1, 20, 21, 24) == [1, 20, 24]
    assert "1 records came after 2024-03-01 was merged" in caplog.text


def test_late_arriving_data_does_not_overwrite_newer_balance(spark):
    table = scratch.create_empty_table(spark, upserts.BALANCES_SCHEMA)
    for step in (5, 9, 7):
        feed = make_feed(spark, (step, "1"))
        feed.raw = feed.raw.withColumn("newbalanceorig", feed.raw["step"])
        upserts.upsert_balances(feed, table)
    assert_same_rows(table.read(), [("C1", 9.0, hour(8), 0)])


def test_repaired_records_load_once_and_ambiguous_records_stay_quarantined(
    spark, break_after
):
    lake = create_lake_table(spark)
    quarantine = scratch.create_quarantine_table(spark)
    lake.append(make_feed(spark, (2, "1000")).records())
    feed = make_feed(spark, (1, "1,200.5"), (2, " 1_000"), (3, "1,200"), (4, "N/A"))
    quarantine.append(feed.rejects())
    break_after(lake, "append", lambda call: call == 1)
    with pytest.raises(OSError):
        repairs.load_repaired(quarantine, lake)
    assert repairs.load_repaired(quarantine, lake) == 0
    assert_same_rows(lake.read()["step", "amount"], [(1, 1200.5), (2, 1000.0)])
    assert_same_rows(quarantine.read(), feed.rejects().where("source_id IN ('2', '3')"))


def test_compaction_writes_small_gzip_files(spark):
    rows = [(1, float(amount)) for amount in range(5)]
    lake = create_lake_table(spark, *rows, *rows)
    maintenance.compact(lake, rows_per_file=2)
    footers = [pq.read_metadata(path) for path in get_input_files(lake.read())]
    assert sorted(footer.num_rows for footer in footers) == [1, 2, 2]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"GZIP"}
    assert_same_rows(lake.read()["step", "amount"], rows)


def test_compaction_preserves_all_columns_and_earliest_created_ts(spark):
    schema = "created_ts timestamp_ntz, step int, interval_start timestamp_ntz, change_no bigint"
    expected = [(hour(1), 1, hour(0), 7), (None, 1, hour(4), 7), (None, 1, hour(4), 8)]
    duplicates = [(hour(2), 1, hour(0), 7), (None, 1, hour(0), 7)]
    table = scratch.create_table_from_rows(frame(spark, schema, expected + duplicates))
    maintenance.compact(table)
    assert_same_rows(table.read(), expected)
