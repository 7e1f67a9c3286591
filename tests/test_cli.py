"""End-to-end CLI tests, from arguments to stored tables. All input data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ledgerlake import cli, named_queries
from ledgerlake.jobs import maintenance
from ledgerlake.schema import TRANSACTIONS_SCHEMA
from ledgerlake.sources.datasets import SCHEMAS
from ledgerlake.tables import VersionedTable
from tests.feed_rows import START, make_feed
from tests.helpers import assert_same_rows, frame
from tests.plain_python import HEADER

WINDOW_ARGS = "--fetch_start 2024-03-01T00:00:00 --fetch_end 2024-03-01T08:00:00"
FIRST_STEP_ARGS = "--first_step_at 2024-03-01T00:00:00"


def run_cli(spark, folder: Path, arguments: str) -> None:
    path_args = (
        f"--{name}={folder}/{name}" for name in ("table", "quarantine", "checkpoint")
    )
    cli.main([*path_args, "--method", *arguments.split()], spark)


def stored(spark, folder: Path, name: str) -> DataFrame:
    return VersionedTable(spark, str(folder / name)).read()


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    """Create a directory containing a feed, an empty load attempt log and CSV input files."""
    folder = tmp_path_factory.mktemp("inputs")
    feed = make_feed(spark, (1, "1"), (1, "1"), (7, "oops"), (6, "6"), (9, "9"))
    feed.raw.write.parquet(f"{folder}/feed")
    frame(spark, SCHEMAS["load_attempts"], []).write.parquet(f"{folder}/attempts")
    (folder / "files").mkdir()
    for name in ("first.csv", "copy.csv"):
        (folder / "files" / name).write_text(
            ",".join(HEADER) + "\n7,DEBIT,1.5,,,,,,,0\nshort"
        )
    return str(folder)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (f"--method __init__ {WINDOW_ARGS}", "invalid choice"),
        ("--method load_transactions --fetch_start 2024-03-01", "--fetch_start"),
        (f"--method load_transactions {WINDOW_ARGS}", "needs --source"),
        ("--method load_intervals --interval_minutes 0", "above zero"),
        ("--method rollback", "path of a versioned table"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments, complaint, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err


def test_resets_loads_and_queries_schema(spark, inputs, tmp_path):
    def run(arguments: str, *extra_args: str) -> None:
        common_args = (
            "--schema shop --table shop.transactions --quarantine shop.rejects"
        )
        cli.main([*common_args.split(), *arguments.split(), *extra_args], spark)

    spark.sql("CREATE SCHEMA shop")
    spark.range(3).write.saveAsTable("shop.leftover")
    run("--method reset_schema")
    assert_same_rows(
        maintenance.describe_schema(spark, "shop")[
            "table_name", "column_name", "n_rows"
        ],
        (("transactions", name, 0) for name in TRANSACTIONS_SCHEMA.names),
    )
    run(f"--method load_transactions --source {inputs}/files {WINDOW_ARGS}")
    assert_same_rows(spark.table("shop.rejects").select("content"), [("short",)] * 2)
    statement = "SELECT created_ts, step, amount FROM shop.transactions"
    run(f"--method sql --output {tmp_path}/out", f"--statement={statement}")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(None, 7, 1.5)])


@pytest.mark.parametrize(
    ("arguments", "steps"),
    [
        (f"load_intervals {WINDOW_ARGS} --interval_minutes 90", [1, 6]),
        ("load_last_hours --request_id 1 --trigger_utc 2024-03-01T07:00:00", [6, 9]),
        (f"resume_load {WINDOW_ARGS} {FIRST_STEP_ARGS}", [1, 6]),
        (f"reload_window {WINDOW_ARGS} {FIRST_STEP_ARGS}", [1, 6]),
        (f"load_newer_steps {WINDOW_ARGS} {FIRST_STEP_ARGS}", [1, 6]),
        ("catch_up", [1, 6, 9]),
        ("upsert_feed", [1, 6, 9]),
        ("watch_feed", [1, 6, 9]),
    ],
)
def test_loads_feed_and_quarantines_invalid_record(
    spark, inputs, tmp_path, arguments, steps
):
    run_cli(
        spark,
        tmp_path,
        f"{arguments} --source {inputs}/feed --attempts {inputs}/attempts",
    )
    assert_same_rows(stored(spark, tmp_path, "table").select("step"), zip(steps))
    assert_same_rows(
        stored(spark, tmp_path, "quarantine").select("source_id"), [("2",)]
    )


def test_streams_files_and_messages(spark, inputs, tmp_path):
    messages_df = frame(
        spark, SCHEMAS["txn_messages"], [(1, START, '{"step": 3.9}')] * 2
    )
    messages_df.write.parquet(f"{tmp_path}/sent")
    run_cli(spark, tmp_path / "messages", f"watch_messages --source {tmp_path}/sent")
    run_cli(spark, tmp_path / "files", f"watch_files --source {inputs}/files")
    assert_same_rows(
        stored(spark, tmp_path / "messages", "table").select("step"), [(3,)]
    )
    assert_same_rows(
        stored(spark, tmp_path / "files", "table").select("step"), [(7,), (7,)]
    )


def test_streams_corrections_into_imported_parquet_data(spark, tmp_path):
    row = dict(step=1, origin_id="C1", destination_id="M1", amount=1.0)
    frame(spark, TRANSACTIONS_SCHEMA, [row, row]).write.parquet(f"{tmp_path}/old")
    correction = row | dict(change_no=1, amount=2.0)
    frame(spark, SCHEMAS["txn_corrections"], [correction]).write.parquet(
        f"{tmp_path}/new"
    )
    run_cli(
        spark,
        tmp_path,
        f"watch_corrections --source {tmp_path}/new --adopt {tmp_path}/old",
    )
    assert_same_rows(
        stored(spark, tmp_path, "table").select("amount"), [(2.0,), (2.0,)]
    )


def test_append_merge_compact_rollback_and_archive(spark, tmp_path):
    def run(arguments: str) -> list:
        run_cli(spark, tmp_path, f"{arguments} --source {tmp_path}/records")
        return sorted(row.amount for row in stored(spark, tmp_path, "table").collect())

    records_df = frame(
        spark, "no int, step int, amount double", [(2, 1, 5.0), (1, 1, 8.0)]
    )
    records_df.write.parquet(f"{tmp_path}/records")
    assert run("append --ignore_columns no") == [5.0, 8.0]
    assert run("merge --merge_columns step --set_columns amount --order_by no") == [
        5.0,
        5.0,
    ]
    assert run("compact") == [5.0]
    assert run("rollback --version 1") == [5.0, 8.0]
    assert run(f"archive --cutoff 2 --archive {tmp_path}/archive") == []
    assert_same_rows(
        stored(spark, tmp_path, "archive").select("archive_cutoff"), [(2,), (2,)]
    )


def test_backfills_new_columns_from_feed(spark, inputs, tmp_path):
    for method in ("upsert_feed", "backfill_columns"):
        run_cli(spark, tmp_path, f"{method} --source {inputs}/feed")
    backfilled_df = stored(spark, tmp_path, "table").selectExpr(
        "hour(event_ts)", "flagged"
    )
    assert_same_rows(backfilled_df, [(0, False), (5, False), (8, False)])


def test_prints_named_query_result(spark, data_dirs, capsys):
    cli.main(
        ["--method=query", "--name=dedup_report", f"--source={data_dirs['empty']}"],
        spark,
    )
    assert "n_exact_dups" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["--method=list_queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(named_queries.get_queries()) and all(
        line.endswith(".") for line in lines
    )
