"""The jobs that ``--method`` can name. Each docstring is its help text."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from ledgerlake import named_queries
from ledgerlake.cli.invocation import Invocation, is_path
from ledgerlake.jobs import (
    file_loads,
    interval_loads,
    maintenance,
    repairs,
    retention,
    upserts,
    writes,
)
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.streaming import ingest


class Method(NamedTuple):
    """A job, the arguments that it needs, and those of them that must name a versioned table."""

    run: Callable[[Invocation], object]
    needs: Sequence[str]
    versioned: Sequence[str]


METHODS: dict[str, Method] = {}
_WINDOW_ARGS = ("fetch_start", "fetch_end")


def _register_method(*needs: str, versioned: Sequence[str] = ()):
    def register(run: Callable[[Invocation], object]):
        METHODS[run.__name__] = Method(run, (*needs, *versioned), versioned)
        return run

    return register


@_register_method()
def reset_schema(call: Invocation) -> None:
    """Drop --schema with all its tables and create an empty transactions table."""
    maintenance.reset_schema(call.warehouse(), call.args.schema, call.args.format)


@_register_method("source", "quarantine", *_WINDOW_ARGS)
def load_transactions(call: Invocation) -> None:
    """Append a folder of CSV files, once per window."""
    args = call.args
    file_loads.load_transactions(
        args.source,
        call.table(),
        call.quarantine(),
        call.window(),
        batch_rows=args.batch_rows,
    )


@_register_method("source", "quarantine", *_WINDOW_ARGS)
def load_intervals(call: Invocation) -> None:
    """Backfill a window of the feed, interval by interval."""
    table = call.table(
        interval_loads.INTERVALS_SCHEMA, "interval_start", partitioned=True
    )
    interval_loads.load_intervals(
        call.feed(), table, call.quarantine(), call.window(), call.args.interval
    )


@_register_method("source", "request_id", "trigger_utc")
def load_last_hours(call: Invocation) -> None:
    """Load the four hours of the feed before a trigger."""
    table = call.table(interval_loads.RUNS_SCHEMA, "window_day", partitioned=True)
    args = call.args
    interval_loads.load_last_hours(
        call.feed(),
        table,
        args.request_id,
        args.trigger_utc,
        call.quarantine(),
        zone=args.zone,
    )


@_register_method(
    "source",
    "attempts",
    "quarantine",
    "first_step_at",
    *_WINDOW_ARGS,
    versioned=["table"],
)
def resume_load(call: Invocation) -> None:
    """Finish a stopped load of a window."""
    interval_loads.resume_load(
        call.feed(),
        call.attempts(),
        call.table(),
        call.quarantine(),
        call.window(),
        call.args.first_step_at,
        call.args.interval,
    )


@_register_method("source", "first_step_at", *_WINDOW_ARGS)
def reload_window(call: Invocation) -> None:
    """Make the steps of a window mirror the feed again."""
    interval_loads.reload_steps(
        call.feed(),
        call.table(),
        [call.window()],
        call.args.first_step_at,
        call.quarantine(),
    )


@_register_method("source", "first_step_at", "fetch_end")
def load_newer_steps(call: Invocation) -> None:
    """Append the feed's steps after the table's last, up to --fetch_end."""
    start = call.args.first_step_at
    end = call.args.fetch_end
    last_step = len(TimeWindow(start, end).steps(start))
    interval_loads.load_newer_steps(
        call.feed(), call.table(), last_step, end, call.quarantine()
    )


@_register_method("source", "attempts", "quarantine")
def catch_up(call: Invocation) -> None:
    """Append the feed records that no successful attempt can have seen."""
    interval_loads.catch_up(
        call.feed(), call.attempts(), call.table(), call.quarantine()
    )


@_register_method("source", "quarantine")
def upsert_feed(call: Invocation) -> None:
    """Merge the feed, the last record of each key winning."""
    upserts.upsert_feed(call.feed(), call.table(), call.quarantine())


@_register_method("quarantine")
def load_repaired(call: Invocation) -> None:
    """Mend and load the quarantined feed records that have an obvious slip."""
    repairs.load_repaired(call.quarantine(), call.table())


@_register_method("source")
def append(call: Invocation) -> None:
    """Append the distinct records of a Parquet source."""
    records = call.source().drop(*call.args.ignore_columns)
    writes.append_records(call.table(), records, call.args.batch_rows)


@_register_method("source")
def merge(call: Invocation) -> None:
    """Merge the records of a Parquet source."""
    args = call.args
    records = call.source().drop(*call.args.ignore_columns)
    writes.merge_records(
        call.table(),
        records,
        args.merge_columns,
        args.set_columns,
        args.order_by,
        args.batch_rows,
    )


@_register_method("source")
def backfill_columns(call: Invocation) -> None:
    """Add the feed's event time and alarm flag to the table and fill them in."""
    upserts.backfill_feed_columns(call.feed(), call.table())


@_register_method("archive", "cutoff", versioned=["table"])
def archive(call: Invocation) -> None:
    """Move the rows before step --cutoff to the table --archive."""
    live = call.existing_table()
    target = call.open(call.args.archive, retention.build_archive_schema(live), "step")
    retention.archive_expired(live, target, call.args.cutoff)


@_register_method()
def compact(call: Invocation) -> None:
    """Rewrite the table without repeated records."""
    maintenance.compact(call.table())


@_register_method(versioned=["table"])
def history(call: Invocation) -> None:
    """List the versions of the table."""
    call.deliver(call.existing_table().history())


@_register_method(versioned=["table"])
def rollback(call: Invocation) -> None:
    """Return the table to --version, or undo its last change."""
    call.existing_table().rollback(call.args.version)


@_register_method("source", "quarantine", "checkpoint")
def watch_files(call: Invocation) -> None:
    """Load each CSV file of a folder once, as a stream."""
    table = call.table(ingest.FILE_RECORDS_SCHEMA)
    ingest.ingest_files(
        call.args.source, table, call.quarantine(), call.run()
    ).awaitTermination()


@_register_method("source", "quarantine", "checkpoint")
def watch_feed(call: Invocation) -> None:
    """Append each distinct record of a folder of feed files once, as a stream."""
    raw = call.stream("txn_feed")
    ingest.ingest_feed(
        raw, call.table(), call.quarantine(), call.run()
    ).awaitTermination()


@_register_method("source", "quarantine", "checkpoint")
def watch_messages(call: Invocation) -> None:
    """Route each JSON message once, to the table or the quarantine, as a stream."""
    raw = call.stream("txn_messages")
    table = call.table(ingest.MESSAGE_RECORDS_SCHEMA, "sent_ts")
    ingest.ingest_messages(raw, table, call.quarantine(), call.run()).awaitTermination()


@_register_method("source", "quarantine", "checkpoint")
def watch_corrections(call: Invocation) -> None:
    """Merge corrections in any order of arrival, as a stream."""
    raw = call.stream("txn_corrections")
    table = call.table(ingest.CORRECTED_SCHEMA)
    ingest.apply_corrections(
        raw, table, call.quarantine(), call.run()
    ).awaitTermination()


@_register_method("statement")
def sql(call: Invocation) -> None:
    """Run an SQL statement. A versioned --table goes by the name transactions in it."""
    call.warehouse().register_all()
    if is_path(call.args.table):
        call.existing_table().read().createOrReplaceTempView("transactions")
    call.deliver(call.spark.sql(call.args.statement))


@_register_method("name", "source")
def query(call: Invocation) -> None:
    """Run the query --name on the data folder --source."""
    call.deliver(
        named_queries.get_queries()[call.args.name](call.spark, call.args.source)
    )


@_register_method()
def list_queries(_: Invocation) -> None:
    """Print the name and purpose of every query."""
    for name, function in named_queries.get_queries().items():
        print(f"{name:<26} {function.__doc__}")
