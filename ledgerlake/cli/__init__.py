"""CLI for scheduled and manual runs: ``python -m ledgerlake --method <job> ...``.

All arguments are validated before a Spark session is started.
"""

import argparse
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from ledgerlake import named_queries
from ledgerlake.cli.invocation import Invocation, is_path
from ledgerlake.cli.methods import METHODS
from ledgerlake.jobs import maintenance
from ledgerlake.plans.intervals import DEFAULT_INTERVAL, parse_time
from ledgerlake.session import LOCAL_ZONE


def _parse_positive_int(text: str) -> int:
    if int(text) <= 0:
        raise argparse.ArgumentTypeError("must be above zero")
    return int(text)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=_parse_positive_int(text))


def _build_parser() -> argparse.ArgumentParser:
    methods_help = "\n".join(
        f"  {name:<18} {method.run.__doc__}" for name, method in METHODS.items()
    )
    parser = argparse.ArgumentParser(
        prog="ledgerlake",
        epilog=f"methods:\n{methods_help}\n\nTimes are written as YYYY-MM-DDTHH:MM:SS.",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add(
        "--method",
        required=True,
        choices=METHODS,
        metavar="METHOD",
        help="the job; see below",
    )

    add = parser.add_argument_group("input and output").add_argument
    add("--source", help="the file or folder to read")
    add(
        "--table",
        default=f"{maintenance.MONITOR_SCHEMA}.transactions",
        help="a catalog name, or the path of a versioned table; created if missing",
    )
    add("--adopt", help="existing Parquet files that a new --table starts with")
    add("--quarantine", help="the table for rejects, given like --table")
    add("--archive", help="the table for expired rows, given like --table")
    add(
        "--warehouse",
        help="where tables are kept by name; by default spark.sql.warehouse.dir",
    )
    add(
        "--format",
        default="parquet",
        help="of new catalog tables: parquet, iceberg or delta",
    )
    add("--schema", default=maintenance.MONITOR_SCHEMA, help="the schema to reset")
    add(
        "--output",
        help="a new folder for the result; without one, its first rows are shown",
    )

    add = parser.add_argument_group("time").add_argument
    add("--fetch_start", type=parse_time, help="start of the window, in local time")
    add("--fetch_end", type=parse_time, help="end of the window, which it excludes")
    add(
        "--interval_minutes",
        dest="interval",
        type=_parse_minutes,
        default=DEFAULT_INTERVAL,
    )
    add("--first_step_at", type=parse_time, help="when step 1 starts")
    add("--trigger_utc", type=parse_time, help="when the scheduled run was triggered")
    add("--zone", default=LOCAL_ZONE, help="whose wall clock the feed goes by")
    add("--request_id", type=int, help="the scheduled run; give a retry the same one")
    add("--cutoff", type=int, help="the first step that stays out of the archive")
    add("--attempts", help="the Parquet log of earlier attempts")

    add = parser.add_argument_group("appending and merging").add_argument
    add("--merge_columns", nargs="+", help="the key; by default all columns")
    add(
        "--set_columns",
        nargs="+",
        default=(),
        help="what matched rows take from their record",
    )
    add(
        "--order_by",
        nargs="+",
        default=(),
        help="the last record of a key in this order counts",
    )
    add("--ignore_columns", nargs="+", default=(), help="source columns to leave out")
    add(
        "--batch_rows",
        type=_parse_positive_int,
        help="the most rows in a file; by default 15 MiB of text",
    )
    add("--version", type=int, help="the table version to return to")

    add = parser.add_argument_group("streams and queries").add_argument
    add("--checkpoint", help="the folder in which a stream keeps its place")
    add("--every", help="keep the stream running, with a batch every, say, '1 minute'")
    add("--statement", help="the SQL to run")
    add(
        "--name",
        choices=named_queries.get_queries(),
        metavar="NAME",
        help="the query to run",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected by ``--method``. Exit with status 2 on invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    method = METHODS[args.method]
    if missing_options := [
        f"--{name}" for name in method.needs if getattr(args, name) is None
    ]:
        parser.error(f"{args.method} needs {', '.join(missing_options)}")
    if non_path_options := [
        f"--{name}" for name in method.versioned if not is_path(getattr(args, name))
    ]:
        parser.error(
            f"{args.method} needs the path of a versioned table as {', '.join(non_path_options)}"
        )
    method.run(Invocation(args, spark))


def configure_logging() -> None:
    """Log job metrics and warnings to stderr."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
