"""Full loads: the CSV snapshot, and the combined load of all three sources."""

import logging
from contextlib import ExitStack
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import LongType, StructType

from ledgerlake.files import qualify_path
from ledgerlake.jobs.retries import Retrier
from ledgerlake.jobs.writes import WriteReport, append_if_any, append_missing
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.schema import FIELD_NAMES, RECORD_SCHEMA, columns
from ledgerlake.sources import messages
from ledgerlake.sources.csv_files import CsvFiles
from ledgerlake.sources.feed import Feed
from ledgerlake.sources.shaped import ParsedInputs
from ledgerlake.tables import Table

logger = logging.getLogger(__name__)

COMBINED_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        *columns(n_feed=LongType(), n_csv=LongType(), n_messages=LongType()),
    ]
)


def load_transactions(
    folder: str,
    table: Table,
    quarantine: Table,
    window: TimeWindow,
    retrier: Retrier | None = None,
    batch_rows: int | None = None,
) -> WriteReport:
    """Append the distinct valid records from a folder of CSV files, and quarantine invalid ones.

    The files have no event time, so they are treated as one snapshot and loaded once per window,
    regardless of its interval count. An empty window loads nothing. The folder and window are
    recorded with the rows as a run ID, which makes both job and scheduler retries idempotent. A run
    for a different window appends the records again.

    Retries within the job resume from the failed step and reuse the parsed files. Those cached
    results are discarded when the run ends.
    """
    if window.start >= window.end:
        logger.info("the window %s is empty", window)
        return WriteReport()
    run_id = f"{qualify_path(table.spark, folder)} for {window}"
    exit_stack = ExitStack()

    @cache
    def parse_files() -> ParsedInputs:
        with CsvFiles.from_folder(table.spark, folder) as files:
            return exit_stack.enter_context(files.shape().staged())

    @cache
    def quarantine_rejects() -> None:
        append_missing(quarantine, parse_files().rejects())

    def load() -> WriteReport:
        if table.has_run(run_id):
            logger.info("%s already holds %s", table.name, run_id)
            return WriteReport()
        quarantine_rejects()
        return append_if_any(
            table, parse_files().records(), batch_rows=batch_rows, run=run_id
        )

    with exit_stack:
        return (retrier or Retrier(max_retries=3)).run(load, run_id)


def combine_sources(
    feed: Feed,
    csv_files: CsvFiles,
    raw_messages: DataFrame,
    table: Table,
    quarantine: Table,
) -> None:
    """Overwrite the table with the deduplicated records and their occurrence counts per source."""
    with csv_files.shape().staged() as parsed_csv, messages.shape(
        raw_messages
    ).staged() as parsed_messages:
        sources = {"feed": feed, "csv": parsed_csv, "messages": parsed_messages}
        rejects = (source.rejects() for source in sources.values())
        append_missing(quarantine, reduce(DataFrame.union, rejects))
        records = (
            source.records(lit(name).alias("source"))
            for name, source in sources.items()
        )
        counts = (
            count_if(col("source") == name).alias(f"n_{name}") for name in sources
        )
        table.overwrite(
            reduce(DataFrame.union, records).groupBy(*FIELD_NAMES).agg(*counts)
        )
