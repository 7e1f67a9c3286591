"""Data retention: move expired transactions to an archive to keep the live table small."""

import logging

from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructType

from ledgerlake.files import qualify_path
from ledgerlake.schema import columns
from ledgerlake.tables import Table, VersionedTable

logger = logging.getLogger(__name__)


def build_archive_schema(live: Table) -> StructType:
    """Return the live table's schema plus a column for the cutoff at which a row was archived."""
    return StructType([*live.schema, *columns(archive_cutoff=IntegerType())])


def archive_expired(live: VersionedTable, archive: Table, cutoff: int) -> None:
    """Move rows with a step below ``cutoff`` to the archive. Rows with a null step are retained.

    The version being archived is first checkpointed in the live table. Its expired rows are
    appended to the archive exactly once, and only then deleted from the live table. After a failure
    at any point, the next run completes the move, even if loads have appended rows in the meantime.
    """
    archive.add_columns(live.schema.fields)
    _complete_archival(live, archive)
    if not live.read().where(col("step") < cutoff).isEmpty():
        with live.transaction("start archiving") as progress:
            progress["archiving"] = {"cutoff": cutoff, "version": live.version().number}
        _complete_archival(live, archive)


def _complete_archival(live: VersionedTable, archive: Table) -> None:
    if not (checkpoint := live.version().progress.get("archiving")):
        return
    is_expired = col("step") < checkpoint["cutoff"]
    expired_df = live.read(checkpoint["version"]).where(is_expired)
    run_id = f"version {checkpoint['version']} of {qualify_path(live.spark, live.name)}"
    if not archive.has_run(run_id):
        n_rows = archive.append_run(
            run_id, expired_df.withColumn("archive_cutoff", lit(checkpoint["cutoff"]))
        )
        logger.info("archived %d rows of %s in %s", n_rows, live.name, archive.name)
    with live.transaction("archive") as progress:
        is_unchanged = live.version().files == live.version(checkpoint["version"]).files
        unarchived_df = (
            expired_df.limit(0)
            if is_unchanged
            else live.read().where(is_expired).exceptAll(expired_df)
        )
        live.replace_where(is_expired, unarchived_df)
        del progress["archiving"]
