"""Bulk append and bulk merge operations for writing records to a table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from ledgerlake.errors import NoRecordsError
from ledgerlake.functions.names import quoted
from ledgerlake.operators.dedup import (
    deduplicate_with_counts,
    keep_latest_per_key,
    position,
)
from ledgerlake.operators.merge import MergeRule, get_unmatched_source_rows
from ledgerlake.plans.batches import MAX_BATCH_ROWS, BatchPlan, estimate_batch_size
from ledgerlake.staging import StagedResult, stage
from ledgerlake.tables import MergeCounts, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteReport:
    """Record counts and batch plan for a single write."""

    n_inserted: int = 0
    n_updated: int = 0
    n_exact_duplicates: int = 0
    n_key_duplicates: int = 0
    batches: BatchPlan | None = field(default=None, compare=False)


def append_records(
    table: Table,
    records: DataFrame,
    batch_rows: int | None = None,
    order_by: Sequence[str] = (),
    run: str | None = None,
) -> WriteReport:
    """Deduplicate the records and append them, without checking for existing rows in the table.

    Args:
        batch_rows: Maximum rows per file. Defaults to the number that fit in 15 MiB of text,
            estimated from the first record. All files become visible atomically.
        order_by: Columns that determine the first record. Defaults to read order.
        run: An identifier for this append, which can be checked with ``Table.has_run``.

    Raises:
        NoRecordsError: if there are no records.
    """
    ordered = records.sort(*map(quoted, order_by)) if order_by else records
    if not (
        size_estimate := ordered.select(estimate_batch_size(records.columns)).first()
    ):
        raise NoRecordsError(f"no records to append to {table.name}")
    dedup_metrics = Observation()
    deduplicated = deduplicate_with_counts(records).observe(
        dedup_metrics, expr("sum(n_copies - 1) AS n_copies")
    )
    append = partial(table.append_run, run) if run else table.append
    rows_per_file = BatchPlan.of(0, size_estimate[0], batch_rows).batch_size
    n_inserted = append(deduplicated.drop("n_copies"), maxRecordsPerFile=rows_per_file)
    batch_plan = BatchPlan.of(n_inserted, size_estimate[0], batch_rows)
    n_duplicates = dedup_metrics.get["n_copies"]
    logger.info("appended %d records to %s in %s", n_inserted, table.name, batch_plan)
    logger.info("removed %d exact duplicates", n_duplicates)
    return WriteReport(n_inserted, n_exact_duplicates=n_duplicates, batches=batch_plan)


def append_if_any(table: Table, records: DataFrame, **kwargs) -> WriteReport:
    """Call ``append_records``, treating empty input as a no-op instead of an error."""
    try:
        return append_records(table, records, **kwargs)
    except NoRecordsError:
        logger.info("nothing to append to %s", table.name)
        return WriteReport()


def merge_records(
    table: Table,
    records: DataFrame,
    merge_columns: Sequence[str] | None = None,
    set_columns: Sequence[str] = (),
    order_by: Sequence[str] = (),
    batch_rows: int | None = None,
) -> WriteReport:
    """Update the table rows that match a record and insert the unmatched records.

    Args:
        merge_columns: The merge key. Defaults to all columns of the records. Nulls never match.
        set_columns: Columns to update in matched rows. If empty, matched rows are unchanged.
        order_by: Columns that determine the latest record per key, which is the one merged. Any
            that are not in the table schema aren't stored. Defaults to read order, which is well
            defined only for a list or a single file.
        batch_rows: Maximum rows per file, including rewritten files. Defaults to the number that
            fit in 15 MiB of text, estimated from the first record left after deduplication.

    Raises:
        NoRecordsError: if there are no records.
    """
    if not order_by:
        records, order_by = records.withColumn(
            "_read", monotonically_increasing_id()
        ), ["_read"]
    order_only_columns = set(order_by) - set(table.schema.names)
    fields = [name for name in records.columns if name not in order_only_columns]
    rule = MergeRule(merge_columns or fields, set_columns or ())
    latest = _get_latest_per_key(
        table.with_declared_types(records), fields, rule.keys, order_by
    )
    totals = {"n_records": F.sum("n_records"), "n_distinct": F.sum("n_distinct")}
    with stage(
        latest, first=min_by(estimate_batch_size(fields), struct("_place")), **totals
    ) as staged:
        if not staged.n_rows:
            raise NoRecordsError(f"no records to merge into {table.name}")
        n_exact_duplicates = staged.metrics["n_records"] - staged.metrics["n_distinct"]
        n_key_duplicates = staged.metrics["n_distinct"] - staged.n_rows
        logger.info(
            "removed %d exact and %d keyed duplicates",
            n_exact_duplicates,
            n_key_duplicates,
        )
        batch_plan = BatchPlan.of(staged.n_rows, staged.metrics["first"], batch_rows)
        logger.info("merging into %s in %s", table.name, batch_plan)
        counts = merge_staged(
            table, staged.select(*map(quoted, fields)), rule, batch_plan.batch_size
        )
    return WriteReport(
        counts.n_inserted,
        counts.n_updated,
        n_exact_duplicates,
        n_key_duplicates,
        batch_plan,
    )


def _get_latest_per_key(
    records: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each key's latest record with ``_place`` and per-key ``n_records``, ``n_distinct``."""
    # Taking the max of a single plain column avoids the sort that a struct would require.
    sort_key = col(quoted(order_by[0])) if len(order_by) == 1 else position(order_by)
    by_record = records.groupBy(*map(quoted, fields))
    deduplicated = by_record.agg(
        count("*").alias("_copies"), F.max(sort_key).alias("_place")
    )
    if set(keys) == set(fields):
        return deduplicated.withColumnRenamed("_copies", "n_records").withColumn(
            "n_distinct", lit(1)
        )
    latest = keep_latest_per_key(
        deduplicated,
        keys,
        ["_place"],
        n_records=F.sum("_copies"),
        n_distinct=count("*"),
    )
    return latest.drop("_copies")


def upsert(
    table: Table, records: DataFrame, rule: MergeRule, batch_rows: int = MAX_BATCH_ROWS
) -> MergeCounts:
    """Merge records that are already unique by key. Empty input is allowed."""
    if rule.inserts and table.is_empty():
        return _log_merge_counts(
            table, MergeCounts(0, table.append(records, maxRecordsPerFile=batch_rows))
        )
    with stage(
        table.with_declared_types(records), **table.source_metrics(records, rule)
    ) as source:
        return merge_staged(table, source, rule, batch_rows)


def merge_staged(
    table: Table,
    source: StagedResult,
    rule: MergeRule,
    batch_rows: int = MAX_BATCH_ROWS,
) -> MergeCounts:
    """Merge a staged source. An insert-only rule appends without rewriting existing rows."""
    source_columns = source.rows.columns
    is_empty = table.is_empty()
    table.check_columns(source_columns)
    if missing := [
        name for name in (*rule.keys, *rule.set_columns) if name not in source_columns
    ]:
        raise ValueError(f"the records have no column {', '.join(missing)}")
    counts = MergeCounts(0, 0)
    if source.n_rows and rule.set_columns and not is_empty:
        counts = table.merge(source, rule, maxRecordsPerFile=batch_rows)
    elif source.n_rows and rule.inserts:
        new_rows = source.rows
        if not is_empty:
            new_rows = get_unmatched_source_rows(
                table.read_near(source.rows, rule.keys), source, rule
            )
        counts = MergeCounts(0, table.append(new_rows, maxRecordsPerFile=batch_rows))
    return _log_merge_counts(table, counts)


def append_missing(table: Table, df: DataFrame, keys: Sequence[str] = ()) -> int:
    """Append the rows that are not already in the table and return the number inserted.

    Rows are compared on ``keys`` (all columns by default) with null-safe equality, so the
    operation is idempotent.
    """
    return upsert(table, df, MergeRule(keys or df.columns, nulls_match=True)).n_inserted


def _log_merge_counts(table: Table, counts: MergeCounts) -> MergeCounts:
    logger.info("%s: updated %d rows and inserted %d", table.name, *counts)
    return counts
