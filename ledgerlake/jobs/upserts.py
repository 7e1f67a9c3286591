"""Jobs that keep a table up to date by upserting records into it."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, unix_date
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ledgerlake.functions.amounts import is_finite
from ledgerlake.functions.names import is_in_numbers, quoted
from ledgerlake.functions.wall_clock import EPOCH
from ledgerlake.jobs.writes import append_missing, upsert
from ledgerlake.operators.dedup import keep_latest_per_key
from ledgerlake.operators.merge import MergeRule, collapse_merges
from ledgerlake.schema import MERGE_KEY, NON_KEY_FIELDS, columns
from ledgerlake.sources.feed import Feed
from ledgerlake.tables import MergeCounts, Table, VersionedTable

logger = logging.getLogger(__name__)

BALANCES_SCHEMA = StructType(
    columns(
        account_id=StringType(),
        balance=DoubleType(),
        as_of_ts=TimestampNTZType(),
        record_no=LongType(),
    )
)


def upsert_feed(feed: Feed, table: Table, quarantine: Table) -> MergeCounts:
    """Upsert the feed's latest valid record per key and quarantine rejected records."""
    append_missing(quarantine, feed.rejects())
    latest = keep_latest_per_key(feed.records("record_no"), MERGE_KEY, ["record_no"])
    return upsert(table, latest.drop("record_no"), MergeRule(MERGE_KEY, NON_KEY_FIELDS))


def backfill_feed_columns(feed: Feed, table: Table) -> MergeCounts:
    """Add ``event_ts`` and ``flagged`` and backfill them from the latest feed record per key.

    No rows are inserted or deleted, and unmatched rows keep their nulls. Later loads may omit the
    new columns.
    """
    new_columns = columns(event_ts=TimestampNTZType(), flagged=BooleanType())
    table.add_columns(new_columns)
    rule = MergeRule(MERGE_KEY, [column.name for column in new_columns], inserts=False)
    records = feed.records("record_no", "event_ts", expr("flagged <=> '1' AS flagged"))
    updates = records.where(rule.can_match()).select(
        *MERGE_KEY, *rule.set_columns, "record_no"
    )
    return upsert(
        table,
        keep_latest_per_key(updates, MERGE_KEY, ["record_no"]).drop("record_no"),
        rule,
    )


def merge_by_day(
    table: VersionedTable,
    records: DataFrame,
    time_column: str,
    rule: MergeRule,
    order_by: Sequence[str],
    until: datetime | None,
    days_per_commit: int = 366,
) -> None:
    """Merge each calendar day of ``time_column`` in date order, skipping days already merged.

    Only days that have ended by ``until`` are merged; the rest are deferred to a later run. Pass
    None if the input is complete. Late-arriving records for a merged day trigger a warning.

    Within a day, the latest record per key by ``order_by`` is used. Up to ``days_per_commit``
    daily merges are collapsed into one equivalent merge, so a catch-up run rewrites the table once
    rather than once per day. Merged days are recorded in the same commit as their rows.
    """
    dated_records = records.withColumn(
        "_day", unix_date(col(quoted(time_column)).cast("date"))
    )
    fields = [name for name in records.columns if name in table.schema.names]
    eligible = dated_records.where(
        col("_day") < (until - EPOCH).days if until else isnotnull("_day")
    )
    daily_counts = (
        eligible.groupBy("_day", expr("string(date_from_unix_date(_day))"))
        .count()
        .sort("_day")
    )
    while page := daily_counts.take(days_per_commit):
        merged_days = table.version().progress.get("merged_days", {})
        for _, date, n_records in page:
            if (n_late := n_records - merged_days.get(date, n_records)) > 0:
                logger.warning(
                    "%d records came after %s was merged and stay out", n_late, date
                )
        if pending_days := [day for day in page if day[1] not in merged_days]:
            pending_records = eligible.where(
                is_in_numbers("_day", (epoch_day for epoch_day, _, _ in pending_days))
            )
            with table.transaction("merge days") as progress:
                upsert(
                    table,
                    collapse_merges(pending_records, fields, rule, "_day", order_by),
                    rule,
                )
                progress["merged_days"] = merged_days | {
                    date: n_records for _, date, n_records in pending_days
                }
        if len(page) < days_per_commit:
            break
        daily_counts = daily_counts.where(col("_day") > page[-1]["_day"])


def upsert_balances(feed: Feed, table: Table) -> MergeCounts:
    """Upsert the latest balance of each customer account from one feed delivery.

    Each record provides an origin and a destination balance. An account is only updated by a newer
    balance, so late, out-of-order and duplicate deliveries are safe. Merchant accounts report no
    balance and are excluded.
    """
    unpivot_expr = "stack(2, 1, origin_id, origin_new_balance, 2, destination_id, destination_new_balance)"
    balances = (
        feed.records("record_no", "event_ts")
        .where("event_ts IS NOT NULL")
        .selectExpr(
            f"{unpivot_expr} AS (side, account_id, balance)",
            "event_ts AS as_of_ts",
            "record_no",
        )
        .where(col("account_id").startswith("C") & is_finite("balance"))
    )
    order_columns = ["as_of_ts", "record_no"]
    latest = keep_latest_per_key(
        balances, ["account_id"], [*order_columns, "side"]
    ).drop("side")
    rule = MergeRule(
        ["account_id"], ["balance", *order_columns], only_if_newer=order_columns
    )
    return upsert(table, latest, rule)
