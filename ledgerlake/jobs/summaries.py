"""A summary table by day and type, refreshed incrementally after merges into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode_outer, lit
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from ledgerlake.functions.amounts import finite_or_null, total
from ledgerlake.functions.wall_clock import day_no, steps_of_day
from ledgerlake.jobs.writes import merge_staged, upsert
from ledgerlake.operators.merge import MergeRule, join_target_and_source
from ledgerlake.schema import columns
from ledgerlake.sources.corrections import CORRECTION_RULE, get_latest_corrections
from ledgerlake.staging import StagedResult, stage
from ledgerlake.tables import Table, VersionedTable

# ``lake_version`` is the version of the lake from which a group was last computed.
SUMMARY_SCHEMA = StructType(
    columns(
        day_no=IntegerType(),
        type=StringType(),
        n_rows=LongType(),
        n_fraud=LongType(),
        total_amount=DoubleType(),
        lake_version=LongType(),
    )
)
_GROUP_RULE = MergeRule(
    SUMMARY_SCHEMA.names[:2], SUMMARY_SCHEMA.names[2:], nulls_match=True
)


def _summarize(df: DataFrame, lake: VersionedTable) -> DataFrame:
    return df.groupBy(day_no(col("step")).alias("day_no"), "type").agg(
        count("*").alias("n_rows"),
        count_if("fraud").alias("n_fraud"),
        total(finite_or_null("amount")).alias("total_amount"),
        lit(lake.version().number).alias("lake_version"),
    )


def build_summary(lake: VersionedTable, summary: Table) -> None:
    """Recompute the full summary and overwrite the summary table."""
    summary.overwrite(_summarize(lake.read(), lake))


def correct_and_refresh(
    lake: VersionedTable, summary: Table, corrections: DataFrame
) -> None:
    """Merge the corrections into the lake and refresh the affected summary groups."""
    with stage(
        get_latest_corrections(corrections).drop("change_no", "received_ts")
    ) as source:
        merge_staged(lake, source, CORRECTION_RULE)
        refresh_summary(lake, summary, source)


def refresh_summary(lake: VersionedTable, summary: Table, merged: StagedResult) -> None:
    """Recompute the groups in which the already ``merged`` records matched or inserted a row.

    Only the days covered by those records are read from the lake. Groups are recomputed rather
    than adjusted by a delta, so the refresh is idempotent.
    """
    days = merged.rows.select(day_no(col("step")).alias("day_no")).distinct()
    steps = days.select(explode_outer(steps_of_day(col("day_no"))).alias("step"))
    lake_rows = lake.read_near(steps, ["step"])
    matched_rows = join_target_and_source(
        lake_rows, merged, CORRECTION_RULE, "left_semi"
    ).select("step", "type")
    null_key_rows = merged.rows.where(~CORRECTION_RULE.can_match()).select(
        "step", "type"
    )
    affected_groups = matched_rows.union(null_key_rows).select(
        day_no(col("step")).alias("day_no"), "type"
    )
    groups = _summarize(lake_rows, lake).alias("target")
    refreshed = groups.join(
        affected_groups.distinct().alias("source"), _GROUP_RULE.matches(), "left_semi"
    )
    upsert(summary, refreshed, _GROUP_RULE)
