"""Merge audits: dry runs, change logs, key validation and correction history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from ledgerlake.operators.dedup import deduplicate_with_counts
from ledgerlake.operators.merge import (
    MergeRule,
    join_target_and_source,
    get_unmatched_source_rows,
)
from ledgerlake.operators.ordered import SLICE_COLUMN, RangeSlicer
from ledgerlake.schema import CORRECTED_FIELDS, MERGE_KEY
from ledgerlake.sources.corrections import CORRECTION_RULE, get_latest_corrections
from ledgerlake.staging import stage

_CHANGED_CONDITION = "NOT (amount <=> old_amount AND fraud <=> old_fraud)"


def dry_run_merge(lake: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a one-row summary of what a merge would update, change, insert and leave untouched.

    The lake is scanned once. Matched rows are counted per correction, and unmatched rows as a
    single group.
    """
    source = stage(
        _latest(corrections), n_null_key=count_if(~CORRECTION_RULE.can_match())
    )
    counts_by_correction = (
        join_target_and_source(
            _select_old_values(lake), source, CORRECTION_RULE, "left"
        )
        .groupBy("change_no")
        .agg(
            count("*").alias("n_rows"),
            count_if(expr(_CHANGED_CONDITION)).alias("n_different"),
        )
    )
    counts = counts_by_correction.withColumn("is_match", isnotnull("change_no")).agg(
        lit(source.n_rows).cast("long").alias("n_source"),
        expr("sum(n_rows) FILTER (WHERE is_match) AS n_updated"),
        expr("sum(n_different) FILTER (WHERE is_match) AS n_changed"),
        expr("sum(n_rows) FILTER (WHERE NOT is_match) AS n_untouched"),
        (source.n_rows - count_if("is_match")).alias("n_inserted"),
        lit(source.metrics["n_null_key"]).cast("long").alias("n_null_key"),
    )
    return counts.fillna(0).withColumn(
        "n_after", expr("n_updated + n_untouched + n_inserted")
    )


def build_change_log(lake: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return old and new values for each row that the corrections would change or insert."""
    source = stage(_latest(corrections))
    target = _select_old_values(lake)
    updates = (
        join_target_and_source(target, source, CORRECTION_RULE)
        .where(_CHANGED_CONDITION)
        .selectExpr("source.*", "old_amount", "old_fraud", "'update' AS change_kind")
    )
    inserts = get_unmatched_source_rows(target, source, CORRECTION_RULE).withColumn(
        "change_kind", lit("insert")
    )
    return updates.unionByName(inserts, allowMissingColumns=True).selectExpr(
        "change_no",
        "change_kind",
        *MERGE_KEY,
        "old_amount",
        "amount AS new_amount",
        "old_fraud",
        "fraud AS new_fraud",
    )


def _latest(corrections: DataFrame) -> DataFrame:
    return get_latest_corrections(
        corrections.select("change_no", *MERGE_KEY, *CORRECTED_FIELDS)
    )


def _select_old_values(lake: DataFrame) -> DataFrame:
    return lake.selectExpr(*MERGE_KEY, "amount AS old_amount", "fraud AS old_fraud")


def history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the corrections for each merge key.

    A version is a run of consecutive corrections with the same amount and fraud label. Keys can be
    heavily skewed, so runs are computed within slices of the change number range. Numbering them
    across the whole key then only needs a summary of each slice.
    """
    keyed_corrections = corrections.where(CORRECTION_RULE.can_match()).select(
        *MERGE_KEY,
        "change_no",
        "received_ts",
        struct(*CORRECTED_FIELDS).alias("content"),
    )
    runs = _group_runs_within_slices(
        RangeSlicer(corrections, ["change_no"]).assign(keyed_corrections)
    )
    versioned_runs = runs.join(
        _count_versions_before_slices(runs), [*MERGE_KEY, SLICE_COLUMN]
    ).selectExpr(
        "*",
        # Emit each run twice: for its own version, and to set valid_to on the previous version.
        "stack(2, n_before + run_no, true, n_before + run_no - 1, false) AS (version_no, is_part)",
    )
    return (
        versioned_runs.where("version_no > 0")
        .groupBy(*MERGE_KEY, "version_no")
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE is_part) AS {name}")
                for name in CORRECTED_FIELDS
            ),
            expr("sum(n_corrections) FILTER (WHERE is_part) AS n_corrections"),
            expr("min(change_no) AS from_change_no"),
            expr("min_by(received_ts, change_no) AS valid_from"),
            expr(
                "min_by(received_ts, change_no) FILTER (WHERE NOT is_part) AS valid_to"
            ),
        )
    )


def _group_runs_within_slices(sliced_corrections: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy(*MERGE_KEY, SLICE_COLUMN).orderBy("change_no")
    is_run_start = ~col("content").eqNullSafe(lag("content").over(slice_window))
    return (
        sliced_corrections.withColumn(
            "run_no", count_if(is_run_start).over(slice_window)
        )
        .groupBy(*MERGE_KEY, SLICE_COLUMN, "run_no")
        .agg(
            *(F.max(f"content.{name}").alias(name) for name in CORRECTED_FIELDS),
            count("*").alias("n_corrections"),
            F.min("change_no").alias("change_no"),
            min_by("received_ts", "change_no").alias("received_ts"),
        )
    )


def _count_versions_before_slices(runs: DataFrame) -> DataFrame:
    """Count the versions of each key that ended before each slice's first run, as ``n_before``."""
    content = struct(*CORRECTED_FIELDS)
    slices = runs.groupBy(*MERGE_KEY, SLICE_COLUMN).agg(
        count("*").alias("n_runs"),
        min_by(content, "run_no").alias("opening"),
        max_by(content, "run_no").alias("closing"),
    )
    key_window = Window.partitionBy(*MERGE_KEY).orderBy(SLICE_COLUMN)
    continues_previous_run = (
        col("opening").eqNullSafe(lag("closing").over(key_window)).cast("int")
    )
    cumulative_versions = F.sum(col("n_runs") - continues_previous_run).over(key_window)
    return slices.select(
        *MERGE_KEY,
        SLICE_COLUMN,
        (cumulative_versions - col("n_runs")).alias("n_before"),
    )


def check_keys(
    records: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per candidate key with counts of null, duplicate and conflicting values."""
    record_counts = deduplicate_with_counts(records)
    return reduce(
        DataFrame.union, (_check_key(record_counts, key) for key in candidate_keys)
    )


def _check_key(record_counts: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    key_counts = record_counts.groupBy(*key_columns).agg(
        F.sum("n_copies").alias("n_rows"),
        count("*").alias("n_records"),
        MergeRule(key_columns).can_match().alias("is_whole"),
    )
    return key_counts.agg(
        lit(",".join(key_columns)).alias("key_columns"),
        expr("sum(n_rows) FILTER (WHERE NOT is_whole) AS n_null_key_rows"),
        expr("count_if(is_whole) AS n_keys"),
        expr("count_if(is_whole AND n_rows > 1) AS n_repeated_keys"),
        expr("count_if(is_whole AND n_records > 1) AS n_conflicting_keys"),
        expr("max(n_rows) FILTER (WHERE is_whole) AS max_rows_per_key"),
    ).fillna(0)
