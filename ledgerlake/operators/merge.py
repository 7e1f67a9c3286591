"""Merge (upsert) logic implemented with joins.

A large source is merged into the target with one full outer join. That join can neither broadcast
a small source nor salt a hot key in the target. In those two cases the merge uses a left join for
existing rows, plus an anti join for new rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.functions.names import quoted
from ledgerlake.operators.lookup import SALT_COLUMN, Lookup, JoinSides

ACTION_COLUMN = "merge_action"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging source records into a target table.

    Attributes:
        keys: Merge keys. A source record matches every target row that is equal in these columns.
        set_columns: Columns to update from the source, nulls included. If empty, matched rows are
            left unchanged.
        only_if_newer: If given, a row is updated only when the source is greater in these columns.
        nulls_match: Whether key comparison is null-safe. By default it isn't, as in SQL, so a
            record with a null key column is inserted again each time it is merged.
        inserts: Whether unmatched source records are inserted.
        joins_all_records: Whether records with a null key column enter every join, although they
            can't match. The result is the same, but several joins can then reuse one shuffle.
    """

    keys: Sequence[str]
    set_columns: Sequence[str] = ()
    only_if_newer: Sequence[str] = ()
    nulls_match: bool = False
    inserts: bool = True
    joins_all_records: bool = False

    def matches(self, target: str = "target", source: str = "source") -> Column:
        """Return the join condition for the given target and source aliases."""
        equality_op = "<=>" if self.nulls_match or self.joins_all_records else "="
        conditions = [
            f"{target}.{key} {equality_op} {source}.{key}"
            for key in map(quoted, self.keys)
        ]
        if self.joins_all_records and not self.nulls_match:
            conditions += [
                f"{target}.{key} IS NOT NULL" for key in map(quoted, self.keys)
            ]
        return expr(" AND ".join(conditions))

    def can_match(self) -> Column:
        """Return a predicate for records whose key is eligible to match, given ``nulls_match``."""
        if self.nulls_match:
            return lit(True)
        return expr(
            " AND ".join(f"{key} IS NOT NULL" for key in map(quoted, self.keys))
        )

    def may_update(self, target: str = "target", source: str = "source") -> Column:
        """Return the condition under which a matched row is updated."""
        if not self.only_if_newer:
            return lit(True)
        target_version, source_version = (
            F.struct(*(f"{alias}.{name}" for name in map(quoted, self.only_if_newer)))
            for alias in (target, source)
        )
        return source_version > target_version


def join_target_and_source(
    target: DataFrame, source: Lookup, rule: MergeRule, how: str = "inner"
) -> DataFrame:
    """Join the two sides on the merge keys, aliased as ``target`` and ``source``."""
    return _join_sides(source.sides(target, rule.keys), rule, how)


def get_matched_target_rows(
    target: DataFrame, source: Lookup, rule: MergeRule
) -> DataFrame:
    """Return the target rows that match a source record. Exact duplicates may be collapsed."""
    if source.is_small:
        return join_target_and_source(target, source, rule, "left_semi")
    candidates = source.screen(target, rule.keys).distinct()
    return _join_sides(
        JoinSides(candidates, source.rows, list(rule.keys)), rule, "left_semi"
    )


def get_unmatched_source_rows(
    target: DataFrame, source: Lookup, rule: MergeRule
) -> DataFrame:
    """Return the source records that have no match in the target."""
    target_keys = target.select(*map(quoted, rule.keys))
    if source.is_small:
        # The matched keys are a subset of the source's keys, so they are also safe to broadcast.
        target_keys = broadcast(
            join_target_and_source(target_keys, source, rule, "left_semi").distinct()
        )
    else:
        target_keys = source.screen(target_keys, rule.keys).distinct()
    return exclude_existing_keys(target_keys, source, rule)


def exclude_existing_keys(
    target_keys: DataFrame, source: Lookup, rule: MergeRule
) -> DataFrame:
    """Anti join the source against target keys that are already prefiltered to possible matches."""
    return source.rows.alias("source").join(
        target_keys.alias("target"), rule.matches(), "anti"
    )


def apply_updates(target: DataFrame, source: Lookup, rule: MergeRule) -> DataFrame:
    """Apply updates to the target rows, setting ``merge_action`` to 'update' or 'keep'."""
    return _merge_sides(
        _add_presence_markers(target, source, rule), rule, "left", target.columns
    )


def build_insert_rows(
    unmatched_df: DataFrame, rule: MergeRule, schema: StructType
) -> DataFrame:
    """Conform unmatched records to ``schema`` and tag them 'insert'. Missing columns are null."""
    inserts_df = unmatched_df.where(lit(rule.inserts)).to(schema.toNullable())
    return inserts_df.withColumn(ACTION_COLUMN, lit("insert"))


def merge_rows(target: DataFrame, source: Lookup, rule: MergeRule) -> DataFrame:
    """Return the full target after the merge, with each row's action in ``merge_action``.

    The source must have the target's types, and at most one record for each key that can match.
    """
    sides = _add_presence_markers(target, source, rule)
    if source.is_small or SALT_COLUMN in sides.keys or not rule.inserts:
        existing_df = _merge_sides(sides, rule, "left", target.columns)
        return existing_df.union(
            build_insert_rows(
                get_unmatched_source_rows(target, source, rule), rule, target.schema
            )
        )
    return _merge_sides(sides, rule, "full", target.columns)


def _join_sides(sides: JoinSides, rule: MergeRule, how: str) -> DataFrame:
    condition = replace(rule, keys=sides.keys).matches()
    return (
        sides.left.alias("target")
        .join(sides.right.alias("source"), condition, how)
        .drop(SALT_COLUMN)
    )


def _add_presence_markers(
    target: DataFrame, source: Lookup, rule: MergeRule
) -> JoinSides:
    """Add a marker to each side to detect unmatched rows, since any data column may be null."""
    marked_target = target.withColumn("_is_stored", lit(True))
    return source.select("*", "true AS _is_sent").sides(marked_target, rule.keys)


def _merge_sides(
    sides: JoinSides, rule: MergeRule, how: str, columns: Sequence[str]
) -> DataFrame:
    # If matched keys can't be null, use a key as the marker to avoid shuffling an extra column.
    source_marker = "_is_sent" if rule.nulls_match else f"source.{quoted(rule.keys[0])}"
    action = (
        when(isnull("_is_stored"), "insert")
        .when(isnotnull(source_marker) & rule.may_update(), "update")
        .otherwise("keep")
    )

    def build_column_sql(name: str) -> str:
        column = quoted(name)
        if name in rule.set_columns:
            return f"IF({ACTION_COLUMN} = 'keep', target.{column}, source.{column}) AS {column}"
        if how == "full" and name in sides.right.columns:
            return f"IF({ACTION_COLUMN} = 'insert', source.{column}, target.{column}) AS {column}"
        return f"target.{column}"

    return (
        _join_sides(sides, rule, how)
        .withColumn(ACTION_COLUMN, action)
        .selectExpr(*map(build_column_sql, columns), ACTION_COLUMN)
    )


def collapse_merges(
    df: DataFrame,
    fields: Sequence[str],
    rule: MergeRule,
    batch_column: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Build one source equivalent to merging each batch in ascending ``batch_column`` order.

    Each batch contributes a key's latest record by ``order_by``. The first batch would insert the
    key and the last would overwrite its set columns, so the result takes the set columns from the
    last batch and the other ``fields`` from the first. A key that can't match is inserted by every
    batch, so it keeps one record per batch.
    """
    if rule.only_if_newer:
        raise ValueError("conditional updates can't be folded")
    order_columns = list(map(quoted, order_by))
    record = F.struct(*map(quoted, fields))
    null_key_batch = when(~rule.can_match(), col(batch_column))
    first_last_df = df.groupBy(*map(quoted, rule.keys), null_key_batch).agg(
        max_by(record, F.struct(-col(batch_column), *order_columns)).alias("_first"),
        max_by(record, F.struct(batch_column, *order_columns)).alias("_last"),
    )
    struct_by_field = {
        name: "_last" if name in rule.set_columns else "_first" for name in fields
    }
    return first_last_df.select(
        *(f"{struct}.{quoted(name)}" for name, struct in struct_by_field.items())
    )
