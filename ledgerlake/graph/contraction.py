"""Multilevel graph contraction for clustering accounts.

Each level maps ``node`` to ``label``, and nodes that share a label are merged. The edges between
labels form the next, smaller graph, so the first few levels dominate the cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least

from ledgerlake.operators.lookup import Lookup
from ledgerlake.staging import StagedResult, stage


def filter_transfers(transactions_df: DataFrame) -> DataFrame:
    """Return transfers with non-null origin and destination IDs, including self-transfers."""
    return transactions_df.where(
        "type = 'TRANSFER' AND origin_id IS NOT NULL AND destination_id IS NOT NULL"
    )


def relabel(df: DataFrame, labels: Lookup, *node_cols: str) -> DataFrame:
    """Replace node IDs in the given columns with their labels, leaving unmatched IDs unchanged."""
    relabelled_df = df
    for node_col in node_cols:
        label_lookup = labels.select(f"node AS {node_col}", "label AS _label")
        joined_df = label_lookup.join_to(relabelled_df, node_col, how="left", like=df)
        relabelled_df = joined_df.withColumn(
            node_col, coalesce("_label", node_col)
        ).drop("_label")
    return relabelled_df


def contract_edges(edges_df: DataFrame, labels: Lookup) -> DataFrame:
    """Replace edge endpoints with their labels and normalize each edge so that ``a <= b``."""
    relabelled_df = relabel(edges_df, labels, "a", "b")
    return relabelled_df.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def resolve_final_labels(levels: Sequence[StagedResult]) -> StagedResult:
    """Map each node in the first level to its final label after all contraction levels.

    Levels are consumed in reverse order, starting with the smallest, and cannot be reused. Each
    level must include every node whose label appears as a node in the next level.
    """
    *earlier_levels, final_labels = levels
    for level in reversed(earlier_levels):
        with level, final_labels as next_level_labels:
            final_labels = stage(relabel(level.rows, next_level_labels, "label"))
    return final_labels


def with_final_label(
    df: DataFrame, node_col: str, levels: Sequence[StagedResult]
) -> StagedResult:
    """Add a ``label`` column with the final contraction label of each account in ``node_col``."""
    labelled_df = df.withColumn("label", col(node_col))
    if not levels:
        return stage(labelled_df)
    with resolve_final_labels(levels) as final_labels:
        return stage(relabel(labelled_df, final_labels, "label"))
