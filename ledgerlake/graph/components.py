"""Connected components of the transfer graph using randomized contraction.

At each level, every node is labelled with the lowest-ranked node it is known to be connected to,
under a new random ordering. This removes a constant fraction of nodes in expectation, so even a
long path needs only a logarithmic number of levels (Bögeholz, Brand and Todor, ICDE 2020).
"""

from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerlake.graph.contraction import (
    contract_edges,
    resolve_final_labels,
    filter_transfers,
    with_final_label,
)
from ledgerlake.graph.forest import UnionFind
from ledgerlake.staging import StagedResult, stage

_EDGES_PER_CHUNK = 500_000


def find_components(transactions_df: DataFrame) -> DataFrame:
    """Return each account in the transfer graph with its connected component.

    Each row includes the component's lowest account ID, account count and fraud transfer count.
    """
    transfers_df = filter_transfers(transactions_df)
    fraud_key_expr = "IF(fraud, struct(step, destination_id), NULL)"
    endpoints_expr = f"stack(2, origin_id, {fraud_key_expr}, destination_id, NULL)"
    accounts_df = (
        transfers_df.selectExpr(f"{endpoints_expr} AS (account_id, fraud)")
        .distinct()
        .groupBy("account_id")
        .agg(count("fraud").alias("n_fraud"))
    )
    edges_df = transfers_df.selectExpr("origin_id AS a", "destination_id AS b")
    membership = with_final_label(
        accounts_df, "account_id", _contract_until_converged(edges_df)
    )
    component_stats_df = membership.rows.groupBy("label").agg(
        F.min("account_id").alias("component_id"),
        count("*").alias("n_accounts"),
        F.sum("n_fraud").alias("n_fraud_transfers"),
    )
    return (
        stage(component_stats_df)
        .join_to(membership.rows, "label")
        .drop("label", "n_fraud")
    )


def label_connected_components(edges_df: DataFrame) -> StagedResult:
    """Map each ``node`` in the ``(a, b)`` edge list to a ``label``, its component's representative.

    Node IDs may be numbers or strings. Nodes with no edge to another node are omitted.
    """
    levels = _contract_until_converged(edges_df)
    if not levels:
        return stage(edges_df.selectExpr("a AS node", "a AS label").limit(0))
    return resolve_final_labels(levels)


def _contract_until_converged(edges_df: DataFrame) -> list[StagedResult]:
    levels: list[StagedResult] = []
    remaining_edges = stage(edges_df.where("a != b").distinct())
    while remaining_edges.n_rows:
        n_chunks = ceil(remaining_edges.n_rows / _EDGES_PER_CHUNK)
        levels.append(
            stage(
                _label_local_components(
                    remaining_edges.rows.coalesce(n_chunks), seed=len(levels)
                )
            )
        )
        if n_chunks == 1:
            break
        with remaining_edges as previous_edges:
            remaining_edges = stage(
                contract_edges(previous_edges.rows, levels[-1])
                .where("a != b")
                .distinct()
            )
    remaining_edges.discard()
    return levels


def _label_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node reachable within any single chunk of edges.

    Chunks are bounded in size and built within existing partitions, so a high-degree node's edges
    are never shuffled to a single task.
    """

    def build_sort_key(node_col: str) -> str:
        return f"struct(hash({seed}, {node_col}) AS rank, {node_col} AS node)"

    node_type = dict(edges_df.dtypes)["a"]
    return (
        edges_df.selectExpr(
            *(f"{build_sort_key(col_name)} AS {col_name}" for col_name in "ab")
        )
        .mapInArrow(_label_chunks, f"node {node_type}, label {node_type}")
        .groupBy("node")
        .agg(expr(f"min({build_sort_key('label')}).node AS label"))
    )


def _label_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= _EDGES_PER_CHUNK:
            yield _label_chunk(chunk)
            chunk, n_edges = [], 0
    if n_edges:
        yield _label_chunk(chunk)


def _label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[col_name] for col_name in "ab" for batch in chunk]
    )
    nodes = pc.unique(endpoints.sort().field("node"))
    union_find = UnionFind(len(nodes))
    union_find.link(
        *pc.index_in(endpoints.field("node"), nodes).to_numpy().reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "label": nodes.take(union_find.roots)})
