"""Community detection on the transfer graph using greedy modularity optimization.

Modularity rewards communities with more internal transfers than expected by chance, which prevents
a high-degree account from pulling all of its payees into a single community.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr

from ledgerlake.graph.contraction import (
    contract_edges,
    relabel,
    filter_transfers,
    with_final_label,
)
from ledgerlake.schema import MERGE_KEY
from ledgerlake.staging import StagedResult, stage


def detect_communities(
    transactions_df: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return each account in the transfer graph with its community and community-level metrics.

    ``community_id`` is the lowest account ID in the community. ``n_transfers`` counts the distinct
    transfers sent by its accounts, of which ``n_inside`` are internal and ``n_fraud_transfers`` are
    labelled as fraud. Communities are merged until no pairwise merge increases modularity.

    Args:
        resolution: Values above 1 produce smaller, denser communities.
    """
    transfers_df = (
        filter_transfers(transactions_df)
        .groupBy(*MERGE_KEY)
        .agg(bool_or("fraud").alias("fraud"))
    )
    edges_df = transfers_df.groupBy(
        expr("origin_id AS a"), expr("destination_id AS b")
    ).agg(count("*").alias("weight"), count_if("fraud").alias("n_fraud"))
    edges = stage(edges_df, total_weight=F.sum("weight"))
    levels = _build_merge_levels(edges, resolution) if edges.n_rows else []
    accounts_df = edges.rows.selectExpr("explode(array(a, b)) AS node").distinct()
    membership = with_final_label(accounts_df, "node", levels)

    community_edges_df = relabel(edges.rows, membership, "a", "b")
    outgoing_df = community_edges_df.withColumnRenamed("a", "label")
    nodes_and_edges_df = membership.rows.unionByName(
        outgoing_df, allowMissingColumns=True
    )
    community_stats_df = nodes_and_edges_df.groupBy("label").agg(
        expr("min(node) AS community_id"),
        expr("count(node) AS n_accounts"),
        expr("sum(weight) AS n_transfers"),
        expr("sum(weight) FILTER (WHERE label = b) AS n_inside"),
        expr("sum(n_fraud) AS n_fraud_transfers"),
    )
    with edges:
        result_df = stage(community_stats_df.fillna(0)).join_to(
            membership.rows, "label"
        )
    return result_df.drop("label").withColumnRenamed("node", "account_id")


def _build_merge_levels(edges: StagedResult, resolution: float) -> list[StagedResult]:
    def aggregate_undirected_edges(edges_df: DataFrame) -> StagedResult:
        endpoint_cols = expr("least(a, b) AS a"), expr("greatest(a, b) AS b")
        return stage(
            edges_df.groupBy(*endpoint_cols).agg(F.sum("weight").alias("weight"))
        )

    null_model_factor = resolution / (2 * edges.metrics["total_weight"])
    level_edges = aggregate_undirected_edges(edges.rows)
    levels = []
    while True:
        with level_edges as current_edges:
            levels.append(
                _merge_once(current_edges.rows, null_model_factor, seed=len(levels))
            )
            if not levels[-1].metrics["n_moves"]:
                return levels
            level_edges = aggregate_undirected_edges(
                contract_edges(current_edges.rows, levels[-1])
            )


def _merge_once(
    edges_df: DataFrame, null_model_factor: float, seed: int
) -> StagedResult:
    """Merge each community into the neighbour with the highest positive modularity gain.

    A merge is applied only if the target is larger and is not itself trying to move, which prevents
    simultaneous moves from chaining or swapping. Ties are broken by a hash that is reseeded at each
    level, so a constant fraction of the nodes in a uniform ring moves in each round.
    """

    def build_sort_key(metric_col: str, node_col: str) -> str:
        return f"struct({metric_col} AS measure, hash({seed}, {node_col}) AS draw, {node_col} AS id)"

    symmetric_edges_df = edges_df.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    with stage(
        symmetric_edges_df.groupBy("node").agg(F.sum("weight").alias("size"))
    ) as degrees:
        external_edges_df = symmetric_edges_df.where("node != other")
        edges_with_degrees_df = degrees.select(
            "node AS other", "size AS other_size"
        ).join_to(
            degrees.join_to(external_edges_df, "node"), "other", like=external_edges_df
        )
        candidates_df = edges_with_degrees_df.selectExpr(
            "node",
            "other",
            f"weight - {null_model_factor}D * (double(size) * other_size) AS gain",
            f"{build_sort_key('size', 'node')} < {build_sort_key('other_size', 'other')} AS moves",
        ).where("gain > 0")
        best_candidate_expr = expr(
            f"max_by(struct(other, moves), {build_sort_key('gain', 'other')}) AS offer"
        )
        best_candidates_df = candidates_df.groupBy("node").agg(best_candidate_expr)
        proposed_merges = stage(best_candidates_df.select("node", "offer.*"))
    with proposed_merges:
        target_lookup = proposed_merges.select("node AS other", "moves AS other_moves")
        labels_df = target_lookup.join_to(
            proposed_merges.rows, "other", how="left"
        ).selectExpr("node", "IF(moves AND NOT other_moves, other, node) AS label")
        return stage(labels_df, n_moves=expr("count_if(label != node)"))
