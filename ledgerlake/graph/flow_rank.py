"""Weighted PageRank over money flows between accounts.

Each iteration redistributes part of the total score uniformly: the teleport probability and the
scores of dangling nodes (accounts with no outgoing flows). A virtual pool node collects this mass
and redistributes it through its own edges. Each iteration then needs only one join and one
aggregation, and multiple iterations run as a single job that shuffles the edges only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from ledgerlake.functions.amounts import is_positive
from ledgerlake.staging import StagedResult, stage

_POOL_NODE = -1
_ITERATIONS_PER_JOB = 10
# Shard nodes with more edges than this to avoid join skew on high-degree nodes.
_LINKS_PER_SHARD = 100_000
# Scale factor for fallback sums that cannot overflow. A power of two keeps the scaling exact.
_SMALL_SCALE = 2.0**-100


def compute_flow_rank(
    transactions_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per account that sends or receives money. Scores sum to 1."""
    with stage(_aggregate_flows(transactions_df)) as flows:
        accounts = stage(_index_accounts(flows.rows), n_dead_ends=count_if("dead_end"))
        edges = stage(_build_weighted_edges(flows.rows, accounts, damping))
    initial_score = 1 / max(accounts.n_rows, 1)
    pool_score = 1 - damping + damping * accounts.metrics["n_dead_ends"] * initial_score
    pool_df = transactions_df.sparkSession.range(
        _POOL_NODE, _POOL_NODE + 1, numPartitions=1
    ).select("id", lit(_compute_shard_count(accounts.n_rows)), lit(pool_score))
    scores_df = accounts.rows.select(
        "node", "n_shards", lit(initial_score).alias("score")
    ).union(pool_df)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_JOB == 0:
            scores_df = stage(scores_df).rows
        scores_df = _propagate_scores(scores_df, edges, damping)
    return scores_df.join(accounts.rows, "node").select("account_id", "score")


def _propagate_scores(
    scores_df: DataFrame, edges: StagedResult, damping: float
) -> DataFrame:
    """Run one PageRank iteration, using a hash join to avoid re-sorting the edges each time."""
    sharded_scores_df = scores_df.selectExpr(
        "node AS sender", "explode(sequence(1, n_shards)) AS shard", "score"
    )
    return (
        sharded_scores_df.hint("shuffle_hash")
        .join(
            broadcast(edges.rows) if edges.is_small else edges.rows, ["sender", "shard"]
        )
        .groupBy("node", "n_shards")
        .agg(
            expr(
                f"sum(score * share) + IF(node = {_POOL_NODE}, {1 - damping}D, 0) AS score"
            )
        )
    )


def _compute_shard_count(n_edges: int) -> int:
    return n_edges // _LINKS_PER_SHARD + 1


def _aggregate_flows(transactions_df: DataFrame) -> DataFrame:
    """Sum amounts by ``payer`` and ``payee``. For cash-ins, the origin account is the payee."""
    return (
        transactions_df.where(
            expr("origin_id != destination_id") & is_positive("amount")
        )
        .groupBy(
            expr("IF(type = 'CASH_IN', destination_id, origin_id) AS payer"),
            expr("IF(type = 'CASH_IN', origin_id, destination_id) AS payee"),
        )
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(col("amount") * _SMALL_SCALE).alias("scaled"),
        )
    )


def _index_accounts(flows_df: DataFrame) -> DataFrame:
    """Aggregate outflows per account and assign a numeric ``node`` ID as a cheaper join key."""
    endpoints_expr = "stack(2, payer, amount, scaled, payee, NULL, NULL) AS (account_id, amount, scaled)"
    return (
        flows_df.selectExpr(endpoints_expr)
        .groupBy("account_id")
        .agg(
            expr("struct(sum(amount) AS amount, sum(scaled) AS scaled) AS paid"),
            expr("count(amount) = 0 AS dead_end"),
            expr(f"int(count(amount) div {_LINKS_PER_SHARD} + 1) AS n_shards"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_weighted_edges(
    flows_df: DataFrame, accounts: StagedResult, damping: float
) -> DataFrame:
    """Build edges with the ``share`` of a ``sender``'s score passed to ``node`` per iteration."""
    n_pool_shards = _compute_shard_count(accounts.n_rows)
    payer_lookup = accounts.select(
        "account_id AS payer", "node AS sender", "n_shards AS sender_shards", "paid"
    )
    payee_lookup = accounts.select(
        "account_id AS payee", "node", "n_shards", "dead_end"
    )
    indexed_flows_df = payee_lookup.join_to(
        payer_lookup.join_to(flows_df, "payer"), "payee", like=flows_df
    )
    receiver_cols = ["node", "n_shards", "dead_end"]
    outflow_fraction_expr = (
        "IF(paid.amount < double('inf'), amount / paid.amount, scaled / paid.scaled)"
    )
    payer_edges_df = indexed_flows_df.selectExpr(
        *receiver_cols,
        "sender",
        "sender_shards",
        f"{damping}D * {outflow_fraction_expr} AS share",
    )
    pool_edges_df = accounts.rows.select(
        *receiver_cols,
        lit(_POOL_NODE),
        lit(n_pool_shards),
        lit(1 / max(accounts.n_rows, 1)),
    )
    # Contributions to dangling nodes also go to the pool, damped, for the next iteration to spread.
    pool_edge_expr = f"struct({_POOL_NODE}L AS node, {n_pool_shards} AS n_shards, {damping}D * share AS share)"
    node_edge_expr = "struct(node, n_shards, share)"
    edges_df = payer_edges_df.union(pool_edges_df).selectExpr(
        "sender",
        "pmod(hash(node), sender_shards) + 1 AS shard",
        f"inline(IF(dead_end, array({node_edge_expr}, {pool_edge_expr}), array({node_edge_expr})))",
    )
    # A zero-weight self-loop keeps the pool in the scores even when there are no dangling nodes.
    self_loop_df = flows_df.sparkSession.sql(
        f"VALUES ({_POOL_NODE}L, 1, {_POOL_NODE}L, {n_pool_shards}, 0D)"
    )
    return (
        edges_df.union(self_loop_df)
        .groupBy(edges_df.columns[:-1])
        .agg(F.sum("share").alias("share"))
    )
