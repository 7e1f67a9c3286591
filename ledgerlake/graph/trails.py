"""Temporal graph analysis of transfers: fraud reachability and cycle detection."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
)

from ledgerlake.functions.wall_clock import STEPS_PER_DAY, floor_div
from ledgerlake.graph.contraction import filter_transfers
from ledgerlake.staging import StagedResult, read_staged_results, stage


def _filter_timed_transfers(lake: DataFrame) -> DataFrame:
    return filter_transfers(lake).where(
        "step IS NOT NULL AND origin_id != destination_id"
    )


def trace_fraud(lake: DataFrame) -> DataFrame:
    """Return all accounts reachable from a fraudulent transfer in time order, with no hop limit.

    ``first_step`` is the earliest arrival and ``min_hops`` the shortest path length; they may come
    from different paths. Each iteration expands one hop, only from accounts that the previous
    iteration reached for the first time or at an earlier step. It materializes only that frontier,
    and filters out transfers before the frontier's earliest step.
    """
    by_edge = _filter_timed_transfers(lake).groupBy(
        "origin_id", "destination_id", "step"
    )
    distinct_edges = by_edge.agg(bool_or("fraud").alias("fraud")).sortWithinPartitions(
        "step"
    )
    with stage(distinct_edges) as edges, ExitStack() as exit_stack:

        def stage_frontier(df: DataFrame) -> StagedResult:
            return exit_stack.enter_context(stage(df, earliest=F.min("first_step")))

        frontiers = [
            stage_frontier(_get_earliest_arrivals(edges.rows.where("fraud"), hops=1))
        ]
        while (frontier := frontiers[-1]).n_rows:
            candidate_edges = edges.rows.where(
                col("step") >= frontier.metrics["earliest"]
            )
            senders = frontier.select("account_id AS origin_id", "first_step")
            out_edges = senders.join_to(candidate_edges, "origin_id").where(
                "step >= first_step"
            )
            arrivals = _get_earliest_arrivals(out_edges, hops=len(frontiers) + 1)
            if (visited := read_staged_results(frontiers)).is_small:
                known_arrivals = broadcast(visited.rows)
            else:
                staged = exit_stack.enter_context(stage(arrivals))
                arrivals, known_arrivals = staged.rows, staged.screen(
                    visited.rows, ["account_id"]
                )
            frontiers.append(
                stage_frontier(_filter_improved_arrivals(arrivals, known_arrivals))
            )
        by_account = read_staged_results(frontiers).rows.groupBy("account_id")
        min_exprs = (F.min(name).alias(name) for name in ("first_step", "min_hops"))
        return stage(by_account.agg(*min_exprs)).rows


def _get_earliest_arrivals(edges: DataFrame, hops: int) -> DataFrame:
    by_account = edges.groupBy(expr("destination_id AS account_id"))
    return by_account.agg(
        F.min("step").alias("first_step"), lit(hops).alias("min_hops")
    )


def _filter_improved_arrivals(
    arrivals: DataFrame, known_arrivals: DataFrame
) -> DataFrame:
    """Keep arrivals at unvisited accounts, or earlier than all known arrivals at that account."""
    is_dominated = expr(
        "known.account_id = new.account_id AND known.first_step <= new.first_step"
    )
    return arrivals.alias("new").join(
        known_arrivals.alias("known"), is_dominated, "anti"
    )


def find_round_trips(lake: DataFrame, max_steps: int = STEPS_PER_DAY) -> DataFrame:
    """Find time-ordered transfer cycles A -> B -> C -> A that complete within ``max_steps``.

    Transfers are bucketed into sliding windows (frames) of twice that length, so each cycle fits
    entirely in one. Joins stay within a frame, and the frame size bounds each edge's step array.
    """
    account_cols = ["account_a", "account_b", "account_c"]
    rotations = _find_triangles(
        _build_windowed_edges(lake, max(max_steps, 1))
    ).selectExpr(
        """stack(3, a, b, c, ab, bc, ca,  b, c, a, bc, ca, ab,  c, a, b, ca, ab, bc)
           AS (account_a, account_b, account_c, first_leg, second_leg, third_leg)"""
    )

    def get_next_step(leg_col: str, step_col: str) -> Column:
        return array_min(F.filter(leg_col, lambda step: step >= col(step_col)))

    trips = (
        rotations.withColumn("first_step", explode("first_leg"))
        .withColumn("middle_step", get_next_step("second_leg", "first_step"))
        .withColumn("last_step", get_next_step("third_leg", "middle_step"))
        .where(expr("bigint(last_step) - first_step") <= max_steps)
    )
    earliest = trips.groupBy(account_cols).agg(
        expr("min(struct(first_step, last_step)) AS trip")
    )
    return earliest.select(*account_cols, "trip.*")


def _build_windowed_edges(lake: DataFrame, slide_steps: int) -> StagedResult:
    """Build one edge per ``frame``, origin and destination, with its distinct ``steps``.

    Only accounts that both send and receive within the frame are included. ``up`` is true if the
    edge points to the higher-degree account, with ties broken by account ID.
    """
    later_frame = floor_div(col("step"), slide_steps)
    frames = explode(array(later_frame - 1, later_frame))
    windowed = _filter_timed_transfers(lake).withColumn("frame", frames)
    edges = windowed.groupBy("frame", "origin_id", "destination_id").agg(
        collect_set("step").alias("steps")
    )
    intermediaries = (
        edges.selectExpr(
            "frame", "stack(2, origin_id, 1, destination_id, 0) AS (account_id, sends)"
        )
        .groupBy("frame", "account_id")
        .agg(count("*").alias("degree"), F.sum("sends").alias("n_sent"))
        .where("n_sent BETWEEN 1 AND degree - 1")
        .drop("n_sent")
    )
    up_condition = (
        "degree < to_degree OR (degree = to_degree AND origin_id < destination_id)"
    )
    with stage(intermediaries) as accounts:
        senders = accounts.select("frame", "account_id AS origin_id", "degree")
        receivers = accounts.select(
            "frame", "account_id AS destination_id", "degree AS to_degree"
        )
        out_edges = senders.join_to(edges, "frame", "origin_id", like=windowed)
        subgraph_edges = receivers.join_to(
            out_edges, "frame", "destination_id", like=windowed
        )
        return stage(subgraph_edges.selectExpr(*edges.columns, f"{up_condition} AS up"))


def _find_triangles(edges: StagedResult) -> DataFrame:
    """Return each 3-cycle a, b, c once per frame, with its edge steps in ``ab``, ``bc`` and ``ca``.

    Each triangle is enumerated from its lowest-degree account only. This avoids pairing a hub's
    senders with its receivers, unless they are even larger hubs.
    """

    def alias_edge_columns(src: str, dst: str) -> list[str]:
        endpoints = [f"origin_id AS {src}", f"destination_id AS {dst}"]
        return ["frame", *endpoints, f"steps AS {src}{dst}"]

    out_edges = edges.rows.where("up").selectExpr(alias_edge_columns("a", "b"))
    in_edges = edges.rows.where("NOT up").selectExpr(alias_edge_columns("c", "a"))
    two_hop_paths = out_edges.join(in_edges, ["frame", "a"]).where("b != c")
    return edges.select(*alias_edge_columns("b", "c")).join_to(
        two_hop_paths, "frame", "b", "c"
    )
