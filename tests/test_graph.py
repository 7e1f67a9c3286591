"""Tests for graph algorithms on difficult topologies: long chains, hubs and dense clusters."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from unittest.mock import patch

import pytest

from ledgerlake.graph import communities as merging
from ledgerlake.graph import components, flow_rank
from ledgerlake.graph.communities import detect_communities
from ledgerlake.graph.trails import find_round_trips, trace_fraud
from ledgerlake.schema import RECORD_SCHEMA
from tests.helpers import assert_same_rows, frame, read_rows, runs


def transfer(origin: str, destination: str, step: int = 1, fraud: bool = False) -> dict:
    endpoints = dict(origin_id=origin, destination_id=destination)
    return dict(step=step, type="TRANSFER", amount=1.0, fraud=fraud, **endpoints)


def test_long_chain_split_across_tasks_is_one_component(cluster_like, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_PER_CHUNK", 10)
    accounts = [f"C{i:03}" for i in random.Random(6).sample(range(150), 150)]
    df = frame(
        cluster_like, RECORD_SCHEMA, (transfer(*pair) for pair in pairwise(accounts))
    )
    assert_same_rows(
        components.find_components(df), ((acct, "C000", 150, 0) for acct in accounts)
    )


def test_earliest_and_shortest_paths_can_differ(spark):
    shortest_path = [transfer("victim", "a", 1, fraud=True), transfer("a", "d", 50)]
    earliest_path = [
        transfer("a", "b", 2),
        transfer("b", "c", 2),
        transfer("c", "d", 3),
    ]
    next_hops = [
        transfer("d", "e", 10),
        transfer("e", "victim", 11),
        transfer("e", "too early", 9),
    ]
    reached_df = trace_fraud(
        frame(spark, RECORD_SCHEMA, shortest_path + earliest_path + next_hops)
    )
    expected = [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 2, 3),
        ("d", 3, 2),
        ("e", 10, 5),
        ("victim", 11, 6),
    ]
    assert_same_rows(reached_df, expected)


def test_finds_round_trips_in_dense_graph(spark):
    rng = random.Random(7)
    edges = [(*rng.sample("abcdefg", 2), rng.randrange(-60, 120)) for _ in range(120)]
    round_trips = defaultdict(list)
    for (a, b, first), (b2, c, middle), (c2, a2, last) in product(edges, repeat=3):
        if (a, b, c) == (a2, b2, c2) and first <= middle <= last <= first + 24:
            round_trips[a, b, c].append((first, last))
    actual_df = find_round_trips(
        frame(spark, RECORD_SCHEMA, (transfer(*edge) for edge in edges))
    )
    assert len(round_trips) > 10
    assert_same_rows(
        actual_df, ((*cycle, *min(steps)) for cycle, steps in round_trips.items())
    )


def test_sharding_a_hub_preserves_scores(spark, monkeypatch):
    spokes = [transfer("hub", f"C{i}") for i in range(20)] + [transfer("C1", "hub")]
    df = frame(spark, RECORD_SCHEMA, spokes)
    unsharded_scores = flow_rank.compute_flow_rank(df, iterations=3).toArrow()
    monkeypatch.setattr(flow_rank, "_LINKS_PER_SHARD", 4)
    assert_same_rows(flow_rank.compute_flow_rank(df, iterations=3), unsharded_scores)


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(5)] for prefix in "abcd"]
    edges = [
        pair
        for nodes in cliques
        for pair in (*combinations(nodes, 2), (nodes[-1], "hub"))
    ]
    actual_df = detect_communities(
        frame(spark, RECORD_SCHEMA, (transfer(*edge) for edge in edges))
    )
    members_df = actual_df.where("account_id != 'hub'")["account_id", "community_id"]
    assert_same_rows(
        members_df, ((account, nodes[0]) for nodes in cliques for account in nodes)
    )


def make_transfer_cycle(n_accounts: int) -> list[dict]:
    return [
        transfer(f"r{i:04}", f"r{(i + 1) % n_accounts:04}") for i in range(n_accounts)
    ]


def test_cycle_is_one_community_regardless_of_graph_size(spark):
    pairs = [transfer(f"a{i}", f"b{i}") for i in range(2_000)]
    actual_df = detect_communities(
        frame(spark, RECORD_SCHEMA, make_transfer_cycle(10) + pairs)
    )
    assert_same_rows(actual_df.groupBy("n_accounts").count(), [(10, 10), (2, 4_000)])


def test_long_cycle_with_ascending_ids_converges_in_few_levels(spark):
    with patch.object(merging, "_merge_once", wraps=merging._merge_once) as merge_once:
        actual_df = detect_communities(
            frame(spark, RECORD_SCHEMA, make_transfer_cycle(300)), resolution=0.001
        )
    assert_same_rows(actual_df.select("n_accounts").distinct(), [(300,)])
    assert merge_once.call_count <= 15


def test_flow_rank_is_scale_invariant_when_amount_sum_overflows(spark):
    def compute_scores(scale: float) -> dict:
        edges = [
            transfer("a", "b"),
            transfer("a", "b"),
            transfer("a", "c"),
            transfer("c", "a"),
        ]
        df = frame(spark, RECORD_SCHEMA, (edge | {"amount": scale} for edge in edges))
        return dict(flow_rank.compute_flow_rank(df, iterations=3).collect())

    assert compute_scores(1e308) == pytest.approx(compute_scores(1e-320))


def get_fraud_flag_by_transfer(data_dir: str) -> dict[tuple, bool]:
    """Map each (origin, destination, step) key to whether any of its transfers is fraudulent."""
    is_fraud = defaultdict(bool)
    for row in read_rows(data_dir, "lake_transactions"):
        if row["type"] == "TRANSFER" and None not in (
            row["origin_id"],
            row["destination_id"],
        ):
            is_fraud[row["origin_id"], row["destination_id"], row["step"]] |= bool(
                row["fraud"]
            )
    return is_fraud


@runs("transfer_communities")
def test_each_account_has_one_community_with_correct_metrics(result, data_dir):
    transfers = get_fraud_flag_by_transfer(data_dir)
    community = {row["account_id"]: row["community_id"] for row in result.to_pylist()}
    members = defaultdict(list)
    n_sent = Counter()
    n_internal = Counter()
    n_frauds = Counter()
    for account in {endpoint for key in transfers for endpoint in key[:2]}:
        members[community[account]].append(account)
    for (origin, destination, _), is_fraud in transfers.items():
        n_sent[community[origin]] += 1
        n_internal[community[origin]] += community[origin] == community[destination]
        n_frauds[community[origin]] += is_fraud
    expected = (
        (
            account,
            min(accounts),
            len(accounts),
            n_sent[label],
            n_internal[label],
            n_frauds[label],
        )
        for label, accounts in members.items()
        for account in accounts
    )
    assert_same_rows(result, expected)


@runs("transfer_communities", on=["sample"])
def test_communities_have_high_modularity(result, data_dir):
    community = {row["account_id"]: row["community_id"] for row in result.to_pylist()}
    edges = [
        (community[a], community[b]) for a, b, _ in get_fraud_flag_by_transfer(data_dir)
    ]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    random_baseline = sum((n / degrees.total()) ** 2 for n in degrees.values())
    assert sum(a == b for a, b in edges) / len(edges) - random_baseline > 0.6
