"""Tests that sketch estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from ledgerlake.schema import MERGE_KEY
from ledgerlake.sketches import key_filter
from tests.helpers import read_rows, runs

ALL_SIZES = ("large_sample", "awkward", "empty")


def get_day(row: dict) -> int | None:
    return None if row["step"] is None else (row["step"] - 1) // 24 + 1


def key_of(row: dict) -> tuple:
    return tuple(row[name] for name in MERGE_KEY)


@runs("approx_distinct_accounts", on=ALL_SIZES)
def test_distinct_origins_are_within_five_percent(result, data_dir):
    origins_by_day = defaultdict(list)
    for row in read_rows(data_dir, "lake_transactions"):
        if None not in (row["step"], row["origin_id"]):
            origins_by_day[get_day(row)].append(row["origin_id"])
    assert sorted(result["day_no"].to_pylist()) == sorted(origins_by_day)
    for row in result.to_pylist():
        assert row["n_rows"] == len(origins_by_day[row["day_no"]])
        for n_days in (1, 7):
            daily_origins = (
                origins_by_day.get(row["day_no"] - lag, ()) for lag in range(n_days)
            )
            exact_count = len(set().union(*daily_origins))
            assert abs(row[f"origins_{n_days}d"] - exact_count) <= max(
                0.05 * exact_count, 2
            )


@runs("approx_amount_quantiles", on=ALL_SIZES)
def test_quantiles_are_input_values_within_half_percent_rank_error(result, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "lake_transactions"):
        if row["amount"] is not None and math.isfinite(row["amount"]):
            groups[get_day(row), row["type"]].append(row["amount"])
    assert len(result) == len(groups)
    for row in result.to_pylist():
        amounts = sorted(groups[row["day_no"], row["type"]])
        assert row["n_rows"] == len(amounts)
        for percent in (50, 95, 99):
            value, target_rank = row[f"p{percent}"], percent / 100 * len(amounts)
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - target_rank) <= 0.005 * len(amounts) + 1 for rank in ranks
            )


@runs("heavy_destinations", on=ALL_SIZES)
def test_finds_all_heavy_hitters_and_excludes_infrequent_destinations(result, data_dir):
    names = (row["namedest"] for row in read_rows(data_dir, "txn_feed"))
    exact_counts = Counter(name.strip() for name in names if name is not None)
    estimates = {row["destination_id"]: row for row in result.to_pylist()}
    n_total = exact_counts.total()
    assert {
        name for name, n in exact_counts.items() if n >= 0.002 * n_total
    } <= estimates.keys()
    for name, row in estimates.items():
        assert row["n_total"] == n_total and exact_counts[name] >= 0.001 * n_total
        assert abs(row["n_estimated"] - exact_counts[name]) <= 0.001 * n_total


@runs("merge_match_screen", on=ALL_SIZES)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(result, data_dir):
    target_keys = set(map(key_of, read_rows(data_dir, "lake_transactions")))
    source_keys = set(map(key_of, read_rows(data_dir, "txn_corrections")))
    non_null_keys = {key for key in source_keys if None not in key}
    candidate_keys = {key_of(row) for row in result.to_pylist() if row["may_match"]}
    assert len(result) == len(source_keys) and result["may_match"].null_count == 0
    assert non_null_keys & target_keys <= candidate_keys <= non_null_keys
    assert (
        len(candidate_keys - target_keys) <= 0.02 * len(non_null_keys - target_keys) + 3
    )


def test_bloom_filter_false_positive_rate_is_below_one_percent_at_capacity(
    cluster_like,
):
    bloom_filter = key_filter.build_bloom_filter(cluster_like.range(100_000), ["id"])
    screened_df = key_filter.screen(cluster_like.range(200_000), ["id"], bloom_filter)
    positives = dict(
        screened_df.where("may_match").groupBy(col("id") < 100_000).count().collect()
    )
    assert positives[True] == 100_000 and positives[False] < 1_000
