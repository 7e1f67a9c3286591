"""Operator tests using generic schemas and skewed data where one key has half of all rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from ledgerlake.operators.dedup import deduplicate_with_counts, keep_latest_per_key
from ledgerlake.operators.frequent import find_frequent_values
from ledgerlake.operators.ordered import (
    SLICE_COLUMN,
    RangeSlicer,
    with_previous_row,
    with_row_number,
)
from ledgerlake.operators.quantiles import exact_quantiles, with_quantile
from ledgerlake.operators.ranges import get_exact_sketch_values, tally
from ledgerlake.operators.shape import SchemaCaster, select_range
from ledgerlake.operators.time_ranges import TimeRanges
from ledgerlake.schema import Field
from tests.awkward_data import NAN
from tests.helpers import assert_same_rows, frame

SKEWED_SCHEMA = "key string, value double, no long"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Generate skewed rows: about half share one key, and about half share one value."""
    rng = random.Random(5)

    def make_row(row_id: int) -> tuple:
        key = rng.choice(["hot", f"key {rng.randrange(200)}"])
        return key, rng.choice([7.0, float(rng.randrange(-300, 300))]), row_id

    return [make_row(row_id) for row_id in rng.sample(range(10**6), 4_000)]


def group_values_by_key(rows: list[tuple]) -> dict[str, list[float]]:
    values = defaultdict(list)
    for key, value, _ in rows:
        values[key].append(value)
    return values


def quantile(values: list[float], percent: int) -> float:
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


def test_schema_caster_casts_arbitrary_fields_and_separates_invalid_records(spark):
    fields = [
        Field("count", "Odd.Name", IntegerType()),
        Field("paid", "flag", BooleanType()),
        Field("price", "absent", DoubleType()),
    ]
    raw_df = frame(
        spark, "`odd.name` string, flag int", [(" 3", 2), ("3.5", 0), (None, None)]
    )
    caster = SchemaCaster(raw_df, fields)
    assert_same_rows(caster.good(), [(3, True, None), (None, None, None)])
    assert_same_rows(caster.bad(), [("3.5", 0, ["odd.name"])])


def test_select_range_requires_both_boundary_columns_in_order(spark):
    df = frame(spark, "a int, b int, c int, d int", [])
    assert select_range(df, "b", "c").columns == ["b", "c"]
    for first, last in [("c", "b"), ("x", "c"), ("b", "x")]:
        with pytest.raises(ValueError, match="no range"):
            select_range(df, first, last)


def test_deduplicates_nulls_nans_and_signed_zeros(spark):
    df = frame(spark, "value double", zip([None, None, NAN, -NAN, 0.0, -0.0]))
    assert_same_rows(deduplicate_with_counts(df), [(None, 2), (NAN, 2), (0.0, 2)])


def test_keep_latest_per_key_preserves_entire_row(spark):
    expected = [("a", 2, 1, None), (None, 1, 2, "later")]
    rows = [
        ("a", 1, 9, "earlier"),
        ("a", None, 9, "no place"),
        (None, 1, 1, "tie"),
        *expected,
    ]
    df = frame(spark, "key string, day int, no int, note string", rows)
    latest_df = keep_latest_per_key(df, ["key"], ["day", "no"])
    assert_same_rows(latest_df, expected)
    assert_same_rows(keep_latest_per_key(latest_df, ["key"], ["day", "no"]), expected)


def test_slices_stay_small_with_skewed_sort_values(spark, skewed):
    df = frame(spark, SKEWED_SCHEMA, skewed)
    sizes_df = RangeSlicer(df, ["value", "no"]).assign(df).groupBy(SLICE_COLUMN).count()
    assert sizes_df.agg(F.max("count")).first()[0] < len(skewed) / 10


def test_rows_are_numbered_across_slices(cluster_like, skewed):
    numbered_df = with_row_number(
        frame(cluster_like, SKEWED_SCHEMA, skewed), ["value", "no"], "place"
    )
    sorted_rows = sorted(skewed, key=lambda row: row[1:])
    assert_same_rows(
        numbered_df, ((*row, number) for number, row in enumerate(sorted_rows, start=1))
    )


def test_previous_row_is_found_across_slices(cluster_like, skewed):
    df = frame(cluster_like, SKEWED_SCHEMA, skewed)
    lagged_df = with_previous_row(
        RangeSlicer(df, ["no"]).assign(df), ["key"], ["no"], ["no"]
    )
    last_id_by_key, expected = {}, []
    for key, _, row_id in sorted(skewed, key=lambda row: row[2]):
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    assert_same_rows(lagged_df.selectExpr("no", "previous.no AS previous_no"), expected)


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_only_hot_keys_are_sliced_and_filter_preserves_previous_row(cluster_like, hot):
    ids_df = cluster_like.range(4_000)
    df = ids_df.selectExpr(f"IF(id % 2 = 0, {hot}, id % 1000) AS key", "id AS no")
    sliced_df = RangeSlicer(df, ["no"], keys=[col("key")]).assign_if_large(df, "key")
    assert sliced_df.where(isnull(SLICE_COLUMN) != (col("no") % 2 == 1)).isEmpty()
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 200
    )
    predicate = expr("previous IS NULL OR previous.no % 3 = 0")
    lagged_df = with_previous_row(sliced_df, ["key"], ["no"], ["no"], where=predicate)
    pairs = ((row_id, row_id - (1_000 if row_id % 2 else 2)) for row_id in range(4_000))
    assert_same_rows(
        lagged_df.selectExpr("no", "previous.no AS previous_no"),
        (
            (row_id, prev if prev >= 0 else None)
            for row_id, prev in pairs
            if prev < 0 or prev % 3 == 0
        ),
    )


@pytest.mark.parametrize("n_values", [0, 10_000, 10_001, 49_200, 59_000, 200_000])
def test_sketch_returns_all_distinct_values_or_none(spark, n_values):
    distinct_df = spark.range(n_values, numPartitions=1).selectExpr(
        "nullif(id, 0) AS value"
    )
    df = distinct_df.union(distinct_df.selectExpr("1L")).coalesce(1)
    (sketch,) = df.agg(tally(df.schema["value"])).first()
    values = {value or None for value in range(n_values)}
    assert get_exact_sketch_values(sketch, 2 * n_values) == (
        values if n_values <= 10_000 else None
    )


def test_quantiles_are_exact(cluster_like, skewed):
    df = frame(cluster_like, SKEWED_SCHEMA, skewed)
    percents = {"p1": 1, "p50": 50, "p100": 100}
    expected = (
        (
            key,
            len(values),
            *(quantile(values, percent) for percent in percents.values()),
        )
        for key, values in group_values_by_key(skewed).items()
    )
    assert_same_rows(exact_quantiles(df, ["key"], "value", percents), expected)


def test_with_quantile_is_exact_for_hot_and_regular_keys(cluster_like, skewed):
    df = with_quantile(
        frame(cluster_like, SKEWED_SCHEMA, skewed), "key", "value", "p90", 90
    )
    stats_by_key = {
        key: (len(values), quantile(values, 90))
        for key, values in group_values_by_key(skewed).items()
    }
    assert_same_rows(df, ((*row, *stats_by_key[row[0]]) for row in skewed))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(cluster_like):
    n_rows = 200_000
    value = expr("IF(id % 4 = 0, -1, IF(id % 250 = 1, -2, id))")
    frequent = find_frequent_values(
        cluster_like.range(n_rows, numPartitions=3), value, 0.002
    ).collect()
    assert {row.n_total for row in frequent} == {n_rows}
    estimates = {row.value: row.n_estimated for row in frequent}
    assert estimates == pytest.approx(
        {-1: n_rows / 4, -2: n_rows / 250}, abs=0.0003 * n_rows
    )


def test_rows_are_counted_in_every_matching_time_range(cluster_like):
    rng = random.Random(8)

    def make_timestamp(minutes: int) -> datetime:
        return datetime(2024, 3, 29) + timedelta(minutes=minutes)

    starts = rng.sample(range(-200, 400), 40)
    ranges = [
        (
            make_timestamp(start),
            make_timestamp(start + rng.choice([-5, 0, 1, 30, 30, 240])),
        )
        for start in starts
    ]
    ranges.append((datetime(1900, 1, 1), datetime(2900, 1, 1)))
    times = [make_timestamp(rng.randrange(-300, 700)) for _ in range(1_000)]
    counts_df = TimeRanges(
        frame(cluster_like, "start timestamp_ntz, end timestamp_ntz", ranges),
        "start",
        "end",
    ).count(frame(cluster_like, "time timestamp_ntz", zip([*times, None])), "time")
    expected = Counter(
        (start, end) for start, end in ranges for time in times if start <= time < end
    )
    assert_same_rows(
        counts_df, ((*span, expected[span]) for span in ranges if span[0] < span[1])
    )
