"""Tests for time windows, interval planning and write batching."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from ledgerlake.plans.batches import assign_batches, batch_size
from ledgerlake.plans.intervals import TimeWindow, parse_time
from ledgerlake.plans.requests import plan_intervals, scheduled_window
from ledgerlake.sources.datasets import SCHEMAS
from tests.helpers import assert_same_rows, frame

MARCH_START = datetime(2024, 3, 1)


@settings(database=None)
@given(st.integers(-100, 5_000), st.integers(1, 600))
def test_intervals_cover_window_exactly(window_minutes, interval_minutes):
    window = TimeWindow(MARCH_START, MARCH_START + timedelta(minutes=window_minutes))
    intervals = list(window.split(timedelta(minutes=interval_minutes)))
    assert all(earlier.end == later.start for earlier, later in pairwise(intervals))
    lengths = [
        (interval.end - interval.start) // timedelta(minutes=1)
        for interval in intervals
    ]
    assert sum(lengths) == max(window_minutes, 0)
    assert all(n == interval_minutes for n in lengths[:-1]) and all(
        n > 0 for n in lengths
    )


def test_daylight_saving_does_not_shift_intervals(spark):
    window = TimeWindow.parse("2024-03-28T22:00:00", "2024-03-29T09:30:00")
    intervals = list(window.split())
    assert [iv.start.hour for iv in intervals] == [22, 2, 6]
    assert_same_rows(window.intervals(spark), ((iv.start, iv.end) for iv in intervals))


@pytest.mark.parametrize("minutes", [0, -5])
def test_interval_length_must_be_positive(minutes):
    with pytest.raises(ValueError, match="above zero"):
        TimeWindow(MARCH_START, MARCH_START + timedelta(days=1)).split(
            timedelta(minutes=minutes)
        )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "2024-03-01",
        "2024-03-01 00:00:00",
        "2024-02-30T00:00:00",
        "2024-03-01T24:00:00",
    ]
    + ["2024-03-01T00:00:00Z", "2024-03-01T00:00:00.5", "2024-03-01T00:00:00\n"],
)
def test_rejects_malformed_timestamps(text):
    with pytest.raises(ValueError):
        parse_time(text)


def test_hour_aligned_window_maps_to_step_range():
    assert TimeWindow(datetime(2024, 3, 10), datetime(2024, 3, 17)).steps(
        MARCH_START
    ) == range(217, 385)
    with pytest.raises(ValueError, match="whole step"):
        TimeWindow(MARCH_START, datetime(2024, 3, 1, 0, 30)).steps(MARCH_START)


@pytest.mark.parametrize(
    ("trigger", "window"),
    [
        (
            datetime(2024, 3, 1, 10, 0, 5, 999),
            "2024-03-01T08:00:05/2024-03-01T12:00:05",
        ),
        (
            datetime(2024, 3, 29, 3, 30, tzinfo=UTC),
            "2024-03-29T02:30:00/2024-03-29T06:30:00",
        ),
    ],
)
def test_scheduled_window_has_four_hour_lookback_in_local_time(trigger, window):
    assert str(scheduled_window(trigger)) == window


def test_plans_all_intervals_for_long_request(spark):
    request = dict(request_id=1, interval_minutes=1)
    request |= dict(fetch_start="2024-01-01T00:00:00", fetch_end="2024-02-01T00:00:30")
    plan_df = plan_intervals(frame(spark, SCHEMAS["load_requests"], [request]))
    seconds = (col("interval_end") - col("interval_start")).cast("long")
    totals_df = plan_df.agg(
        count_distinct("interval_no"), F.max("interval_no"), F.sum(seconds)
    )
    assert_same_rows(totals_df, [(44_641, 44_641, 31 * 86_400 + 30)])


def test_batch_size_is_clamped_to_limits(spark):
    expected = [
        (0, 200_000),
        (78, 200_000),
        (79, 199_096),
        (260, 60_494),
        (15_729, 1_000),
    ]
    sizes_df = frame(spark, "size int", (row[:1] for row in expected))
    assert_same_rows(sizes_df.select("size", batch_size(col("size"))), expected)


def test_batches_are_consecutive_and_full(cluster_like):
    sort_keys = [n * n - 500 for n in range(103)] + [2**62, 2**62 + 1]
    records_df = frame(cluster_like, "no long", zip(reversed(sort_keys))).repartition(5)
    expected = (
        (key, index // 10 + 1, index % 10 + 1) for index, key in enumerate(sort_keys)
    )
    assert_same_rows(assign_batches(records_df, ["no"], 10), expected)
