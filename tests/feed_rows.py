"""Small feeds for ingestion tests. All accounts and amounts are synthetic."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.sources.datasets import SCHEMAS
from ledgerlake.sources.feed import Feed
from tests.helpers import frame

START = datetime(2024, 3, 1)


def hour(number: float) -> datetime:
    return START + timedelta(hours=number)


def hour_window(start_hour: float, end_hour: float) -> TimeWindow:
    return TimeWindow(hour(start_hour), hour(end_hour))


def make_feed(spark: SparkSession, *records: tuple[int, str]) -> Feed:
    """Build a feed from ``(step, amount)`` records, each received at the start of its step."""
    rows = (
        dict(
            record_no=record_no,
            step=str(step),
            amount=amount,
            nameorig="C1",
            namedest="M1",
        )
        | dict.fromkeys(["event_ts", "received_ts"], hour(step - 1))
        for record_no, (step, amount) in enumerate(records)
    )
    return Feed(frame(spark, SCHEMAS["txn_feed"], rows))
