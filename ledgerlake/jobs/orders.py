"""Example custom load for ``run_intervals`` that writes an orders source to two tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from ledgerlake.functions.wall_clock import timestamp_literal
from ledgerlake.jobs.writes import upsert
from ledgerlake.operators.dedup import keep_latest_per_key
from ledgerlake.operators.merge import MergeRule
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.schema import columns
from ledgerlake.tables import Table

CUSTOMERS_SCHEMA = StructType(
    columns(
        o_custkey=LongType(),
        o_orderkey=LongType(),
        o_orderdate=TimestampNTZType(),
        o_totalprice=DoubleType(),
        first_interval_start=TimestampNTZType(),
    )
)
_LAST_ORDER_RULE = MergeRule(
    ["o_custkey"], ["o_orderkey", "o_orderdate", "o_totalprice"]
)


def load_orders(
    start: datetime,
    end: datetime,
    source: DataFrame,
    orders: Table,
    customers: Table,
    after_append: Callable[[TimeWindow], None] | None = None,
) -> None:
    """Idempotently append an interval's orders, then upsert each customer's latest order.

    ``after_append`` is called between the two writes. An interval without orders writes nothing.
    """
    interval = TimeWindow(start, end)
    interval_orders = source.where(interval.holds(col("o_orderdate")))
    if interval_orders.isEmpty():
        return
    if not orders.has_run(str(interval)):
        orders.append_run(str(interval), interval_orders)
    if after_append:
        after_append(interval)
    keyed_orders = interval_orders.where(_LAST_ORDER_RULE.can_match()).select(
        CUSTOMERS_SCHEMA.names[:-1]
    )
    latest = keep_latest_per_key(
        keyed_orders, _LAST_ORDER_RULE.keys, ["o_orderdate", "o_orderkey"]
    )
    upsert(
        customers,
        latest.withColumn("first_interval_start", timestamp_literal(start)),
        _LAST_ORDER_RULE,
    )
