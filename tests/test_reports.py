"""Report tests on small inputs with hand-calculated results. All accounts are synthetic."""

from math import inf, nan

from ledgerlake.reports import accounts, patterns, volumes
from ledgerlake.schema import RECORD_SCHEMA
from tests.helpers import assert_same_rows, frame

FIELDS = ("step", "origin_id", "destination_id", "amount", "type", "fraud")


def lake(spark, *rows: tuple):
    """Build a transactions DataFrame from tuples of ``FIELDS``; trailing fields are optional."""
    return frame(
        spark, RECORD_SCHEMA, (dict(zip(FIELDS, row, strict=False)) for row in rows)
    )


def test_fraud_by_type_keeps_null_groups_and_sums_only_finite_amounts(spark):
    rows = [(1, "a", "b", amount, "DEBIT", True) for amount in (-1.0, 4.0, nan, None)]
    rows += [(1, "a", "b", inf), (1, "a", "b", 2.0, "debit", True)]
    lake(spark, *rows).createOrReplaceTempView("few_transactions")
    assert_same_rows(
        volumes.fraud_by_type(spark, "few_transactions"),
        [
            ("DEBIT", True, 4, 3.0, 1.5, 4.0),
            ("debit", True, 1, 2.0, 2.0, 2.0),
            (None, None, 1, None, None, None),
        ],
    )


def test_hourly_trend_rolling_window_looks_back_exactly_23_steps(spark):
    labels = [(1, True), (1, None), (24, False), (25, False), (99, None), (None, True)]
    df = lake(spark, *((step, "a", "b", 1.0, "DEBIT", fraud) for step, fraud in labels))
    assert_same_rows(
        volumes.hourly_trend(df),
        [
            (1, 2, 1, 1, 2, 1.0, 1),
            (24, 1, 1, 0, 3, 0.5, 1),
            (25, 1, 1, 0, 2, 0.0, 1),
            (99, 1, 0, 0, 1, None, 1),
        ],
    )


def test_daily_totals_distinguish_null_days_and_types_from_subtotals(spark):
    dated_rows = [(24, "a", "x", 1.0, "DEBIT", True), (25, "a", "x", 2.0)]
    df = lake(spark, *dated_rows, (None, None, "x", nan, "DEBIT"))
    assert_same_rows(
        volumes.daily_totals(df),
        [
            ("day_type", 1, "DEBIT", 1, 1, 1, 1.0, 1.0),
            ("day_type", 2, None, 1, 0, 1, 2.0, 0.0),
            ("day_type", None, "DEBIT", 1, 0, 0, 0.0, 0.0),
            ("day", 1, None, 1, 1, 1, 1.0, 1.0),
            ("day", 2, None, 1, 0, 1, 2.0, 0.0),
            ("day", None, None, 1, 0, 0, 0.0, 0.0),
            ("type", None, "DEBIT", 2, 1, 1, 1.0, 1.0),
            ("type", None, None, 1, 0, 1, 2.0, 0.0),
            ("all", None, None, 3, 1, 1, 3.0, 1.0),
        ],
    )


def test_busiest_destinations_breaks_ties_by_id(spark):
    rows = [
        (1, "a", "z", 1.0),
        (2, "a", "z", 2.0),
        (3, "a", "y", 5.0),
        (24, None, "x", None),
    ]
    assert_same_rows(
        volumes.busiest_destinations(
            lake(spark, *rows, (25, "a", "y", 7.0), (1, "a")), places=2
        ),
        [
            (1, 1, "z", 2, 1, 3.0, 0.5),
            (1, 2, "x", 1, 0, 0.0, 0.25),
            (2, 1, "y", 1, 1, 7.0, 1.0),
        ],
    )


def test_self_payment_counts_as_sent_and_received_with_one_fraud_and_no_counterparty(
    spark,
):
    rows = [
        (3, "a", "a", 5.0, "DEBIT", True),
        (9, "a", "b", inf),
        (None, None, "b", 2.0),
    ]
    assert_same_rows(
        accounts.account_activity_summary(lake(spark, *rows)),
        [("a", 2, 1, 5.0, 5.0, 1, 1, 3, 9), ("b", 0, 2, 0.0, 2.0, 1, 0, 9, 9)],
    )


def test_velocity_looks_back_23_steps_and_sums_only_positive_amounts(spark):
    rows = [
        (1, "a", "x", 1.0),
        (1, "a", "x", -9.0),
        (24, "a", "x", 2.0),
        (25, "a", "x", 4.0),
    ]
    assert_same_rows(
        accounts.transaction_velocity(lake(spark, *rows, (None, "a"), (1, None))),
        [("a", 1, 2, 2, 1.0, None), ("a", 24, 1, 3, 3.0, 23), ("a", 25, 1, 2, 6.0, 1)],
    )


def test_fan_in_looks_back_23_steps_and_counts_sender_as_new_only_on_first_payment(
    spark,
):
    senders = [
        (1, "a"),
        (2, "b"),
        (24, "c"),
        (25, "c"),
        (26, "a"),
        (26, "d"),
        (26, "hub"),
    ]
    df = lake(spark, *((step, origin, "hub") for step, origin in senders))
    assert_same_rows(accounts.fan_in(df), [("hub", 24, 3, 3), ("hub", 26, 3, 2)])


def test_cash_out_matches_within_24_steps_and_breaks_ties_by_lowest_agent_id(spark):
    transfers = [
        (10, "victim", mule, 5.0, "TRANSFER") for mule in ("m1", "m1", "m2", "m3")
    ]
    cash_outs = [(34, "m1", "z", 5.0), (34, "m1", "y", 5.0), (9, "m1", "x", 5.0)]
    cash_outs += [(35, "m2", "x", 5.0), (10, "m3", "x", 5.01)]
    df = lake(spark, *transfers, *((*row, "CASH_OUT") for row in cash_outs))
    assert_same_rows(
        patterns.find_cashed_out_transfers(df), [(10, "victim", "m1", 5.0, 34, "y")]
    )


def test_outlier_exceeds_ten_times_lower_median_of_five_or_more_rows(spark):
    amounts = {
        "a": [1.0, 1.0, 2.0, 3.0, 20.0, 21.0],
        "b": [1.0, 1.0, 1.0, 99.0, -1.0, nan],
    }
    rows = [
        (1, origin, "x", amount) for origin in amounts for amount in amounts[origin]
    ]
    outliers_df = patterns.find_amount_outliers(lake(spark, *rows))
    assert_same_rows(outliers_df, [(1, None, "a", "x", 21.0, None, 2.0, 10.5)])
