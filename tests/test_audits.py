"""Test the audits and daily summary on small synthetic datasets with hand-computed results."""

from math import nan

from ledgerlake.audits import deliveries, loads, merges, quality, tables
from ledgerlake.jobs import summaries
from ledgerlake.schema import MERGE_KEY, RECORD_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerlake.sources.datasets import SCHEMAS
from ledgerlake.sources.feed import Feed
from ledgerlake.tables import scratch
from tests.feed_rows import make_feed, hour, hour_window
from tests.helpers import assert_same_rows, frame, rows_moved


def make_record(step: int | None, amount: float | None, **overrides) -> dict:
    return (
        dict(step=step, origin_id="C1", destination_id="M1", amount=amount) | overrides
    )


def make_corrections_df(spark, *records: dict):
    """Build corrections numbered from 0, where correction N is received at hour N."""
    rows = (
        record | dict(change_no=i, received_ts=hour(i))
        for i, record in enumerate(records)
    )
    return frame(spark, SCHEMAS["txn_corrections"], rows)


def make_raw_feed(spark, *rows: dict) -> Feed:
    numbered_rows = (dict(record_no=i) | row for i, row in enumerate(rows))
    return Feed(frame(spark, SCHEMAS["txn_feed"], numbered_rows))


def make_timed_feed(spark, *times: tuple) -> Feed:
    """Build a feed from (event hour, received hour) pairs."""
    rows = (
        dict(event_ts=event and hour(event), received_ts=hour(received))
        for event, received in times
    )
    return make_raw_feed(spark, *rows)


def make_attempts_df(spark, *rows: tuple):
    """Build load attempts from (run ID, start hour, *outcome) tuples.

    Each attempt covers a four-hour interval and starts when that interval ends.
    """
    attempts = (
        (i, run_id, hour(start), hour(start + 4), hour(start + 4), *outcome)
        for i, (run_id, start, *outcome) in enumerate(rows)
    )
    return frame(spark, SCHEMAS["load_attempts"], attempts)


def test_interval_audit_counts_records_and_includes_empty_intervals(spark):
    feed = make_feed(
        spark, (1, "5"), (1, " 5"), (4, "oops"), (4, "nan"), (9, "2"), (11, "9")
    )
    assert_same_rows(
        loads.audit_intervals(feed, hour_window(0, 10)),
        [
            (hour(0), hour(4), 4, 1, 1, 2, 5.0),
            (hour(4), hour(8), 0, 0, 0, 0, 0.0),
            (hour(8), hour(10), 1, 0, 0, 1, 2.0),
        ],
    )


def test_retry_report_counts_errors_per_run_and_takes_state_from_last_attempt(spark):
    first_interval = [(1, 0, "error", "early")] * 3 + [(1, 0, "ok", None)]
    second_interval = [(1, 4, "error", "early"), (1, 4, "error", "last\ntrace")]
    assert_same_rows(
        loads.report_retries(
            make_attempts_df(
                spark, *first_interval, *second_interval, (2, 4, None, None)
            )
        ),
        [
            (1, hour(0), hour(4), 4, 3, 0, "done", "early"),
            (1, hour(4), hour(8), 2, 2, 1, "failing", "last"),
            (2, hour(4), hour(8), 1, 0, 0, "stopped", None),
        ],
    )


def test_coverage_merges_adjacent_loads_and_reports_overlaps_and_gaps(spark):
    spans = [(-3, 2), (2, 6), (5, 7), (9, 8)]
    loaded_df = frame(
        spark, "a timestamp_ntz, b timestamp_ntz", (map(hour, span) for span in spans)
    )
    feed = make_timed_feed(spark, (4, 4), (5, 5), (7, 7), (10, 10))
    actual_df = loads.compute_load_coverage(loaded_df, feed, hour_window(0, 10))
    expected = [(0, 5, 1, 1), (5, 6, 2, 1), (6, 7, 1, 0), (7, 10, 0, 1)]
    assert_same_rows(
        actual_df, [(hour(start), hour(end), *rest) for start, end, *rest in expected]
    )


def test_record_received_at_load_start_is_not_missed(spark):
    feed = make_timed_feed(spark, (1, 4), (1, 4.5), (4, 4), (None, 1))
    attempts_df = make_attempts_df(
        spark, (1, 0, "ok", None), (1, 4, "error", "made up")
    )
    actual_df = loads.find_missed_records(feed, attempts_df).select(
        "record_no", "reason"
    )
    assert_same_rows(actual_df, [(1, "late"), (2, "not_covered"), (3, "no_time")])


def test_record_received_at_interval_end_is_late(spark):
    feed = make_timed_feed(spark, (1, 3.5), (1, 4), (3, 28), (4, 3), (None, 9))
    assert_same_rows(
        loads.report_lateness(feed),
        [
            (hour(0), 3, 2, 1, 90_000.0, 90_000.0),
            (hour(4), 1, 0, 0, -3_600.0, -3_600.0),
        ],
    )


def test_reconciliation_treats_nulls_and_nan_as_values(spark):
    source = [
        make_record(1, nan),
        make_record(1, nan),
        make_record(1, 2.0),
        make_record(None, None),
    ]
    target = [
        make_record(1, nan),
        make_record(1, 3.0),
        make_record(1, 3.0),
        make_record(None, None),
    ]
    actual_df = loads.reconcile(
        *(frame(spark, RECORD_SCHEMA, rows) for rows in (source, target))
    )
    assert_same_rows(actual_df, [(1, 2, 3, 1, 1, 1), (None, 1, 1, 0, 0, 0)])


def test_dry_run_and_change_log_distinguish_changes_from_no_op_updates(spark):
    target = [
        make_record(1, 5.0),
        make_record(1, 6.0),
        make_record(2, nan),
        make_record(3, 1.0),
        make_record(None, 1.0),
    ]
    source = [
        make_record(1, 9.0),
        make_record(1, 6.0),
        make_record(2, nan),
        make_record(4, 4.0),
        make_record(None, 1.0),
    ]
    target_df = frame(spark, RECORD_SCHEMA, target)
    corrections_df = make_corrections_df(spark, *source)
    assert merges.dry_run_merge(target_df, corrections_df).first().asDict() == dict(
        n_source=4,
        n_updated=3,
        n_changed=1,
        n_untouched=2,
        n_inserted=2,
        n_null_key=1,
        n_after=7,
    )
    change_log_df = merges.build_change_log(target_df, corrections_df)
    assert_same_rows(
        change_log_df["change_no", "change_kind", "old_amount", "new_amount"],
        [(1, "update", 5.0, 6.0), (3, "insert", None, 4.0), (4, "insert", None, 1.0)],
    )


def test_reverted_value_creates_new_history_version(spark):
    corrections = [make_record(1, amount) for amount in (5.0, 5.0, None, None, 5.0)] + [
        make_record(None, 1.0)
    ]
    actual_df = merges.history(make_corrections_df(spark, *corrections)).drop(
        *MERGE_KEY, "fraud"
    )
    assert_same_rows(
        actual_df,
        [
            (1, 5.0, 2, 0, hour(0), hour(2)),
            (2, None, 2, 2, hour(2), hour(4)),
            (3, 5.0, 1, 4, hour(4), None),
        ],
    )


def test_duplicate_key_conflicts_only_when_records_differ(spark):
    rows = (
        [make_record(1, 1.0)] * 3
        + [make_record(2, 1.0), make_record(2, 2.0)]
        + [make_record(None, 1.0)] * 4
    )
    actual_df = merges.check_keys(
        frame(spark, RECORD_SCHEMA, rows), [["step"], ["step", "amount"]]
    )
    assert_same_rows(
        actual_df, [("step", 4, 2, 2, 1, 3), ("step,amount", 4, 3, 1, 0, 3)]
    )


def test_profile_distinguishes_blank_padded_and_invalid_values(spark):
    feed = make_raw_feed(
        spark, *(dict(amount=text) for text in (None, " ", " 5", "5", "5", "oops"))
    )
    actual_df = quality.profile_columns(feed).where("column_name IN ('amount', 'type')")
    assert_same_rows(
        actual_df, [("amount", 1, 1, 1, 2, 4, 4), ("type", 6, 0, 0, 0, 0, None)]
    )


def test_balance_check_uses_half_cent_tolerance_and_credits_cash_in(spark):
    transactions = [
        ("DEBIT", 6.004),
        ("DEBIT", 6.01),
        ("CASH_IN", 14.0),
        ("CASH_IN", 6.0),
        ("debit", 0.0),
    ]
    rows = (
        make_record(
            step,
            4.0,
            type=txn_type,
            origin_old_balance=10.0,
            origin_new_balance=balance,
        )
        for step, (txn_type, balance) in enumerate(transactions)
    )
    actual_df = quality.find_balance_mismatches(frame(spark, RECORD_SCHEMA, rows))
    assert_same_rows(actual_df["step", "expected_balance"], [(1, 6.0), (3, 14.0)])


def test_continuity_check_ignores_redelivered_records_and_reports_gaps(spark):
    debit = dict(event_ts=hour(1), nameorig="C1", oldbalanceorg="9", newbalanceorig="7")
    credit = dict(
        event_ts=hour(2), namedest="C1", oldbalancedest="7", newbalancedest="8"
    )
    feed = make_raw_feed(
        spark, debit, credit, debit | dict(event_ts=hour(3)), credit | dict(amount="1")
    )
    assert_same_rows(
        quality.find_continuity_breaks(feed),
        [(3, "destination", "C1", hour(2), 7.0, 1, 8.0)],
    )


def test_continuity_check_reshuffles_only_breaks_and_hot_key_boundary_rows(
    cluster_like,
):
    n_records, n_accounts = 4_000, 1_000

    def make_payment(i: int) -> dict:
        """Build a round-robin payment from one hot account, with a balance gap every 100 records."""
        paid, round_no = i + i // 100, i // n_accounts
        debit = dict(
            nameorig="C" + " " * (i % 50), oldbalanceorg=-paid, newbalanceorig=-paid - 1
        )
        credit = dict(
            namedest=f"C{i % n_accounts}",
            oldbalancedest=round_no,
            newbalancedest=round_no + 1,
        )
        return dict(event_ts=hour(i)) | {
            name: str(value) for name, value in (debit | credit).items()
        }

    feed = make_raw_feed(cluster_like, *map(make_payment, range(n_records)))
    with rows_moved(cluster_like) as metrics:
        actual = quality.find_continuity_breaks(feed)[
            "record_no", "previous_record_no"
        ].collect()
    assert_same_rows(actual, ((i, i - 1) for i in range(100, n_records, 100)))
    # Each record is shuffled once, as are its two balance movements (origin and destination).
    assert metrics.shuffled < 3.1 * n_records


def test_edge_case_records_neither_mask_nor_cause_continuity_breaks(cluster_like):
    debit = dict(event_ts=hour(1), nameorig="C1", oldbalanceorg="9", newbalanceorig="7")
    self_transfer = debit | dict(namedest=" C1", oldbalancedest="6", newbalancedest="8")
    edge_cases = [
        dict(nameorig=None),
        dict(nameorig=""),
        dict(event_ts=None),
        dict(oldbalanceorg="nan"),
    ]
    feed = make_raw_feed(
        cluster_like,
        *(debit | overrides for overrides in edge_cases),
        {},
        self_transfer,
    )
    duplicated_feed = Feed(feed.raw.union(feed.raw))
    assert_same_rows(
        quality.find_continuity_breaks(duplicated_feed),
        [(5, "destination", "C1", hour(1), 6.0, 5, 7.0)],
    )
    for raw_df in (feed.raw.drop("namedest"), feed.raw.limit(0)):
        assert quality.find_continuity_breaks(Feed(raw_df)).isEmpty()


def test_only_exact_string_1_counts_as_alarm(spark):
    cases = [("1", "1"), ("1", " 1"), ("1", None), ("0", "1"), ("0", "0"), (None, "1")]
    rows = [dict(isfraud=label, flagged=alarm) for label, alarm in cases]
    assert_same_rows(
        quality.compute_alarm_metrics(
            make_raw_feed(spark, *rows, dict(type="DEBIT", isfraud="0"))
        ),
        [(None, 1, 2, 1, 1, 1 / 2, 1 / 3), ("DEBIT", 0, 0, 0, 1, None, None)],
    )


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {5: "ab", 3: "ab", 7: "ba", 8: "abb"}
    lines = [
        (file_id, line_no, text)
        for file_id in files
        for line_no, text in enumerate(files[file_id], start=1)
    ]
    actual_df = deliveries.find_duplicate_files(
        frame(spark, SCHEMAS["csv_lines"], lines)
    )
    assert_same_rows(
        actual_df,
        [(5, 2, 3, True), (3, 2, 3, False), (7, 2, 7, False), (8, 3, 8, False)],
    )


def test_snapshot_diff_reports_count_change_per_distinct_row(spark):
    before_df = frame(spark, "n int", zip([1, 1, None, 2]))
    after_df = frame(spark, "n int", zip([None, 1, 3, 3]))
    assert_same_rows(
        tables.diff_snapshots(before_df, after_df), [(1, -1), (2, -1), (3, 2)]
    )


def test_refresh_recomputes_only_groups_with_matched_or_inserted_rows(spark):
    target_rows = [
        make_record(24, 1.0, type="A"),
        make_record(24, 1.0, type="A"),
        make_record(1, 2.0, type="B"),
    ]
    target_rows += [make_record(25, 4.0), make_record(49, 8.0, type="A")]
    target_table = scratch.create_table_from_rows(
        frame(spark, TRANSACTIONS_SCHEMA, target_rows)
    )
    summary_table = scratch.create_empty_table(spark, summaries.SUMMARY_SCHEMA)
    summaries.build_summary(target_table, summary_table)
    corrections = [
        make_record(24, 3.0, type="B", fraud=True),
        make_record(25, 4.0),
        make_record(None, nan, type="A"),
    ]
    summaries.correct_and_refresh(
        target_table, summary_table, make_corrections_df(spark, *corrections)
    )
    assert_same_rows(
        summary_table.read(),
        [
            (1, "A", 2, 2, 6.0, 2),
            (1, "B", 1, 0, 2.0, 1),
            (2, None, 1, 0, 4.0, 2),
            (3, "A", 1, 0, 8.0, 1),
            (None, "A", 1, 0, 0.0, 2),
        ],
    )
