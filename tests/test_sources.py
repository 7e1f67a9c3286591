"""Tests comparing the JSON queries with a plain Python reference implementation."""

import json
from collections import Counter, defaultdict

from ledgerlake.schema import FIELD_NAMES
from tests import plain_python as plain
from tests.helpers import assert_same_rows, read_rows, runs


def value_if_instance(expected_type: type, value):
    return value if isinstance(value, expected_type) else None


def get_count_min_max(times: list) -> tuple:
    non_null_times = [time for time in times if time]
    return (
        len(times),
        min(non_null_times, default=None),
        max(non_null_times, default=None),
    )


@runs("parse_json_payloads")
def test_extracts_payload_type_and_optional_fields(result, data_dir):
    def build_expected_row(row: dict, value) -> tuple:
        json_type = "missing" if row["payload"] is None else plain.json_kind(value)
        if json_type != "object":
            return row["message_id"], json_type, None, None, None, None
        device = value_if_instance(dict, value.get("device")) or {}
        tags = value_if_instance(list, value.get("tags"))
        string_tags = tags and [tag for tag in tags if isinstance(tag, str)]
        extras = (
            value_if_instance(str, device.get("os")),
            value_if_instance(str, value.get("memo")),
            string_tags,
        )
        return row["message_id"], json_type, len(value), *extras

    assert_same_rows(
        result,
        (build_expected_row(row, value) for row, value, _ in plain.messages(data_dir)),
    )


@runs("shape_json_records")
def test_messages_are_cast_to_schema(result, data_dir):
    valid_rows = [
        (row["message_id"], *record.values)
        for row, _, record in plain.messages(data_dir)
        if record and not record.failed
    ]
    assert_same_rows(result, valid_rows)


@runs("stream_json_ingest")
def test_each_message_is_routed_once(result, data_dir):
    def build_expected_row(row: dict, record: plain.TypedRecord | None) -> tuple:
        outcome = (
            "not_object" if not record else "bad_value" if record.failed else "loaded"
        )
        values = record.values if outcome == "loaded" else [None] * len(FIELD_NAMES)
        return row["message_id"], row["sent_ts"], outcome, *values

    assert_same_rows(
        result,
        (
            build_expected_row(row, record)
            for row, _, record in plain.messages(data_dir)
        ),
    )


@runs("json_field_drift")
def test_field_drift_lists_fields_and_json_types(result, data_dir):
    sent_times = defaultdict(list)
    for row, value, _ in plain.messages(data_dir):
        for name, field_value in (value_if_instance(dict, value) or {}).items():
            sent_times[name, plain.json_kind(field_value)].append(row["sent_ts"])
    expected = (
        (*key, *get_count_min_max(times), key[0] in FIELD_NAMES)
        for key, times in sent_times.items()
    )
    assert_same_rows(result, expected)


@runs("event_properties")
def test_event_properties_are_parsed(result, data_dir):
    def build_expected_row(event: dict) -> tuple:
        value = plain.parse_json(event["props"])
        k = plain.or_null(
            plain.integer, (value_if_instance(dict, value) or {}).get("k")
        )
        return (
            event["event_id"],
            None if value is plain.INVALID else plain.json_kind(value),
            k,
        )

    assert_same_rows(result, map(build_expected_row, read_rows(data_dir, "events")))


@runs("multi_source_load")
def test_sources_are_combined_and_counted(result, data_dir):
    sources = (
        (record for _, record in plain.feed(data_dir)),
        (
            record
            for _, records in plain.csv_files(data_dir)
            for record in records or ()
        ),
        (record for _, _, record in plain.messages(data_dir)),
    )
    counts = [
        Counter(record.values for record in source if record and not record.failed)
        for source in sources
    ]
    expected = (
        (*values, *(count[values] for count in counts))
        for values in set().union(*counts)
    )
    assert_same_rows(result, expected)


@runs("feed_rejects")
def test_rejects_preserve_raw_record(result, data_dir):
    names = [name.lower() for name in plain.HEADER]
    expected = {
        str(row["record_no"]): (
            [names[index] for index in record.failed],
            {name: row[name] for name in names if row[name] is not None},
        )
        for row, record in plain.feed(data_dir)
        if record.failed
    }
    rejects = result.to_pylist()
    actual = {
        row["source_id"]: (row["bad_fields"], json.loads(row["content"]))
        for row in rejects
    }
    assert actual == expected and len(rejects) == len(expected)


@runs("reject_summary")
def test_rejects_are_counted_by_source_reason_and_field(result, data_dir):
    reject_times = defaultdict(list)

    def add_reject(source: str, reason: str, fields: list, time=None) -> None:
        for field in fields:
            reject_times[source, reason, field].append(time)

    for row, record in plain.feed(data_dir):
        fields = [plain.HEADER[index].lower() for index in record.failed]
        add_reject("feed", "bad_value", fields, row["received_ts"])
    for row, _, record in plain.messages(data_dir):
        fields = [FIELD_NAMES[index] for index in record.failed] if record else [None]
        add_reject(
            "messages", "bad_value" if record else "not_object", fields, row["sent_ts"]
        )
    for header, records in plain.csv_files(data_dir):
        if records is None:
            add_reject(
                "csv", "refused_file", list(set(plain.HEADER) - set(header)) or [None]
            )
        for record in records or ():
            fields = (
                [plain.HEADER[index] for index in record.failed] if record else [None]
            )
            add_reject("csv", "bad_value" if record else "malformed_line", fields)
    assert_same_rows(
        result,
        ((*key, *get_count_min_max(times)) for key, times in reject_times.items()),
    )
