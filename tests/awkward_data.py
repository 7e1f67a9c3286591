"""Small datasets full of edge cases. All accounts, amounts and malformed strings are synthetic.

Values are drawn from small pools to produce duplicate keys, ties and skew on one hot account.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlake.schema import FIELD_NAMES, FIELDS

NAN, INF = float("nan"), float("inf")
MARCH_START = datetime(2024, 3, 1)
HEADER = [field.header for field in FIELDS]

EDGE_CASE_ACCOUNTS = ["M1", "c1", "", "C\uff21", "C\U0001f600", None]
ACCOUNTS = ["C1"] * 9 + [f"C{n}" for n in range(2, 16)] + EDGE_CASE_ACCOUNTS
TYPES = (
    ["TRANSFER"] * 5
    + ["CASH_OUT"] * 4
    + ["CASH_IN", "PAYMENT", "DEBIT", "transfer", "", None]
)
STEPS = [1, 1, 2, 3, 24, 25, 26, 48, 49, 216, 217, 384, 385, 480, 481, 600]
EDGE_CASE_STEPS = [0, -1, -24, -(2**31), None]
EDGE_CASE_AMOUNTS = [0.0, -0.0, -7.5, NAN, INF, -INF, None]
AMOUNTS = [10.0] * 4 + [20.0, 20.0, 5.0, 0.01, 99.99, 250.5, 4000.0] + EDGE_CASE_AMOUNTS
EDGE_CASE_NUMBER_STRINGS = [
    *[
        "+7",
        "007",
        ".5",
        "5.",
        "1.5E+02",
        "-nan",
        "+Inf",
        "-INFINITY",
        "-1e-9",
        "0.123456789123",
    ],
    *[
        "\u00a012\u3000",
        "\x1f3\n",
        "1e999",
        "-0",
        "2147483647",
        "2147483648",
        "745",
        "700",
        "601",
    ],
    *[
        "",
        " ",
        ".",
        "1.0d",
        "1f",
        "0x1p3",
        "1_000",
        "1,200.5",
        "\u0663",
        "true",
        "1e",
        "--1",
    ],
    "\x001",
]


def generate_datasets(seed: int) -> dict[str, pa.Table]:
    """Generate every dataset for a data directory, keyed by name."""
    rng = random.Random(seed)
    timestamp = pa.timestamp("us")
    string = pa.string()
    bigint = pa.int64()
    typed_columns = {field.name: to_arrow_type(field.data_type) for field in FIELDS}
    raw_columns = dict.fromkeys(map(str.lower, HEADER), string)
    lake = [_random_record(rng) for _ in range(400)] + [[None] * 10] * 2
    lake += rng.choices(lake, k=60)
    corrections = [_random_record(rng) for _ in range(150)] + rng.choices(lake, k=50)
    corrections += [_hot_key_correction(rng) for _ in range(100)]
    feed = [_random_raw_fields(rng) for _ in range(500)]
    feed += rng.choices(feed, k=80)
    return {
        "lake_transactions": _make_table(
            {"created_ts": timestamp, **typed_columns},
            ([_maybe_null(rng, _random_timestamp(rng)), *row] for row in lake),
        ),
        "txn_corrections": _make_table(
            {"change_no": bigint, "received_ts": timestamp, **typed_columns},
            (
                [change_no, _random_timestamp(rng), *row]
                for change_no, row in zip(_random_ids(rng), corrections, strict=False)
            ),
        ),
        "txn_feed": _make_table(
            {
                "record_no": bigint,
                "event_ts": timestamp,
                "received_ts": timestamp,
                **raw_columns,
            }
            | {"flagged": string, "memo": string},
            (
                _random_feed_row(rng, record_no, raw_fields)
                for record_no, raw_fields in zip(_random_ids(rng), feed, strict=False)
            ),
        ),
        "csv_lines": _make_table(
            {"file_id": bigint, "line_no": bigint, "line_text": string}, _lines(rng)
        ),
        "txn_messages": _make_table(
            {"message_id": bigint, "sent_ts": timestamp, "payload": string},
            _random_messages(rng),
        ),
        "load_requests": _make_table(
            {
                "request_id": bigint,
                "requested_utc": timestamp,
                "kind": string,
                "method": string,
            }
            | {
                "fetch_start": string,
                "fetch_end": string,
                "interval_minutes": pa.int32(),
            },
            (_random_request(rng, request_id) for request_id in range(80)),
        ),
        "load_attempts": _make_table(
            {
                "attempt_id": bigint,
                "run_id": bigint,
                "interval_start": timestamp,
                "interval_end": timestamp,
            }
            | {"started_ts": timestamp, "outcome": string, "error_text": string},
            (_random_attempt(rng, attempt_id) for attempt_id in _random_ids(rng)[:70]),
        ),
        "events": _make_table(
            {
                "event_id": bigint,
                "ts": timestamp,
                "user_id": bigint,
                "event_type": string,
            }
            | {"value": pa.float64(), "props": string},
            (_random_event(rng) for _ in range(300)),
        ),
        "orders": _make_table(
            {"o_orderkey": bigint, "o_custkey": bigint, "o_orderstatus": string}
            | {
                "o_totalprice": pa.float64(),
                "o_orderdate": timestamp,
                "o_orderpriority": string,
            },
            (_random_order(rng, key) for key in _random_ids(rng)[:120]),
        ),
    }


def write(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each dataset to ``folder`` as a Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _make_table(column_types, rows) -> pa.Table:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _random_order(rng, key: int) -> list:
    """Return an order at or near a 365-day interval boundary, leaving the fifth interval empty."""
    days = rng.choice([-1, 0, 364, 365, 730, 731, 1095, 2190, 2434, 2435])
    date = _maybe_null(rng, datetime(1995, 1, 1) + timedelta(days))
    return [
        key,
        _maybe_null(rng, rng.randrange(30)),
        "O",
        rng.choice(AMOUNTS),
        date,
        None,
    ]


def _random_ids(rng) -> list[int]:
    return rng.sample(range(-(10**6), 10**12), 1000)


def _maybe_null(rng, value):
    return value if rng.random() < 0.9 else None


def _random_timestamp(rng) -> datetime:
    """Return a timestamp at or near an interval boundary, midnight or the DST gap."""
    day = timedelta(days=rng.choice([0, 0, 0, 9, 10, 20, 28, 28, 30, -400, -20_000]))
    minutes = timedelta(
        minutes=rng.choice([0, 0, 0, 15, 30, 60, 150, 240, 1350, 1425, 1445])
    )
    return (
        MARCH_START
        + day
        + minutes
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )


def _random_record(rng) -> list:
    def random_amount():
        return rng.choice(AMOUNTS)

    return [
        rng.choice(STEPS if rng.random() < 0.85 else EDGE_CASE_STEPS),
        rng.choice(TYPES),
        random_amount(),
        *(rng.choice(ACCOUNTS), random_amount(), random_amount()),
        *(rng.choice(ACCOUNTS), random_amount(), random_amount()),
        rng.choice([True, False, False, False, False, None]),
    ]


def _hot_key_correction(rng) -> list:
    return [1, "DEBIT", rng.choice([1.0, 1.0, NAN]), "C1", 0, 0, "C1", 0, 0, None]


def _random_feed_row(rng, record_no: int, raw_fields: list) -> list:
    timestamps = [_maybe_null(rng, _random_timestamp(rng)), _random_timestamp(rng)]
    return [
        record_no,
        *timestamps,
        *raw_fields,
        *rng.choices(["0", "1", "", None], k=2),
    ]


def _random_raw_fields(rng) -> list:
    *values, fraud = _random_record(rng)
    raw_fields = [
        None if value is None else str(value)
        for value in (*values, fraud and int(fraud))
    ]
    raw_fields = ["0" if field == "False" else field for field in raw_fields]
    if rng.random() < 0.4:
        raw_fields[rng.choice([0, 0, 2, 2, 4, 5, 7, 8, 9])] = rng.choice(
            EDGE_CASE_NUMBER_STRINGS
        )
    if raw_fields[3] and rng.random() < 0.2:
        raw_fields[3] = f"\u2003{raw_fields[3]}\t"
    return raw_fields


def _lines(rng):
    def format_field(field: str | None) -> str:
        needs_quotes = field == "" or "," in (field or "")
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field or ""

    def format_line(names, values):
        fields = (
            values.get(name, 'says "hi", twice') or rng.choice(["", None])
            for name in names
        )
        return ",".join(map(format_field, fields)).replace("\n", " ")

    headers = [
        HEADER,
        ["rowId", *HEADER, "memo"],
        ["step", *reversed(HEADER[1:-1]), "a,b", "isFraud"],
        HEADER[:-1],
        [*HEADER, "amount"],
        [*HEADER[1:], "step"],
        [name.upper() for name in HEADER],
    ]
    for file_id, names in enumerate(headers):
        lines = [
            format_line(names, dict(zip(HEADER, _random_raw_fields(rng), strict=True)))
            for _ in range(40)
        ]
        header = format_line(names, {name: name for name in names})
        lines += [
            "",
            "  ",
            header,
            lines[0],
            lines[1] + ",more",
            "1,PAYMENT",
            "," * (len(names) - 1),
        ]
        rng.shuffle(lines)
        first_line = "\ufeff" + header if file_id == 2 else header
        yield from (
            [file_id, line_no, text]
            for line_no, text in enumerate([first_line, *lines], start=1)
        )
    yield [-1, 1, ",".join(HEADER)]
    yield from ([20, line_no, ",".join(HEADER)] for line_no in (2, 5))
    yield from (
        [21, line_no, text]
        for line_no, text in enumerate(["", ",".join(HEADER)], start=1)
    )


def _random_payload(rng) -> str | None:
    payload = dict(zip(FIELD_NAMES, _random_record(rng), strict=True))
    edge_case_keys = [
        "step",
        "amount",
        "origin_new_balance",
        "fraud",
        "fraud",
        "memo",
        "Step",
    ]
    edge_case_values = [
        True,
        False,
        [],
        [0],
        {},
        {"a": 1},
        -3.7,
        2**31,
        1e-9,
        0,
        "False",
    ]
    payload[rng.choice(edge_case_keys)] = rng.choice(
        edge_case_values + EDGE_CASE_NUMBER_STRINGS
    )
    if rng.random() < 0.3:
        payload["origin_id"] = rng.choice([17, -5, 10**40, " C1 "])
        payload["device"] = rng.choice(
            [{"os": 'a"\\\n'}, {"os": 1}, {"OS": "x"}, "os", None]
        )
        payload["tags"] = rng.choice([[], ["a", 1, None, ["b"], "", NAN], "tags"])
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    edge_cases = [
        None,
        "",
        "null",
        "NaN",
        "-Infinity",
        "+INF",
        "17",
        '"ping"',
        "true",
        "[]",
        "{}",
        "1,2",
    ]
    edge_cases += [
        text[:-5],
        text + " x",
        text[:-1] + ",}",
        f" {text}\r\n",
        f"[{text}]",
        "{'a': 1}",
    ]
    edge_cases += [
        text[:-1] + ', "step": null, "amount": 3, "device": {"os": 1, "os": "last"}}'
    ]
    return rng.choice(edge_cases) if rng.random() < 0.3 else text


def _random_messages(rng) -> list:
    messages = [
        [message_id, _random_timestamp(rng), _random_payload(rng)]
        for message_id in _random_ids(rng)[:400]
    ]
    return messages + rng.choices(messages, k=60)


def _random_request(rng, request_id: int) -> list:
    start = max(_random_timestamp(rng), MARCH_START).replace(microsecond=0)
    end = start + timedelta(minutes=rng.choice([-60, 0, 1, 240, 241, 1500]))
    bounds = [start.isoformat(), end.isoformat()]
    if rng.random() < 0.3:
        bounds[rng.randrange(2)] = rng.choice(
            [
                None,
                "",
                "2024-02-30T00:00:00",
                "2024-03-05T24:00:00",
                "2024-03-05T00:00:60",
            ]
            + [
                "2024-3-5T00:00:00",
                "0000-01-01T00:00:00",
                bounds[0] + "\n",
                bounds[0] + "Z",
            ]
        )
    kind = rng.choice(["scheduled", "manual", None])
    method = rng.choice(["load_transactions", "load_transactions", "Load_Transactions"])
    minutes = rng.choice([None, None, 15, 90, 0, -5, 2**31 - 1])
    return [
        request_id,
        max(_random_timestamp(rng), MARCH_START),
        kind,
        method,
        *bounds,
        minutes,
    ]


def _random_attempt(rng, attempt_id: int) -> list:
    start = (
        _random_timestamp(rng)
        if rng.random() < 0.5
        else MARCH_START + timedelta(hours=rng.choice([0, 20, 24]))
    )
    end = start + timedelta(hours=rng.choice([4, 4, 4, 4, 1, 0, -4, 200]))
    outcome = rng.choice(["ok", "error", "error", "error", "OK", None])
    error_text = rng.choice(
        [None, "", "timed out", "disk full\n  at line 1", "\nsecond line"]
    )
    return [
        attempt_id,
        rng.randrange(3),
        start,
        end,
        _random_timestamp(rng),
        outcome,
        error_text,
    ]


def _random_event(rng) -> list:
    return [
        rng.randrange(5),
        _maybe_null(rng, _random_timestamp(rng)),
        _maybe_null(rng, rng.randrange(3)),
        rng.choice(["view", "View", "", None]),
        rng.choice(AMOUNTS),
        rng.choice(
            ['{"k": 7}', '{"k": " 8 "}', '{"k": 2.9}', '{"k": []}', "[1]", "{bad", None]
        ),
    ]
