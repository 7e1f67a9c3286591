"""Tests that JSON parsing matches Python's json module. The malformed payloads are synthetic."""

import json
import random

from pyspark.sql.functions import array_sort, col, concat_ws, transform, when
from pyspark.sql.types import BooleanType

from ledgerlake.functions import json_values
from ledgerlake.operators.shape import with_column_evaluated_once
from tests import plain_python as plain
from tests.helpers import assert_same_rows, frame

EDGE_CASE_PAYLOADS = [
    *[
        "",
        " ",
        "null",
        " null ",
        "nul",
        "true",
        "True",
        "0",
        "-0",
        "01",
        "1.",
        ".5",
        "+1",
        "1e5",
    ],
    *[
        "NaN",
        "-NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "-INF",
        '"INF"',
        "1e999",
    ],
    *[
        '""',
        '"end"',
        '1,"end"',
        '1,"end"]',
        '"a" "b"',
        '"a',
        'a"',
        '"\\"',
        '"\\\\"',
        '"\\x"',
    ],
    *[
        '"\\u00e9\\n"',
        '"\\ud83d\\ude00"',
        '"line\nbreak"',
        "'a'",
        "\ufeff1",
        "\x0b1",
        "1\x00",
    ],
    *[
        "[]",
        "[1,]",
        "[,1]",
        "[1]]",
        "1]",
        "[1",
        "[[1]]",
        "{}",
        "{}{}",
        "{,}",
        '{"a"}',
        '{"a":}',
    ],
    *[
        '{"a":1,}',
        "{a:1}",
        '{"":1}',
        '{"a":1,"a":null}',
        '{"\\u0061":1,"a":"2"}',
        "{} // note",
    ],
    *[
        '{"a":"\\x}',
        '{"a":[1,]}',
        '{},{"end":true}]}',
        '{},"x":1',
        '"{\\"a\\":1}"',
        '"\\\\\\""',
    ],
    *(
        f'{{"a":{value}}}'
        for value in ("0", "-0", "0.00", "-0e3", "1e-400", "0.1", '"0"', "[ ]")
    ),
]


def described(text: str) -> tuple:
    value = plain.parse_json(text)
    if not isinstance(value, dict):
        return (
            text,
            plain.json_kind(value),
            value if isinstance(value, str) else None,
            *[None] * 3,
        )
    members = sorted(
        f"{name}:{plain.json_kind(member)}" for name, member in value.items()
    )
    flags = {
        name: plain.or_null(lambda x: "1" if x else "0", value.get(name))
        for name in "ab"
    }
    return text, "object", None, members, len(members), flags


def assert_parses_like_python(spark, payloads):
    value = col("value")
    df = frame(spark, "text string", zip(payloads))
    members = transform(
        json_values.members(value),
        lambda member: concat_ws(
            ":", member["name"], json_values.kind(member["value"])
        ),
    )
    actual_df = with_column_evaluated_once(
        df, "value", json_values.parse(col("text"))
    ).select(
        "text",
        when(value.isNull(), "invalid").otherwise(json_values.kind(value)),
        json_values.string(value),
        array_sort(members),
        json_values.count_members(value),
        json_values.parse_record(col("text"), dict.fromkeys("ab", BooleanType())),
    )
    assert_same_rows(actual_df, map(described, payloads))


def test_edge_case_payloads(spark):
    assert_parses_like_python(
        spark, [*EDGE_CASE_PAYLOADS, json.dumps({"memo": '\\"x' * 30_000})]
    )


def test_fuzzed_payloads(spark):
    rng = random.Random(3)
    valid_payload = json.dumps(
        {"a": 'x"y', "b": [1, "s", None], "s": {"d": -1.5e3}, "e": False}
    )

    def mutate_payload() -> str:
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'"\\,:[]{} 1s'])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        return text

    assert_parses_like_python(spark, sorted({mutate_payload() for _ in range(3_000)}))
