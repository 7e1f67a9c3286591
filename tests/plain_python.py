"""Plain Python reference implementation of the casting rules, used to verify Spark results."""

import csv
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from ledgerlake.schema import FIELDS
from tests.helpers import read_rows

HEADER = [field.header for field in FIELDS]
INVALID = object()

_NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)", re.ASCII | re.I
)
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class TypedRecord(NamedTuple):
    """A record's ten typed values and the indices of the fields that failed to cast."""

    values: tuple
    failed: list[int]


def integer(value) -> int:
    if isinstance(value, str) and not re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        raise ValueError(value)
    parsed = int(value.strip() if isinstance(value, str) else value)
    if not -(2**31) <= parsed < 2**31:
        raise ValueError(value)
    return parsed


def number(value) -> float:
    if isinstance(value, str) and not _NUMBER_PATTERN.fullmatch(value.strip()):
        raise ValueError(value)
    return float(value.strip() if isinstance(value, str) else value)


def money(value) -> float:
    """Parse and round an amount. All NaNs map to one object so record tuples compare equal."""
    amount = number(value)
    return math.nan if math.isnan(amount) else round(amount, 8) + 0.0


def flag(text: str) -> bool:
    return number(text) != 0


def or_null(converter, value):
    """Return the converted value, or None if the input is None or conversion fails."""
    try:
        return None if value is None else converter(value)
    except (ValueError, TypeError, OverflowError):
        return None


def cast_record(raw_values: list, boolean=flag) -> TypedRecord:
    converters_by_type = {
        "int": integer,
        "double": money,
        "string": _to_stripped_string,
        "boolean": boolean,
    }
    converters = (
        converters_by_type[field.data_type.simpleString()] for field in FIELDS
    )
    values = tuple(map(or_null, converters, raw_values))
    pairs = enumerate(zip(raw_values, values, strict=True))
    return TypedRecord(
        values, [i for i, (raw, value) in pairs if raw is not None and value is None]
    )


def _to_stripped_string(value) -> str:
    return str(value).strip()


def parse_json(text: str | None):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return INVALID


def json_kind(value) -> str:
    return (
        "invalid" if value is INVALID else _JSON_TYPE_NAMES.get(type(value), "number")
    )


def feed(data_dir: str) -> Iterator[tuple[dict, TypedRecord]]:
    """Yield each raw feed row with its typed record."""
    for row in read_rows(data_dir, "txn_feed"):
        yield row, cast_record([row[name.lower()] for name in HEADER])


def messages(data_dir: str) -> Iterator[tuple[dict, object, TypedRecord | None]]:
    """Yield (row, parsed payload, record) per message ID. The record is None for non-objects."""
    for row in {
        row["message_id"]: row for row in read_rows(data_dir, "txn_messages")
    }.values():
        payload, record = parse_json(row["payload"]), None
        if isinstance(payload, dict):
            record = cast_record(
                [payload.get(field.name) for field in FIELDS], boolean=bool
            )
        yield row, payload, record


def csv_files(
    data_dir: str,
) -> Iterator[tuple[list[str], list[TypedRecord | None] | None]]:
    """Yield each file's header and records (None if the header is invalid). Malformed lines are None."""
    lines_by_file = defaultdict(dict)
    for row in read_rows(data_dir, "csv_lines"):
        lines_by_file[row["file_id"]][row["line_no"]] = row["line_text"]
    for lines in lines_by_file.values():
        columns = _parse_csv_line(lines.get(1, "").removeprefix("\ufeff"))
        data_rows = (
            _parse_csv_line(text)
            for line_no, text in lines.items()
            if line_no > 1 and text
        )
        yield columns, (
            [_parse_record(columns, fields) for fields in data_rows]
            if _is_valid_header(columns)
            else None
        )


def _parse_csv_line(line: str) -> list[str]:
    csv.field_size_limit(max(csv.field_size_limit(), len(line)))
    return next(csv.reader([line]))


def _is_valid_header(columns: list[str]) -> bool:
    if any(columns.count(name) != 1 for name in HEADER):
        return False
    return set(HEADER) <= set(
        columns[columns.index("step") : columns.index("isFraud") + 1]
    )


def _parse_record(columns: list[str], fields: list[str]) -> TypedRecord | None:
    if len(fields) != len(columns):
        return None
    return cast_record([fields[columns.index(name)] or None for name in HEADER])
