"""Schemaless JSON parsing built on ``from_json``.

``parse_json`` is unsuitable: it rejects bare ``NaN`` and duplicate keys, which messages may
contain, and ignores trailing text, which must be rejected. ``from_json`` with string fields accepts
any content but cannot distinguish ``1`` from ``"1"``. To preserve that distinction, a space is
inserted after every quote before parsing. It is ignored after a closing quote and acts as a string
marker after an opening quote. A *value* in this module is therefore a string column whose first
character identifies its JSON type:

    ' abc'    the string "abc", with escapes decoded
    '{...}'   an object, or '[...]' for an array; nested strings keep their markers
    'true'    a literal, as are false, null and numbers; NaN and infinities are quoted

Inside objects and arrays, JSON null maps to SQL null. Spark's parser limits nesting to 1,000 levels
and numbers to 1,000 digits, so input exceeding either limit is treated as invalid.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegerType, StringType

from ledgerlake.functions import coerce
from ledgerlake.functions.names import quoted

_STRING_MARKER = " "
# Unicode-escape the escaped backslashes and quotes first, so all remaining quotes are delimiters.
_MARKER_REPLACEMENTS = {"\\\\": "\\u005c", '\\"': "\\u0022", '"': '"' + _STRING_MARKER}
_MARKED_STRING_PATTERN = rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")'
# End-of-input sentinel. Its key has no string marker, so it cannot collide with the input.
_END_SENTINEL = '{"end":true}'
_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}


def parse(text: Column) -> Column:
    """Parse exactly one JSON value, returning null for null or invalid input."""

    def extract_value(value: Column, sentinel: Column) -> Column:
        return when(sentinel == _END_SENTINEL, coalesce(value, lit("null")))

    return _read(text, "string", extract_value)


def parse_record(text: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse a JSON object into a struct of the given fields, each normalized by ``as_text``.

    Return null unless the input is exactly one object.
    """

    def extract_fields(record: Column, sentinel: Column) -> Column:
        fields = (
            as_text(record[_STRING_MARKER + name], field_types[name]).alias(name)
            for name in field_types
        )
        return when(sentinel["end"] & record.isNotNull(), struct(*fields))

    return _read(
        text,
        f"struct<{_build_string_fields_ddl(field_types, _STRING_MARKER)}, end: boolean>",
        extract_fields,
    )


def kind(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return (
        when(value.isNull() | (value == "null"), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for other types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def extract_strings(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or null for other types."""
    elements = from_json(when(value.startswith("["), value), "array<string>")
    return array_compact(transform(elements, string))


def extract_members(value: Column, keys: Iterable[str]) -> Column:
    """Extract the given keys of a JSON object into a struct, or return null for other types.

    Keys must match exactly. Duplicate keys resolve to their last value.
    """
    keys = list(keys)
    parsed = from_json(
        _object_or_null(value),
        f"struct<{_build_string_fields_ddl(keys, _STRING_MARKER)}>",
    )
    return parsed.cast(f"struct<{_build_string_fields_ddl(keys)}>")


def count_members(value: Column) -> Column:
    """Return the number of distinct keys in a JSON object, or null for other types."""
    return array_size(array_distinct(json_object_keys(_object_or_null(value))))


def members(value: Column) -> Column:
    """Return a JSON object as an array of ``(name, value)`` structs, or null for other types.

    Duplicate keys resolve to their last value.
    """
    entries = map_entries(from_json(_object_or_null(value), "map<string,string>"))
    return _evaluate_once(reverse(entries), _deduplicate_members)


def convert(value: Column, target_type: DataType) -> Column:
    """Convert a JSON value to string, int, double or boolean. Null or invalid input yields null."""
    return coerce.convert(as_text(value, target_type), StringType(), target_type)


def as_text(value: Column, target_type: DataType) -> Column:
    """Normalize a JSON value to the string a text source would supply for the target type.

    Strings return their contents. For numeric targets, true and false become 1 and 0, and arrays
    and objects remain unconvertible. Integer targets truncate fractional numbers. Boolean targets
    use the value's truthiness.
    """
    if isinstance(target_type, BooleanType):
        number = when(kind(value) == "number", value.try_cast("double"))
        is_falsy = value.isin("false", _STRING_MARKER, "[]", "{}") | (number == 0)
        return when(is_falsy, "0").when(value.isNotNull(), "1")
    text = string(value)
    if isinstance(target_type, StringType):
        return text.otherwise(regexp_replace(value, _MARKED_STRING_PATTERN, '"$1'))
    text = text.when(value == "true", "1").when(value == "false", "0")
    if isinstance(target_type, IntegerType):
        return coalesce(
            text, coerce.truncate(value.try_cast("double")).cast("string"), value
        )
    return text.otherwise(btrim(value, lit('"')))


def _read(
    text: Column, element_type: str, extract_fn: Callable[[Column, Column], Column]
) -> Column:
    """Parse the text and apply ``extract_fn`` to the first two values.

    For valid input, the second value is ``_END_SENTINEL``.
    """
    marked_text = text
    for search, replacement in _MARKER_REPLACEMENTS.items():
        marked_text = replace(marked_text, lit(search), lit(replacement))
    wrapped_json = concat(lit('{"parts":['), marked_text, lit(f",{_END_SENTINEL}]}}"))
    parsed = from_json(
        wrapped_json, f"parts array<{element_type}>, error string", _READ_OPTIONS
    )

    def extract_if_valid(envelope: Column) -> Column:
        parts = envelope["parts"]
        return when(
            envelope["error"].isNull(), extract_fn(get(parts, 0), get(parts, 1))
        )

    # Reject +INF, -INF and +Infinity, which the parser accepts but no JSON serializer emits.
    needs_infinity_check = text.contains("INF") | text.contains("+I")
    has_invalid_infinity = needs_infinity_check & regexp_replace(
        marked_text, _MARKED_STRING_PATTERN, ""
    ).rlike(r"INF|\+I")
    return when(~has_invalid_infinity, _evaluate_once(parsed, extract_if_valid))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it repeatedly."""
    return transform(array(expr), func)[0]


def _object_or_null(value: Column) -> Column:
    return when(value.startswith("{"), value)


def _build_string_fields_ddl(field_names: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f"{quoted(prefix + name)}: string" for name in field_names)


def _deduplicate_members(entries: Column) -> Column:
    keys = entries["key"]
    first_occurrences = F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    unique_entries = when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        first_occurrences
    )
    return transform(
        unique_entries,
        lambda entry: struct(
            string(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )
