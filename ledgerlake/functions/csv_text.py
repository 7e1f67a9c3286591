"""Parsing for CSV lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches one field and its trailing comma. A field with malformed quoting ends at the next comma.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving whitespace.

    Quoted fields may contain commas and quotes escaped by doubling. ``from_csv`` is unsuitable
    because it requires a fixed schema and does not expose each line's actual field count.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
