"""Strict type coercion for raw values. Null and invalid inputs both return null.

Spark's built-in casts are too lenient for monetary data: they accept ``'1.0d'`` and ``'0x1p3'``,
yet reject a number padded with a non-breaking space. Strings are therefore validated by regex
before casting. Most values are simply formatted, so a fast path runs before the full pattern.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, size, substring, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
)

MONEY_DIGITS = 8

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
_PADDING_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]*+"
_INTEGER_PATTERN = r"[0-9]++"
_NUMBER_PATTERN = (
    r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:infinity|inf|nan)"
)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a string, numeric or boolean column to string, int, double or boolean."""
    is_string = isinstance(source_type, StringType)
    match target_type:
        case StringType():
            return to_string(value if is_string else value.cast("string"))
        case IntegerType():
            return to_integer(value) if is_string else truncate(value)
        case DoubleType():
            return (
                to_decimal(value) if is_string else round_decimal(value.cast("double"))
            )
        case BooleanType():
            return to_flag(value) if is_string else is_truthy(value, source_type)
    raise TypeError(f"no conversion to {target_type.simpleString()}")


def to_string(text: Column) -> Column:
    """Trim surrounding whitespace. Blank input becomes an empty string, not null."""
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(_strip(text))


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(r"\A[0-9]{1,9}+\z"), text.cast("int")).when(
        _matches_numeric_pattern(text, _INTEGER_PATTERN), _strip(text).try_cast("int")
    )


def to_decimal(text: Column, digits: int = MONEY_DIGITS) -> Column:
    """Parse an ASCII decimal, ``inf``, ``infinity`` or ``nan``, rounding to ``digits`` places."""
    is_simple_decimal = text.rlike(rf"\A[0-9]++\.?+[0-9]{{0,{digits}}}+\z")
    return when(is_simple_decimal, text.cast("double")).when(
        _matches_numeric_pattern(text, _NUMBER_PATTERN),
        round_decimal(_number(text), digits),
    )


def to_flag(text: Column) -> Column:
    """Parse a numeric string as a boolean (true if nonzero). Words like ``'true'`` return null."""
    return when(text == "0", False).when(
        _matches_numeric_pattern(text, _NUMBER_PATTERN), _number(text) != 0
    )


def round_decimal(number: Column, digits: int = MONEY_DIGITS) -> Column:
    """Round a double half up in decimal form. NaN and infinities are preserved; -0 becomes 0."""
    return F.round(number, digits)


def truncate(number: Column) -> Column:
    """Truncate toward zero to a 32-bit integer. Non-finite or out-of-range values return null."""
    return number.try_cast("int")


def is_truthy(value: Column, data_type: DataType) -> Column:
    """Return false for false, zero and empty values, and true for others, including ``'False'``."""
    if isinstance(data_type, StringType):
        return value != ""
    if isinstance(data_type, ArrayType | MapType):
        return when(value.isNotNull(), size(value) > 0)
    return value.cast("double") != 0


def _matches_numeric_pattern(text: Column, unsigned_pattern: str) -> Column:
    return text.rlike(
        rf"\A{_PADDING_PATTERN}[+-]?+(?:{unsigned_pattern}){_PADDING_PATTERN}\z"
    )


def _number(text: Column) -> Column:
    """Cast a validated numeric string to double. The cast fails only for a signed NaN."""
    return coalesce(_strip(text).try_cast("double"), lit(float("nan")))


def _strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))
