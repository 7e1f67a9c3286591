"""Helpers for quoting identifiers and literals in dynamically built SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def quoted(name: str) -> str:
    """Quote a name with backticks so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name such as ``catalog.schema.table``."""
    return ".".join(map(quoted, name.split(".")))


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_numbers(sql_expr: str, numbers: Iterable[int]) -> Column:
    """Build an integer ``IN`` predicate, avoiding the per-value JVM calls made by ``isin``."""
    in_list = ", ".join(f"{int(number)}L" for number in numbers)
    return expr(f"({sql_expr}) IN ({in_list})") if in_list else lit(False)
