"""Rename and cast raw columns, and separate valid records from those that fail to cast."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, explode, lit, when
from pyspark.sql.types import DataType, StringType

from ledgerlake.functions.coerce import convert
from ledgerlake.functions.names import quoted
from ledgerlake.schema import FIELDS, Field

_TYPED_PREFIX = "_typed_"


class SchemaCaster:
    """Casts the columns of ``raw_df`` that match the fields' raw names, ignoring case.

    A record is invalid if any non-null value fails to cast. Fields with no input column are null.
    """

    def __init__(self, raw_df: DataFrame, fields: Sequence[Field] = FIELDS):
        raw_columns = {column.name.lower(): column for column in raw_df.schema}
        typed_columns: dict[str, Column] = {}
        self._failed: dict[str, Column] = {}
        for field in fields:
            column, typed_name = (
                raw_columns.get(field.raw_name),
                _TYPED_PREFIX + field.name,
            )
            if column is None:
                typed_columns[typed_name] = lit(None).cast(field.data_type)
                continue
            typed_columns[typed_name] = _cast_column(
                column.name, column.dataType, field.data_type
            )
            if field.data_type != StringType():
                cast_failed = f"{quoted(typed_name)} IS NULL AND {quoted(column.name)} IS NOT NULL"
                self._failed[column.name] = F.expr(cast_failed)
        self._rows = with_column_evaluated_once(
            raw_df.withColumns(typed_columns), "is_bad", any_of(self._failed)
        )
        self._as_sent = list(map(quoted, raw_df.columns))
        self._typed = [
            F.expr(f"{quoted(_TYPED_PREFIX + field.name)} AS {quoted(field.name)}")
            for field in fields
        ]

    def good(self, *extra_columns: str | Column) -> DataFrame:
        """Return ``extra_columns`` and the typed fields of every valid record."""
        return self._rows.where("NOT is_bad").select(*extra_columns, *self._typed)

    def bad(self) -> DataFrame:
        """Return the invalid records in raw form, listing the failed columns in ``bad_fields``."""
        return self._rows.where("is_bad").select(*self._as_sent, self._bad_fields())

    def all(self, *extra_columns: str | Column) -> DataFrame:
        """Return all records with ``is_bad`` and ``bad_fields``. Failed casts become null."""
        return self._rows.select(
            *extra_columns, *self._typed, "is_bad", self._bad_fields()
        )

    def _bad_fields(self) -> Column:
        return matching_condition_names(self._failed).alias("bad_fields")


@cache
def _cast_column(name: str, raw_type: DataType, data_type: DataType) -> Column:
    """Build the cast expression for a column.

    Cached because it takes many JVM calls and streaming jobs need it in every micro-batch.
    """
    return convert(col(quoted(name)), raw_type, data_type)


def any_of(conditions: Mapping[str, Column]) -> Column:
    """Return a predicate that is true if any of the conditions is true."""
    return reduce(or_, conditions.values(), lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    labels = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*labels).cast("array<string>"), "")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Select the columns from ``first`` through ``last`` inclusive, in schema order."""
    names = df.columns
    if first not in names or last not in names[names.index(first) :]:
        raise ValueError(
            f"no range from {first!r} through {last!r} in the columns {names}"
        )
    return df.select(*map(quoted, names[names.index(first) : names.index(last) + 1]))
