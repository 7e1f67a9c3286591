"""Helpers for summing monetary columns that may contain nulls, NaN and infinities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Check whether the value is finite. This excludes NaN, which Spark orders above infinity."""
    return (col(col_name) > -INFINITY) & (col(col_name) < INFINITY)


def is_positive(col_name: str) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (col(col_name) > 0) & (col(col_name) < INFINITY)


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(col_name), col(col_name))


def total(amount: Column) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))
