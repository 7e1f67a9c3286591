"""Tests for type coercion of individual values. The malformed strings are synthetic."""

import sys
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, StringType

from ledgerlake.functions import coerce
from tests import plain_python as plain
from tests.awkward_data import INF, NAN, EDGE_CASE_NUMBER_STRINGS
from tests.helpers import assert_same_rows, frame


def assert_converts_like_python(spark, texts):
    text = col("text")
    converters = (
        coerce.to_integer,
        coerce.to_decimal,
        coerce.to_flag,
        coerce.to_string,
    )
    reference_converters = (plain.integer, plain.money, plain.flag, str.strip)
    actual_df = frame(spark, "text string", zip(texts)).select(
        text, *(f(text) for f in converters)
    )
    expected = (
        (text, *(plain.or_null(f, text) for f in reference_converters))
        for text in texts
    )
    assert_same_rows(actual_df, expected)


def test_converts_edge_case_strings(spark):
    long_texts = ["1" * 400, "0" * 400 + "7", " " * 50_000 + "x", "1." + "3" * 5_000]
    assert_converts_like_python(
        spark, [None, *EDGE_CASE_NUMBER_STRINGS, *long_texts, "NaN", "0X1P3"]
    )


def test_converts_all_short_strings_of_edge_case_characters(spark):
    alphabet = "01.e-+dxp \x00\xa0"
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    assert_converts_like_python(spark, texts)


def test_strips_same_whitespace_as_python(spark):
    chars = [chr(code) for code in (*range(0x3100), 0xFEFF, sys.maxunicode)]
    assert_converts_like_python(
        spark, [text for c in chars for text in (c + "1", "1" + c)]
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=8) | st.integers().map(str), min_size=60))
def test_converts_arbitrary_strings(spark, texts):
    assert_converts_like_python(spark, texts)


def test_results_do_not_depend_on_ansi_mode(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", False)
    assert_converts_like_python(non_ansi_session, [*EDGE_CASE_NUMBER_STRINGS, "3.7"])


def test_rounds_decimals_to_requested_digits(spark):
    input_df = frame(spark, "text string", zip(["1.239", "1.2", "123456", "-0.001"]))
    rounded_df = input_df.select(
        coerce.to_decimal(col("text"), digits=2).cast("string")
    )
    assert_same_rows(rounded_df, zip(["1.24", "1.2", "123456.0", "0.0"]))


def test_numeric_coercion_truncates_rounds_and_treats_nonzero_as_true(spark):
    expected = [
        (-3.7, -3, -3.7, True),
        (1e-9, 0, 0.0, True),
        (0.0, 0, 0.0, False),
        (2147483647.9, 2147483647, 2147483647.9, True),
        (3e9, None, 3e9, True),
        (INF, None, INF, True),
        (NAN, None, NAN, True),
        (None, None, None, None),
    ]
    input_df = frame(spark, "n double", (row[:1] for row in expected))
    types = (IntegerType(), DoubleType(), BooleanType())
    actual_df = input_df.select(
        "n", *(coerce.convert(col("n"), DoubleType(), t) for t in types)
    )
    assert_same_rows(actual_df, expected)


def test_strings_and_arrays_are_falsy_only_when_empty(spark):
    df = frame(
        spark, "text string, list array<int>", [("False", []), ("", [0]), (None, None)]
    )
    actual_df = df.select(
        *(coerce.is_truthy(col(c.name), c.dataType) for c in df.schema)
    )
    assert_same_rows(actual_df, [(True, False), (False, True), (None, None)])


def test_rejects_unsupported_target_type(spark):
    with pytest.raises(TypeError, match="no conversion to date"):
        coerce.convert(col("text"), StringType(), DateType())
