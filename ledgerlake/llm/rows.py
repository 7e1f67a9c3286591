"""Helpers for keying rows and joining operator results back to them."""

import json
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_set,
    count_if,
    expr,
    from_json,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from ledgerlake.operators.lookup import Lookup
from ledgerlake.staging import stage

ROW_KEY_DDL = "row_key struct<doc_id: bigint, text_hash: bigint>"
_OVERSAMPLING_FACTOR = 4


def text_or_empty(column: str = "text") -> Column:
    """Return the column as ``text``, replacing null with an empty string."""
    return coalesce(F.col(column).cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text`` that is safe to decode, with replacement characters for invalid UTF-8."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Build ``row_key``, a non-null join key that distinguishes texts even if they share an id."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("row_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text`` for every row."""
    return docs.select(row_key(), text_or_empty())


def packed(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``extra_cols``, replacing columns of the same name."""
    names = df.schema["row"].dataType.names
    cols = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return df.select(
        *(cols | {name: col.alias(name) for name, col in extra_cols.items()}).values()
    )


def join_text_results(
    texts: DataFrame, results: DataFrame, key: str = "row_key", how: str = "left"
) -> DataFrame:
    """Join texts to ``results``, which has at most one row per key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return texts.join(results.hint("shuffle_hash"), key, how)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, salting to spread skewed keys."""
    return Lookup(lookup_df, n_bytes=inf).join_to(df, *keys, how=how)


def select_one_row_per_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``row_key`` in ``selected``.

    ``selected`` must list a key once per matching row. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    keys = stage(
        selected.groupBy("row_key").count(), n_repeated=count_if(F.col("count") > 1)
    )
    packed_docs = packed(docs, row_key())
    if keys.metrics["n_repeated"]:
        packed_docs = packed_docs.dropDuplicates(["row_key"])
    return unpack_rows(join_text_results(packed_docs, keys.rows, how="semi"))


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge ``[start, end)`` intervals into sorted, non-overlapping ``spans`` per ``row_key``.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    distinct_spans = collect_set(struct("start", "end")).alias("spans")
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends_expr = "filter(ends, (end, i) -> i = size(ends) - 1 OR end < starts[i + 1])"
    return (
        spans.groupBy("row_key")
        .agg(distinct_spans, *aggregates)
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .withColumn("spans", zip_with(expr(starts_expr), expr(ends_expr), _span))
        .drop("starts", "ends")
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Return the number of positions covered by the merged spans."""
    return aggregate(spans, lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start)


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows."""
    distinct = df.distinct()
    row_hash = xxhash64(*df.columns)
    # Downsample first so the tasks together emit little more than the limit needs.
    modulus = max(1, ceil(distinct.count() / (_OVERSAMPLING_FACTOR * max_rows)))
    return (
        distinct.where(row_hash % modulus == 0)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )
