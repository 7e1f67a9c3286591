"""Size-aware lookup joins: broadcast a small lookup, otherwise shuffle with hot keys salted."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgerlake.functions.names import quoted
from ledgerlake.operators.frequent import HotKeys, key_hash_sql

BROADCAST_LIMIT_SETTING = "spark.ledgerlake.broadcastLimitBytes"
SALT_COLUMN = "_salt"
_BYTES_PER_COLUMN = 16
_MEBIBYTE = 1024 * 1024
_MIN_PREFILTER_CELLS = 1 << 15


class JoinSides(NamedTuple):
    """Two DataFrames that are ready to be joined on ``keys``, the last of which may be a salt."""

    left: DataFrame
    right: DataFrame
    keys: list[str]


@dataclass(frozen=True)
class Lookup:
    """The right side of a join, with few rows per key and at most ``n_bytes``, uncompressed."""

    rows: DataFrame
    n_bytes: float

    @property
    def is_small(self) -> bool:
        """Whether the lookup fits within the broadcast limit."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def select(self, *columns: str) -> Self:
        """Select or rename columns with SQL expressions, keeping the size estimate."""
        return replace(self, rows=self.rows.selectExpr(*columns))

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the lookup, re-estimating its size unless it already fits the broadcast limit."""
        df = self.rows.where(condition)
        n_bytes = (
            self.n_bytes
            if self.is_small
            else df.agg(estimate_total_bytes(df.schema)).first()[0]
        )
        return Lookup(df, n_bytes)

    def join_to(
        self,
        df: DataFrame,
        *keys: str,
        how: str = "inner",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to this lookup with an inner, left, semi or anti join."""
        left, right, join_keys = self.sides(df, keys, like)
        return left.join(right, join_keys, how).drop(SALT_COLUMN)

    def screen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``df`` to rows whose key may be in the lookup, without shuffling ``df``.

        Matching is null-safe and allows a few false positives. Each key sets one bit of a bitmap
        that fits the broadcast limit. This supports lookups up to roughly a hundred times the
        limit; beyond that, ``df`` is returned unfiltered.
        """
        cell_bytes = 2 * _BYTES_PER_COLUMN
        n_cells = max(
            _MIN_PREFILTER_CELLS, get_broadcast_limit(df.sparkSession) // cell_bytes
        )
        if self.n_bytes / _BYTES_PER_COLUMN / len(self.rows.columns) > 64 * n_cells:
            return df
        hash_sql = key_hash_sql(self.rows, keys)
        cell_sql = f"pmod({hash_sql} >> 6, {n_cells})"
        mask_sql = f"1L << int({hash_sql} & 63)"
        bitmap_df = self.rows.groupBy(expr(f"{cell_sql} AS _cell")).agg(
            expr(f"bit_or({mask_sql}) AS _bits")
        )
        is_bit_set = expr(f"_cell = {cell_sql} AND _bits & ({mask_sql}) != 0")
        return df.join(broadcast(bitmap_df), is_bit_set, "semi")

    def sides(
        self, df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> JoinSides:
        """Prepare ``df`` and the lookup for a join, broadcasting or salting to avoid skew.

        Hot keys are salted by partition ID, which spreads even identical rows and is stable across
        task retries. Their lookup rows are replicated for each salt value. Pass ``like`` to detect
        hot keys in a DataFrame that is cheaper to read than ``df``.
        """
        if self.is_small:
            return JoinSides(df, broadcast(self.rows), list(keys))
        hot_keys = HotKeys(df if like is None else like, keys)
        if not hot_keys:
            return JoinSides(df, self.rows.hint("merge"), list(keys))
        n_salts = when(hot_keys.include_row(), hot_keys.n_parts).otherwise(1)
        salted_df = df.withColumn(SALT_COLUMN, spark_partition_id() % n_salts)
        replicated_df = self.rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
        )
        return JoinSides(salted_df, replicated_df.hint("merge"), [*keys, SALT_COLUMN])


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes (default 64 MiB, or 1 MiB if auto-broadcast is off)."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = _MEBIBYTE if auto_broadcast_disabled else 64 * _MEBIBYTE
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the uncompressed in-memory size of all rows."""
    terms = (_byte_size_sql(quoted(field.name), field.dataType) for field in schema)
    return expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL for a value's estimated size, referencing the value only if its size can vary."""
    terms = []
    if isinstance(data_type, StringType | BinaryType):
        terms = [f"coalesce(octet_length({value_sql}), 0)"]
    elif isinstance(data_type, StructType):
        terms = [
            _byte_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("_item", data_type.elementType)
        if "_item" in item_size_sql:
            terms = [
                f"coalesce(aggregate({value_sql}, 0L, (_sum, _item) -> _sum + {item_size_sql}), 0)"
            ]
        else:
            terms = [f"coalesce(array_size({value_sql}), 0) * ({item_size_sql})"]
    elif isinstance(data_type, MapType):
        terms = [f"4L * coalesce(octet_length(to_json({value_sql})), 0)"]
    return " + ".join([f"{_BYTES_PER_COLUMN}L", *terms])
