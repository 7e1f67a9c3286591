"""A blocked Bloom filter of merge keys, stored as a table of 64-bit words.

All bits of a key fall in one word, so building the filter is an aggregation and probing it is an
equi-join. Unlike a single in-memory filter, it does not have to fit on one machine. At four keys
per word, it uses two bytes per key and has a false positive rate of about 0.5%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from ledgerlake.functions.names import quoted
from ledgerlake.operators.lookup import Lookup
from ledgerlake.operators.merge import MergeRule

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_BYTES_PER_WORD_ROW = 32


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _mask() -> Column:
    """Build a key's bitmask by rehashing ``_hash``. Each 6-bit chunk selects one bit position."""
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64(_hash) >> {6 * i} & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bit_exprs))


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the filter as ``word_no``, ``bits`` and ``n_words`` rows, skipping keys with nulls."""
    n_words = df.count() // _KEYS_PER_WORD + 64
    return (
        df.where(MergeRule(keys).can_match())
        .select(_key_hash(keys).alias("_hash"))
        .groupBy(pmod("_hash", n_words).alias("word_no"))
        .agg(bit_or(_mask()).alias("bits"), lit(n_words).cast("long").alias("n_words"))
    )


def screen(df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame) -> DataFrame:
    """Add ``may_match``, which is false only if the row's key is definitely not in the filter.

    The key columns must have the same types as when the filter was built.
    """
    (n_words,) = bloom_filter.select("n_words").first() or (1,)
    lookup = Lookup(
        bloom_filter.select("word_no", "bits"), n_words * _BYTES_PER_WORD_ROW
    )
    probes = df.withColumn("_hash", _key_hash(keys)).withColumns(
        {"word_no": pmod("_hash", n_words), "_mask": _mask()}
    )
    may_match = MergeRule(keys).can_match() & expr("(bits & _mask) <=> _mask")
    return lookup.join_to(probes, "word_no", how="left").select(
        *map(quoted, df.columns), may_match.alias("may_match")
    )
