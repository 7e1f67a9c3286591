"""Exact deduplication that compares the full bytes of each text using Patricia tries.

Each scan task first pre-aggregates its duplicates in a trie, so even a text that makes up a third
of the corpus is shuffled only about once per task. Texts are then repartitioned by length and
content hash, and a second trie selects the id to keep for each. A trie that exceeds its memory
limit spills subtrees to shared storage, and the spilled entries are repartitioned according to
their measured size.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from hashlib import sha256
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    lower,
    sha2,
    unhex,
    xxhash64,
)

from ledgerlake.llm.batches import map_rows
from ledgerlake.llm.patricia import NODE_BYTES, PatriciaTrie
from ledgerlake.llm.rows import (
    join_salted,
    select_one_row_per_key,
    row_key,
    text_or_empty,
)
from ledgerlake.staging import stage

KeepPolicy = Literal["smallest", "largest"]

MAX_TRIE_BYTES = 96 << 20
_ENTRIES_DDL = "text binary, rank bigint, group_size bigint"


def find_exact_duplicate_groups(
    docs: DataFrame, keep: KeepPolicy = "smallest", max_trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    A group contains all rows with byte-identical text, including repeated rows; null text is
    treated as empty. The smallest or largest id is kept, and a null id only if the group has no
    other. Rows that share that id are the same document and are all marked as kept.
    """
    return _build_groups(docs, keep, max_trie_bytes, ExitStack()).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", max_trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return exactly one row, with all its columns, per ``find_exact_duplicate_groups`` group."""
    with ExitStack() as exit_stack:
        return select_one_row_per_key(
            docs, _build_groups(docs, keep, max_trie_bytes, exit_stack).where("kept")
        )


def _build_groups(
    docs: DataFrame, keep: KeepPolicy, max_trie_bytes: int, exit_stack: ExitStack
) -> DataFrame:
    """Return the duplicate groups with ``row_key``, readable until ``exit_stack`` is closed."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(value: Column) -> Column:
        """Convert an id to its rank, or a rank back to its id.

        Tries keep the smallest rank. Bitwise NOT reverses the order and is its own inverse.
        """
        return bitwise_not(value) if keep == "largest" else value

    text = text_or_empty().cast("binary")
    entries = docs.select(
        text.alias("text"), apply_keep_order(col("doc_id").cast("bigint")), lit(1)
    )
    preaggregated = map_rows(
        entries, partial(_preaggregate_entries, max_bytes=max_trie_bytes), _ENTRIES_DDL
    )
    duplicate_groups = _aggregate_distinct_texts(
        preaggregated, max_trie_bytes, exit_stack
    ).where("group_size > 1")
    digests = docs.select(row_key(), unhex(sha2(text, 256)).alias("digest"))
    staged_digests = exit_stack.enter_context(stage(digests)).rows
    doc_id = col("row_key.doc_id")
    keep_id = coalesce(apply_keep_order(col("rank")), doc_id)
    return join_salted(staged_digests, duplicate_groups, "digest", how="left").select(
        "row_key",
        doc_id,
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _aggregate_distinct_texts(
    entries: DataFrame, max_trie_bytes: int, exit_stack: ExitStack
) -> DataFrame:
    """Return the ``digest``, minimum ``rank`` and ``group_size`` of each distinct text."""
    finalize = partial(_finalize_entries, max_bytes=max_trie_bytes)
    pass_results: list[DataFrame] = []
    partitioned = entries.repartition(length("text"), xxhash64("text"))
    while True:
        staged = stage(
            map_rows(partitioned, finalize, f"digest binary, {_ENTRIES_DDL}"),
            n_spilled=F.count("text"),
            spilled_bytes=F.sum(length("text") + 2 * NODE_BYTES),
        )
        exit_stack.enter_context(staged)
        pass_results.append(staged.rows.where("digest IS NOT NULL").drop("text"))
        if not staged.metrics["n_spilled"]:
            return reduce(DataFrame.union, pass_results)
        n_partitions = ceil(2 * staged.metrics["spilled_bytes"] / max_trie_bytes)
        spilled = staged.rows.where("digest IS NULL").drop("digest")
        partitioned = spilled.repartition(
            min(n_partitions, staged.metrics["n_spilled"]),
            length("text"),
            xxhash64("text", lit(len(pass_results))),
        )


def _preaggregate_entries(entries: Iterable[tuple], max_bytes: int) -> Iterator[tuple]:
    """Combine entries with identical text, flushing the trie whenever it exceeds ``max_bytes``."""
    trie = PatriciaTrie()
    for entry in entries:
        trie.insert(*entry)
        if trie.n_bytes > max_bytes:
            yield from trie
            trie = PatriciaTrie()
    yield from trie


def _finalize_entries(entries: Iterable[tuple], max_bytes: int) -> Iterator[tuple]:
    """Yield fully aggregated entries with their digest, and spilled entries with their text."""
    trie = PatriciaTrie()
    for entry in entries:
        if not trie.insert(*entry):
            yield None, *entry
        elif trie.n_bytes > max_bytes:
            yield from ((None, *spilled) for spilled in trie.spill())
    for text, min_rank, count in trie:
        yield sha256(text).digest(), None, min_rank, count
