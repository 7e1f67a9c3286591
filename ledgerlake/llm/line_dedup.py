"""Incremental, reversible line-level deduplication across documents.

An index has three tables:

- ``references``: an append-only log of which documents contain which lines, covering both inserts
  and deletes.
- ``counts``: each line's exact document count and its owner, the document that retains it. Each
  update appends new counts for the affected lines.
- ``filters``: one cuckoo filter per shard, containing the lines whose count meets the threshold.
  A line is added or removed when its count crosses the threshold.

The filters prune most lines before any join, and the rest are checked against the exact counts. The
index never modifies texts, so deleting documents restores lines that fall below the threshold.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from hashlib import sha256
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    nullif,
    pmod,
    size,
    split,
)

from ledgerlake import files
from ledgerlake.llm.batches import Columns, as_bytes, limit_arrow_batch_size, map_chunks
from ledgerlake.llm.cuckoo import CuckooFilter
from ledgerlake.llm.rows import (
    ROW_KEY_DDL,
    join_text_results,
    join_salted,
    select_keyed_texts,
    packed,
    row_key,
    unpack_rows,
    text_or_empty,
)
from ledgerlake.operators.lookup import SALT_COLUMN, Lookup
from ledgerlake.staging import StagedResult, stage

# Lines are keyed by a 128-bit digest: the high half selects the shard, the low is the filter key.
_LINE_KEY = ("high", "low")
_LINES_DDL = f"{ROW_KEY_DDL}, line_no int, high bigint, low bigint"
_COUNTERS = ("version", "n_repeated", "n_shards")
_TABLE_DDLS = {
    "references": "high bigint, low bigint, doc_id bigint, holds boolean, version int",
    "counts": "high bigint, low bigint, n_docs bigint, n_before bigint, owner bigint, version int",
    "filters": "shard int, slots binary",
}


@dataclass(frozen=True)
class LineRules:
    """Deduplication settings. Lines are compared after ASCII whitespace trimming and lowercasing.

    Attributes:
        min_docs: Minimum number of documents containing a line for it to count as repeated.
        min_chars: Lines with fewer code points are never dropped.
        lines_per_shard: Maximum average number of repeated lines per shard before resharding.
            Each shard's filter is built by a single task.
    """

    min_docs: int = 3
    min_chars: int = 20
    lines_per_shard: int = 500_000


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of document lines. Updates return a new index and leave this one usable."""

    rules: LineRules
    references: DataFrame
    counts: DataFrame
    filters: Lookup
    version: int = 0
    n_repeated: int = 0
    n_shards: int = 16
    staged: tuple[StagedResult, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession, rules: LineRules = LineRules()) -> Self:
        """Create an empty index."""
        references, counts, filters = (
            spark.createDataFrame([], ddl).limit(0) for ddl in _TABLE_DDLS.values()
        )
        return cls(rules, references, counts, Lookup(filters, 0))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved index from ``folder``."""
        metadata = json.loads(files.read_text(spark, f"{folder}/index.json"))
        references, counts, filters = (
            spark.read.schema(ddl).parquet(f"{folder}/{name}")
            for name, ddl in _TABLE_DDLS.items()
        )
        rules = LineRules(**metadata["rules"])
        filters = Lookup(filters, metadata["filter_bytes"])
        return cls(rules, references, counts, filters, **metadata["counters"])

    def save(self, folder: str) -> None:
        """Write a compacted index to a new folder, omitting superseded records."""
        references = _latest(self.references, *_LINE_KEY, "doc_id").where("holds")
        references.write.parquet(f"{folder}/references")
        _latest(self.counts, *_LINE_KEY).where("n_docs > 0").write.parquet(
            f"{folder}/counts"
        )
        self.filters.rows.write.parquet(f"{folder}/filters")
        metadata = {
            "rules": asdict(self.rules),
            "counters": {name: getattr(self, name) for name in _COUNTERS},
            "filter_bytes": self.filters.n_bytes,
        }
        files.write_text_atomically(
            self.counts.sparkSession, f"{folder}/index.json", json.dumps(metadata)
        )

    def insert(self, docs: DataFrame) -> Self:
        """Index the documents' lines. To replace a document's text, delete it first."""
        return self._holding(self._lines(docs))

    def insert_and_deduplicate(self, docs: DataFrame) -> tuple[Self, DataFrame]:
        """Insert and deduplicate a new batch, hashing its lines only once."""
        with stage(self._lines(docs)) as lines:
            updated_index = self._holding(lines.rows)
            return updated_index, updated_index._without_repeats(docs, lines.rows)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Remove documents from the index by ``doc_id``. Unknown IDs are ignored."""
        is_deleted = col("doc_id").eqNullSafe(col("gone"))
        deleted_df = self.references.join(
            doc_ids.selectExpr("doc_id AS gone"), is_deleted, "semi"
        )
        return self._changed(
            deleted_df.selectExpr(*_LINE_KEY, "doc_id", "false AS holds").distinct()
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines and add ``n_lines`` (the original count) and ``n_dropped``.

        Of the indexed documents containing a repeated line, only the one with the largest ID keeps
        it, including every occurrence. A null or empty text counts as one empty line. A text with
        no dropped lines is returned unchanged, and one with all lines dropped becomes empty.
        """
        with stage(self._lines(docs)) as lines:
            return self._without_repeats(docs, lines.rows)

    def discard(self) -> None:
        """Delete data staged by updates since ``empty`` or ``load``. Results remain valid."""
        for table in self.staged:
            table.discard()

    def _without_repeats(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        with stage(self._candidates(lines)) as candidates:
            dropped_lines = stage(
                join_salted(candidates.rows, self._repeated_lines(), *_LINE_KEY)
                .where("NOT row_key.doc_id <=> owner")
                .groupBy("row_key")
                .agg(collect_set("line_no").alias("dropped"))
            )
        joined_df = join_text_results(packed(docs, row_key()), dropped_lines.rows)
        joined_df = joined_df.withColumn(
            "lines", split(text_or_empty("row.text"), "\n")
        )
        retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no])"
        return unpack_rows(
            joined_df,
            text=coalesce(array_join(expr(retained_lines_sql), "\n"), "row.text"),
            n_lines=size("lines").cast("bigint"),
            n_dropped=coalesce(array_size("dropped"), lit(0)).cast("bigint"),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        hash_chunk = partial(_hash_lines, min_chars=self.rules.min_chars)
        return map_chunks(select_keyed_texts(docs), hash_chunk, _LINES_DDL)

    def _shard(self) -> Column:
        return pmod("high", lit(self.n_shards)).cast("int").alias("shard")

    def _is_repeated(self, count_col: str) -> Column:
        return col(count_col) >= self.rules.min_docs

    def _repeated_lines(self) -> DataFrame:
        relevant_df = self.counts.where(
            self._is_repeated("n_docs") | self._is_repeated("n_before")
        )
        return (
            _latest(relevant_df, *_LINE_KEY)
            .where(self._is_repeated("n_docs"))
            .select(*_LINE_KEY, "owner")
        )

    def _holding(self, lines: DataFrame) -> Self:
        return self._changed(
            lines.selectExpr(*_LINE_KEY, "row_key.doc_id", "true AS holds")
        )

    def _changed(self, references: DataFrame) -> Self:
        """Append the references, recount the affected lines and update the filters."""
        version = self.version + 1
        new_refs = stage(references.withColumn("version", lit(version)))
        history = new_refs.rows
        if self.version:
            affected_keys = Lookup(
                new_refs.rows.select(*_LINE_KEY).distinct(), new_refs.n_bytes
            )
            history = history.unionByName(
                affected_keys.join_to(self.references, *_LINE_KEY, how="semi")
            )
        repeated_delta = count_if(self._is_repeated("n_docs")) - count_if(
            self._is_repeated("n_before")
        )
        counts = stage(_count_docs_per_line(history, version), gained=repeated_delta)
        index = replace(
            self,
            version=version,
            n_repeated=self.n_repeated + counts.metrics["gained"],
            references=self.references.unionByName(new_refs.rows),
            counts=self.counts.unionByName(counts.rows),
        )
        if (
            min_shards := ceil(index.n_repeated / self.rules.lines_per_shard)
        ) > self.n_shards:
            index = replace(index, n_shards=2 * min_shards)
            filters = index._patch(
                self.filters.rows.limit(0), index._repeated_lines(), lit(True)
            )
        else:
            filters = index._filters_after(counts.rows)
        return replace(
            index, filters=filters, staged=(*self.staged, new_refs, counts, filters)
        )

    def _filters_after(self, counts: DataFrame) -> StagedResult:
        """Update the filters incrementally, rebuilding any that overflow from the exact counts."""
        is_insert = self._is_repeated("n_docs")
        threshold_crossings = counts.where(is_insert != self._is_repeated("n_before"))
        updated_filters = self._patch(self.filters.rows, threshold_crossings, is_insert)
        if not updated_filters.metrics["n_full"]:
            return updated_filters
        with updated_filters:
            full_shards = broadcast(
                updated_filters.rows.where("slots IS NULL").selectExpr("shard AS full")
            )
            lines = self._repeated_lines().join(
                full_shards, self._shard() == col("full"), "semi"
            )
            return self._patch(updated_filters.rows.dropna(), lines, lit(True))

    def _patch(
        self, filters: DataFrame, lines: DataFrame, is_insert: Column
    ) -> StagedResult:
        changes = lines.select(self._shard(), "low", is_insert.alias("enters"))
        by_shard = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        updated_filters = by_shard.applyInArrow(
            _update_shard_filter, _TABLE_DDLS["filters"]
        )
        return stage(updated_filters, n_full=count_if(isnull("slots")))

    def _candidates(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match their shard's cuckoo filter.

        Filters are broadcast if their measured size is small. Otherwise lines and filters are
        co-partitioned, with salting to spread skewed shards across tasks. A shard can have any
        number of non-repeated lines, so they are streamed through its filter in small batches.
        """
        lines = lines.select("*", self._shard())
        if self.filters.is_small:
            filters_bc = lines.sparkSession.sparkContext.broadcast(
                dict(self.filters.rows.collect())
            )
            return lines.mapInArrow(
                lambda batches: (
                    _filter_candidate_lines(batch, filters_bc.value)
                    for batch in batches
                ),
                lines.schema,
            )
        lines, filters, keys = self.filters.sides(lines, ["shard"])
        combined_df = lines.unionByName(filters, allowMissingColumns=True).repartition(
            *keys
        )
        sorted_df = combined_df.sortWithinPartitions("shard", isnull("slots")).drop(
            SALT_COLUMN
        )
        return limit_arrow_batch_size(sorted_df).mapInArrow(
            probe_in_order, sorted_df.drop("slots").schema
        )


def drop_repeated_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Deduplicate a corpus without keeping its index; see ``LineIndex.deduplicate``."""
    index, deduplicated_df = LineIndex.empty(
        docs.sparkSession, rules
    ).insert_and_deduplicate(docs)
    index.discard()
    return deduplicated_df


def probe_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield matching lines. Input must be sorted by ``shard``, each filter before its lines."""
    slots_by_shard: dict[int, bytes] = {}
    for batch in batches:
        filters = batch.select(["shard", "slots"]).drop_null().to_pydict()
        slots_by_shard.update(zip(filters["shard"], filters["slots"], strict=True))
        yield _filter_candidate_lines(
            batch.filter(batch["slots"].is_null()).drop_columns("slots"), slots_by_shard
        )
        slots_by_shard = {
            shard: slots_by_shard[shard]
            for shard in batch["shard"][-1:].to_pylist()
            if shard in slots_by_shard
        }


def _latest(changelog: DataFrame, *keys: str) -> DataFrame:
    latest_values = (
        max_by(name, "version").alias(name)
        for name in changelog.columns
        if name not in keys
    )
    return changelog.groupBy(*keys).agg(*latest_values)


def _count_docs_per_line(references: DataFrame, version: int) -> DataFrame:
    memberships = references.groupBy(*_LINE_KEY, "doc_id").agg(
        max_by("holds", "version").alias("holds"),
        max_by("holds", nullif("version", lit(version))).alias("held"),
    )
    return memberships.groupBy(*_LINE_KEY).agg(
        count_if("holds").alias("n_docs"),
        count_if("held").alias("n_before"),
        expr("max(doc_id) FILTER (WHERE holds) AS owner"),
        lit(version).alias("version"),
    )


def _hash_lines(chunk: pa.RecordBatch, min_chars: int) -> Columns:
    lines = pc.split_pattern(chunk["text"], "\n")
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_idx = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
    digests = b"".join(
        sha256(line).digest() for line in as_bytes(normalized.take(eligible_idx))
    )
    high, low, _, _ = np.frombuffer(digests, "<i8").reshape(-1, 4).T
    text_idx = lines.value_parent_indices().to_numpy()[eligible_idx]
    return {
        "row_key": chunk["row_key"].take(text_idx),
        "line_no": eligible_idx - lines.offsets.to_numpy()[text_idx],
        "high": high,
        "low": low,
    }


def _filter_candidate_lines(
    lines: pa.RecordBatch, slots_by_shard: dict[int, bytes]
) -> pa.RecordBatch:
    shards = lines["shard"].to_numpy()
    keys = lines["low"].to_numpy()
    is_candidate = np.zeros(len(lines), bool)
    for shard in slots_by_shard.keys() & set(shards.tolist()):
        row_idx = np.flatnonzero(shards == shard)
        is_candidate[row_idx] = CuckooFilter(slots_by_shard[shard]).may_contain(
            keys[row_idx]
        )
    return lines.filter(is_candidate)


def _update_shard_filter(
    key: tuple[pa.Scalar], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    """Apply inserts and deletes to a shard's filter, returning null slots if it overflows."""
    keys = changes["low"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    if len(stored):
        old_filter = CuckooFilter(stored["slots"][0].as_py())
        new_filter = old_filter.without_keys(keys[~is_insert]).with_keys(
            keys[is_insert]
        )
    else:
        new_filter = CuckooFilter.of(keys)
    return pa.table(
        {
            "shard": list(key),
            "slots": pa.array([new_filter and bytes(new_filter)], pa.binary()),
        }
    )
