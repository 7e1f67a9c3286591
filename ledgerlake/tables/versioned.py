"""Atomic writes and rollback for Parquet-only data lakes.

Each write goes to a new folder. A small manifest then lists the files in the new version::

    <table>/data/write-<id>/*.parquet
    <table>/versions/<number>.json

A version is read as a single Parquet scan, so predicate pushdown applies. Committed files are never
modified or deleted. Each table is designed for one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, desc, lit
from pyspark.sql.types import StructField, StructType

from ledgerlake import files
from ledgerlake.functions.names import quoted
from ledgerlake.operators.merge import (
    MergeRule,
    exclude_existing_keys,
    apply_updates,
    build_insert_rows,
    get_matched_target_rows,
)
from ledgerlake.operators.ranges import cluster_rows, get_exact_sketch_values, tally
from ledgerlake.staging import StagedResult, stage
from ledgerlake.tables.base import (
    MergeCounts,
    Table,
    observe_merge_counts,
    observe_row_count,
)
from ledgerlake.tables.notes import MetadataLog

_SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        files: Data file paths relative to the table, or fully qualified for adopted files.
        progress: Job checkpoint state, committed atomically with the data.
        previous: Number of the version that holds the data from before the last change.
    """

    schema: dict[str, Any]
    cluster_by: str | None
    files: list[str]
    progress: dict[str, Any] = field(default_factory=dict)
    number: int = 0
    operation: str = "create"
    previous: int | None = None


class VersionedTable(Table):
    """A versioned Parquet table stored at ``path``. Use ``create`` to initialize a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = path.rstrip("/")
        self._notes = _open_version_log(spark, path)
        self._pending: Version | None = None
        if not self._notes:
            raise FileNotFoundError(f"there is no table at {path}")
        self.cluster_by = self.version().cluster_by

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        cluster_by: str | None = None,
        adopt: str | None = None,
    ) -> Self:
        """Create a table, either empty or initialized with the Parquet files at ``adopt``.

        Adopted files are read in place and must not be modified. New files are sorted by
        ``cluster_by``, a step or time column, so that filters on it skip most of the data.
        """
        if cls.exists(spark, path):
            raise FileExistsError(f"there is already a table at {path}")
        adopted_files = (
            spark.read.schema(schema).parquet(adopt).inputFiles() if adopt else []
        )
        initial = Version(
            schema.toNullable().jsonValue(),
            cluster_by,
            sorted(map(unquote, adopted_files)),
        )
        _open_version_log(spark, path).publish(0, asdict(initial))
        return cls(spark, path)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at the path."""
        return bool(_open_version_log(spark, path))

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the current one."""
        if number is None:
            current = self._pending or Version(**self._notes.latest())
            self.schema = StructType.fromJson(current.schema)
            return current
        if number not in range(len(self._notes)):
            raise ValueError(f"{self.name} has no version {number}")
        return Version(**self._notes.get(number))

    def history(self) -> DataFrame:
        """Return one row per version, latest first."""
        return self._notes.as_rows("number bigint, operation string").sort(
            desc("number")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the current one."""
        return self._read(self.version(version).files)

    def source_metrics(
        self, source_df: DataFrame, rule: MergeRule
    ) -> dict[str, Column]:
        keys = [
            key
            for key in rule.keys
            if key == self.cluster_by and key in source_df.columns
        ]
        if rule.set_columns and self._ranged(keys):
            return {"tally": tally(self.schema[self.cluster_by])}
        return {}

    def is_empty(self) -> bool:
        return not self.version().files

    def append(self, rows: DataFrame, **options: str | int) -> int:
        current = self.version()
        new_files, n_rows = self._write(self._clustered(self.conform(rows)), **options)
        if n_rows:
            self._commit(_replace_version_files(current, (), new_files), "append")
        return n_rows

    def has_run(self, run_id: str) -> bool:
        return run_id in self.version().progress.get("runs", ())

    def append_run(self, run_id: str, rows: DataFrame, **options: str | int) -> int:
        with self.transaction("append") as progress:
            progress.setdefault("runs", []).append(run_id)
            return self.append(rows, **options)

    def replace_where(
        self, condition: Column, rows: DataFrame, grouped: bool = False
    ) -> None:
        current = self.version()
        matched_files = self._files_holding(current, condition)
        retained_df = self._read(matched_files).where(~condition.eqNullSafe(True))
        new_df = self.conform(rows) if grouped else self._clustered(self.conform(rows))
        new_files, _ = self._write(retained_df.union(new_df))
        self._commit(
            _replace_version_files(current, matched_files, new_files), "replace"
        )

    def overwrite(self, rows: DataFrame, **options: str | int) -> None:
        current = self.version()
        new_files, _ = self._write(self._clustered(self.conform(rows)), **options)
        self._commit(replace(current, files=new_files), "overwrite")

    def merge(
        self, source: StagedResult, rule: MergeRule, **options: str | int
    ) -> MergeCounts:
        """Look up the source keys and rewrite only the files that contain a match.

        With a small source, neither step shuffles target rows. A large source is shuffled once
        for both updates and inserts, unless hot keys require salting.
        """
        current = self.version()
        cluster_values = get_exact_sketch_values(
            source.metrics.get("tally"), source.n_rows
        )
        target_df = self._read(current.files).where(
            self.near(source.rows, rule.keys, cluster_values)
        )
        file_name = col("_metadata.file_name") if current.files else lit("")
        keys_df = target_df.select(*map(quoted, rule.keys), file_name.alias("_file"))
        with stage(
            get_matched_target_rows(keys_df, source, rule), names=collect_set("_file")
        ) as matches:
            matched_files = _resolve_file_paths(current, matches.metrics["names"])
            both_joins_shuffle = (
                rule.inserts and not source.is_small and not matches.is_small
            )
            rule = replace(rule, joins_all_records=both_joins_shuffle)
            updated_df = apply_updates(self._read(matched_files), source, rule)
            matched_df = broadcast(matches.rows) if matches.is_small else matches.rows
            if source.is_small and not matches.is_small:
                # Only the small-source lookup can return duplicate target keys.
                matched_df = matched_df.distinct()
            inserts_df = build_insert_rows(
                exclude_existing_keys(matched_df, source, rule), rule, self.schema
            )
            if source.is_small:
                merged_df, observation = observe_merge_counts(
                    updated_df.union(self._clustered(inserts_df))
                )
            else:
                merged_df, observation = observe_merge_counts(
                    self._clustered(updated_df.union(inserts_df))
                )
            new_files, _ = self._write(merged_df, **options)
        self._commit(_replace_version_files(current, matched_files, new_files), "merge")
        return MergeCounts(**observation.get)

    def gather(self, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the small files left by repeated appends into fewer, larger files.

        Rows are unchanged unless ``combine`` reduces them to a smaller, equivalent set.
        """
        current = self.version()
        small_files = self._files_holding(
            current, col("_metadata.file_size") < _SMALL_FILE_BYTES
        )
        if len(small_files) > 1:
            df = (
                combine(self._read(small_files)) if combine else self._read(small_files)
            )
            new_files, _ = self._write(self._clustered(df.hint("rebalance")))
            self._publish(
                _replace_version_files(current, small_files, new_files),
                "gather",
                after=current,
            )

    def rollback(self, number: int | None = None) -> None:
        """Restore the given version. By default, revert the latest change not yet rolled back."""
        current = self.version()
        if number is None and current.previous is None:
            raise ValueError(f"{self.name} has no change left to undo")
        restored = self.version(current.previous if number is None else number)
        self._publish(restored, "rollback", after=current)

    @contextmanager
    def transaction(self, operation: str) -> Iterator[dict[str, Any]]:
        """Commit all writes in the block as a single version, or none if the block raises.

        Yields the table's ``progress`` dict. Changes to it are committed in the same version, so a
        restarted job knows exactly what it has already applied.
        """
        if self._pending:
            raise RuntimeError(f"{self.name} is already in a transaction")
        self._pending = self.version()
        try:
            yield self._pending.progress
            new_version = self._pending
        finally:
            self._pending = None
        self._commit(new_version, operation)

    def _add_columns(self, new_columns: Sequence[StructField]) -> None:
        new_schema = StructType([*self.schema, *new_columns]).jsonValue()
        self._commit(replace(self.version(), schema=new_schema), "add columns")

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).limit(0).to(self.schema)
        full_paths = (path if ":" in path else f"{self.name}/{path}" for path in paths)
        return self.spark.read.schema(self.schema).parquet(*full_paths)

    def _files_holding(self, version: Version, condition: Column) -> list[str]:
        if not version.files:
            return []
        file_names_df = (
            self._read(version.files).where(condition).select("_metadata.file_name")
        )
        return _resolve_file_paths(
            version, (name for (name,) in file_names_df.distinct().collect())
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return cluster_rows(rows, self.cluster_by) if self.cluster_by else rows

    def _write(self, rows: DataFrame, **options: str | int) -> tuple[list[str], int]:
        """Write the rows to new data files and return their relative paths and the row count."""
        folder = files.UniqueFolder(self.spark, f"{self.name}/data", "write")
        observed_df, observation = observe_row_count(rows)
        with folder.removed_on_error():
            observed_df.write.options(**options).parquet(folder.path)
        if not (n_rows := observation.get["n_rows"]):
            folder.remove()
            return [], 0
        file_names = files.list_names(self.spark, folder.path, prefix="part-")
        return [f"data/{folder.name}/{name}" for name in file_names], n_rows

    def _commit(self, version: Version, operation: str) -> None:
        if self._pending:
            self._pending = version
        else:
            self._publish(
                replace(version, previous=version.number), operation, after=version
            )

    def _publish(self, version: Version, operation: str, after: Version) -> None:
        new_version = replace(version, number=after.number + 1, operation=operation)
        self._notes.publish(new_version.number, asdict(new_version))


def _open_version_log(spark: SparkSession, path: str) -> MetadataLog:
    return MetadataLog(spark, f"{path.rstrip('/')}/versions")


def _resolve_file_paths(version: Version, file_names: Iterable[str]) -> list[str]:
    decoded_names = set(map(unquote, file_names))
    return [path for path in version.files if path.rpartition("/")[2] in decoded_names]


def _replace_version_files(
    version: Version, old_files: Collection[str], new_files: Sequence[str]
) -> Version:
    return replace(
        version, files=sorted({*version.files, *new_files}.difference(old_files))
    )
