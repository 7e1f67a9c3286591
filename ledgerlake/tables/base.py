"""Abstract interface for the tables that jobs write to."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from ledgerlake.operators.merge import ACTION_COLUMN, MergeRule
from ledgerlake.operators.ranges import RANGE_FILTER_TYPES, build_range_filter
from ledgerlake.staging import StagedResult


class MergeCounts(NamedTuple):
    """Number of target rows updated and source rows inserted by a merge."""

    n_updated: int
    n_inserted: int


class Table(ABC):
    """A persistent table with a declared schema. A failed write leaves the table unchanged.

    ``options`` are Spark writer options for the table's format, such as ``compression``.

    Attributes:
        cluster_by: Optional column by which the rows are sorted or partitioned.
    """

    spark: SparkSession
    name: str
    schema: StructType
    cluster_by: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def near(
        self, rows: DataFrame, keys: Sequence[str], cluster_values: set | None = None
    ) -> Column:
        """Build a data-skipping filter that retains every row matching ``rows`` on the keys.

        ``rows`` is not scanned if ``cluster_values`` supplies its ``cluster_by`` values from a
        precomputed sketch.
        """
        if not (range_keys := self._ranged(keys)):
            return lit(True)
        if self.cluster_by in range_keys:
            return build_range_filter(rows, self.cluster_by, cluster_values)
        return build_range_filter(rows, range_keys[0])

    def _ranged(self, keys: Sequence[str]) -> list[str]:
        return [
            key
            for key in keys
            if isinstance(self.schema[key].dataType, RANGE_FILTER_TYPES)
        ]

    def source_metrics(
        self, source_df: DataFrame, rule: MergeRule
    ) -> dict[str, Column]:
        """Return aggregates to collect while staging the source, saving ``merge`` an extra scan."""
        return {}

    def read_near(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read all rows matching ``rows`` on the keys, pruning other rows where practical."""
        return self.read().where(self.near(rows, keys))

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.read().isEmpty()

    @abstractmethod
    def append(self, rows: DataFrame, **options: str | int) -> int:
        """Append the rows and return the number written."""

    @abstractmethod
    def has_run(self, run_id: str) -> bool:
        """Return whether the table metadata records the run as appended."""

    @abstractmethod
    def append_run(self, run_id: str, rows: DataFrame, **options: str | int) -> int:
        """Like ``append``, but also record the run ID in the table metadata."""

    @abstractmethod
    def replace_where(
        self, condition: Column, rows: DataFrame, grouped: bool = False
    ) -> None:
        """Replace the existing rows that satisfy the condition with ``rows``.

        Set ``grouped`` to skip the shuffle when the rows are already grouped by ``cluster_by``.
        """

    @abstractmethod
    def overwrite(self, rows: DataFrame, **options: str | int) -> None:
        """Replace the table's contents with ``rows`` once they are fully written.

        ``rows`` may be derived from this table.
        """

    @abstractmethod
    def merge(
        self, source: StagedResult, rule: MergeRule, **options: str | int
    ) -> MergeCounts:
        """Merge the source into the table. The source must have at most one row per key."""

    def add_columns(self, columns: Sequence[StructField]) -> None:
        """Add any missing columns without rewriting files. Existing rows read them as null."""
        self.schema = self.read().schema
        if new_columns := [
            column for column in columns if column.name not in self.schema.names
        ]:
            self._add_columns(new_columns)
            self.schema = self.read().schema

    @abstractmethod
    def _add_columns(self, new_columns: Sequence[StructField]) -> None:
        """Add the columns to the table schema."""

    def check_columns(self, names: Sequence[str]) -> None:
        """Reject columns that are not in the schema (case-sensitive) to avoid silent data loss."""
        if unknown_columns := [name for name in names if name not in self.schema.names]:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")

    def with_declared_types(self, rows: DataFrame) -> DataFrame:
        """Cast columns in the table schema to their declared types, leaving others unchanged."""
        fields_by_name = {column.name: column for column in self.schema}
        return rows.to(
            StructType(
                [fields_by_name.get(column.name, column) for column in rows.schema]
            )
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align columns to the table schema by name and cast them. Missing columns become null."""
        self.check_columns(rows.columns)
        return rows.to(self.schema)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation whose ``n_rows`` is available after they are written.

    Call this as the last step before a write. Upstream of a shuffle, the metric would be lost for
    empty input, and would overcount if tasks were retried after an executor loss.
    """
    observation = Observation()
    return rows.observe(observation, expr("count(*) AS n_rows")), observation


def observe_merge_counts(merged_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the rows without the action column, and an observation of the ``MergeCounts`` fields.

    The caveats of ``observe_row_count`` also apply here.
    """
    observation = Observation()
    observed_df = merged_df.observe(
        observation,
        expr(f"count_if({ACTION_COLUMN} = 'update') AS n_updated"),
        expr(f"count_if({ACTION_COLUMN} = 'insert') AS n_inserted"),
    )
    return observed_df.drop(ACTION_COLUMN), observation
