"""Tables in a Spark catalog, which any SQL engine on the same catalog can query by name."""

import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from hashlib import sha256
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from ledgerlake import files
from ledgerlake.functions.names import quoted, quote_qualified_name, text_literal
from ledgerlake.operators.merge import (
    MergeRule,
    join_target_and_source,
    merge_rows,
    get_unmatched_source_rows,
)
from ledgerlake.staging import StagedResult
from ledgerlake.tables.base import (
    MergeCounts,
    Table,
    observe_merge_counts,
    observe_row_count,
)
from ledgerlake.tables.notes import MetadataLog

TABLE_FORMATS = ("parquet", "iceberg", "delta")
# Optional property naming the folder where a Parquet table persists its catalog entry. The path
# is hex-encoded because Spark redacts any value containing a word such as "url" or "token".
ENTRY_PROPERTY = "ledgerlake.entry"
_UNPARTITIONED_KEY = ""


class CatalogTable(Table):
    """A table whose format natively supports row-level operations, such as Iceberg or Delta.

    Use ``open`` or ``create`` to get an instance. Both also handle plain Parquet tables.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._sql_name = quote_qualified_name(name)
        self.schema = self.read().schema

    @staticmethod
    def open(spark: SparkSession, name: str) -> "CatalogTable":
        """Open an existing table by name."""
        is_parquet = (
            _describe_table(spark, name).get("Provider", "").lower() == "parquet"
        )
        return (ParquetCatalogTable if is_parquet else CatalogTable)(spark, name)

    @staticmethod
    def create(
        spark: SparkSession,
        name: str,
        schema: StructType,
        location: str | None = None,
        partition_by: str | None = None,
        table_format: str = "parquet",
        properties: Mapping[str, str] | None = None,
    ) -> "CatalogTable":
        """Open the table, creating it if needed. Existing files at ``location`` become its data."""
        if table_format not in TABLE_FORMATS:
            raise ValueError(f"unknown table format {table_format!r}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(name)} ({schema.toNullable().toDDL()})"
            + f" USING {table_format}"
            + (f" PARTITIONED BY ({quoted(partition_by)})" if partition_by else "")
            + (
                f" LOCATION {text_literal(files.qualify_path(spark, location))}"
                if location
                else ""
            )
            + (f" TBLPROPERTIES ({_properties_sql(properties)})" if properties else "")
        )
        return CatalogTable.open(spark, name)

    def read(self) -> DataFrame:
        return self.spark.table(self._sql_name)

    def append(self, rows: DataFrame, **options: str | int) -> int:
        observed_df, observation = observe_row_count(self.conform(rows))
        observed_df.writeTo(self._sql_name).options(**options).append()
        return observation.get["n_rows"]

    def has_run(self, run_id: str) -> bool:
        return _run_property_key(run_id) in self._properties()

    def append_run(self, run_id: str, rows: DataFrame, **options: str | int) -> int:
        """Append the rows, then record the run as a table property in a separate commit."""
        n_rows = self.append(rows, **options)
        self._alter(
            f"SET TBLPROPERTIES ({_properties_sql({_run_property_key(run_id): n_rows})})"
        )
        return n_rows

    def replace_where(
        self, condition: Column, rows: DataFrame, grouped: bool = False
    ) -> None:
        self.conform(rows).writeTo(self._sql_name).overwrite(condition)

    def overwrite(self, rows: DataFrame, **options: str | int) -> None:
        self.conform(rows).writeTo(self._sql_name).options(**options).overwrite(
            lit(True)
        )

    def merge(
        self, source: StagedResult, rule: MergeRule, **options: str | int
    ) -> MergeCounts:
        """Run a native merge. ``options`` are ignored because table properties set file sizes."""
        target_df = self.read_near(source.rows, rule.keys)
        counts = MergeCounts(
            n_updated=join_target_and_source(target_df, source, rule)
            .where(rule.may_update())
            .count(),
            n_inserted=(
                get_unmatched_source_rows(target_df, source, rule).count()
                if rule.inserts
                else 0
            ),
        )
        assignments = {
            quoted(name): col(f"source.{quoted(name)}") for name in source.rows.columns
        }
        writer = source.rows.alias("source").mergeInto(
            self._sql_name, rule.matches(target=self._sql_name)
        )
        if rule.set_columns:
            updates = {
                name: assignments[name] for name in map(quoted, rule.set_columns)
            }
            writer = writer.whenMatched(rule.may_update(target=self._sql_name)).update(
                updates
            )
        if rule.inserts:
            writer = writer.whenNotMatched().insert(assignments)
        writer.merge()
        return counts

    def _add_columns(self, new_columns: Sequence[StructField]) -> None:
        self._alter(f"ADD COLUMNS ({StructType(new_columns).toDDL()})")

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}").collect())

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {clause}")


class ParquetCatalogTable(CatalogTable):
    """A plain Parquet table with at most one partition column, which must not contain nulls.

    Updates write replacement data to a sibling folder and then change the location in the catalog.
    Partitions are swapped one at a time and rolled back if any swap fails. ``replace_where`` only
    supports conditions on the partition column. A merge rewrites the whole table, so large,
    frequently merged tables should use ``VersionedTable`` or a format with row-level operations.
    """

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        if "# Partition Information" in _describe_table(spark, name):
            self.cluster_by = self.schema[-1].name

    @classmethod
    def register(cls, spark: SparkSession, name: str, entry: Mapping[str, Any]) -> Self:
        """Register a table from its persisted catalog entry."""
        schema = StructType.fromJson(entry["schema"])
        location = entry["location"]
        table = cls.create(
            spark,
            name,
            schema,
            location,
            entry["partition_by"],
            properties=entry["properties"],
        )
        if table.cluster_by:
            table._add_partitions(
                table._partitions_in(location) | entry["moved_partitions"]
            )
        return table

    def append(self, rows: DataFrame, **options: str | int) -> int:
        observed_df, observation = observe_row_count(self._by_partition(rows))
        # Unlike insertInto, a SQL INSERT passes options through to the writer.
        target = (
            f"{self._sql_name} WITH ({_properties_sql(options)})"
            if options
            else self._sql_name
        )
        rows.sparkSession.sql(
            f"INSERT INTO {target} SELECT * FROM {{added}}", added=observed_df
        )
        # A streaming micro-batch uses its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self._sql_name)
        return observation.get["n_rows"]

    def has_run(self, run_id: str) -> bool:
        """Return whether the run is recorded, first finishing any interrupted move of its files."""
        folder_name = self._properties().get(_run_property_key(run_id))
        if folder_name and files.exists(
            self.spark, folder := f"{self._parent()}/{folder_name}"
        ):
            self._move_in(folder)
        return bool(folder_name)

    def append_run(self, run_id: str, rows: DataFrame, **options: str | int) -> int:
        """Stage the files, record their folder in a table property, then move them into place."""
        observed_df, observation = observe_row_count(self._by_partition(rows))
        folder = self._write_aside(observed_df, "run", **options)
        self._alter(
            f"SET TBLPROPERTIES ({_properties_sql({_run_property_key(run_id): folder.name})})"
        )
        self._move_in(folder.path)
        folder.remove()
        return observation.get["n_rows"]

    def replace_where(
        self, condition: Column, rows: DataFrame, grouped: bool = False
    ) -> None:
        if self.cluster_by:
            folder = self._write_aside(
                self.conform(rows) if grouped else self._by_partition(rows)
            )
            self._switch(folder.path, self._partitions(condition))
        else:
            retained_df = self.read().where(~condition.eqNullSafe(True))
            self.overwrite(retained_df.union(self.conform(rows)))

    def overwrite(self, rows: DataFrame, **options: str | int) -> None:
        folder = self._write_aside(self._by_partition(rows), **options)
        self._switch(
            folder.path, self._partitions() if self.cluster_by else {_UNPARTITIONED_KEY}
        )

    def merge(
        self, source: StagedResult, rule: MergeRule, **options: str | int
    ) -> MergeCounts:
        merged_df, observation = observe_merge_counts(
            merge_rows(self.read(), source, rule)
        )
        self.overwrite(merged_df, **options)
        return MergeCounts(**observation.get)

    def _add_columns(self, new_columns: Sequence[StructField]) -> None:
        super()._add_columns(new_columns)
        self._keep_entry()

    def _write_aside(
        self, rows: DataFrame, label: str = "", **options
    ) -> files.UniqueFolder:
        """Write the rows to a new sibling folder of the table location."""
        base_name = re.sub(r"-[0-9a-f]{32}$", "", self._location().rpartition("/")[2])
        folder = files.UniqueFolder(self.spark, self._parent(), label or base_name)
        with folder.removed_on_error():
            rows.write.options(**options).parquet(
                folder.path, partitionBy=self.cluster_by
            )
        return folder

    def _switch(self, folder: str, replaced_partitions: set[str]) -> None:
        """Point replaced partitions, even those now empty, and any new partitions at ``folder``."""
        new_partitions = {}
        if self.cluster_by:
            locations = self._partitions_in(folder)
            new_partitions = {
                name: locations[name] for name in locations.keys() - replaced_partitions
            }
            if self._existing(new_partitions):
                raise ValueError(
                    f"some new rows belong to partitions of {self.name} that stay"
                )
        moved_partitions = {
            name: f"{folder}/{name}".rstrip("/") for name in sorted(replaced_partitions)
        }
        with ExitStack() as rollback:
            for partition, location in moved_partitions.items():
                files.make_folder(self.spark, location)
                rollback.callback(self._point, partition, self._location(partition))
                self._point(partition, location)
            if new_partitions:
                rollback.callback(
                    self._alter,
                    f"DROP IF EXISTS {', '.join(map(self._clause, new_partitions))}",
                )
                self._add_partitions(new_partitions)
            self._keep_entry(
                moved_partitions | new_partitions if self.cluster_by else ()
            )
            rollback.pop_all()

    def _move_in(self, folder: str) -> None:
        """Move the staged files of a run already recorded in the catalog into the table."""
        self._keep_entry()
        partitions = (
            self._partitions_in(folder)
            if self.cluster_by
            else {_UNPARTITIONED_KEY: folder}
        )
        if self.cluster_by and (
            new_partitions := partitions.keys() - self._existing(partitions)
        ):
            self._alter(f"ADD {' '.join(map(self._clause, new_partitions))}")
        for partition, location in partitions.items():
            files.move_files(
                self.spark, location, self._location(partition), prefix="part-"
            )
        self.spark.catalog.refreshTable(self._sql_name)

    def _keep_entry(self, moved_partitions: Mapping[str, str] | Iterable = ()) -> None:
        """Persist the current catalog entry if the table has ``ENTRY_PROPERTY`` set."""
        properties = self._properties()
        if ENTRY_PROPERTY in properties:
            entry_log = MetadataLog(
                self.spark, bytes.fromhex(properties[ENTRY_PROPERTY]).decode()
            )
            entry = entry_log.latest()
            entry["moved_partitions"].update(moved_partitions)
            schema = self.read().schema.jsonValue()
            entry.update(
                schema=schema, location=self._location(), properties=properties
            )
            entry_log.publish(len(entry_log), entry)

    def _partitions(self, condition: Column | None = None) -> set[str]:
        """Return the folder names of matching partitions, such as ``day=2024-03-01``."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").toDF(
            "_folder"
        )
        if condition is not None:
            decoded = expr(
                "url_decode(replace(substring_index(_folder, '=', -1), '+', '%2B'))"
            )
            value = decoded.cast(self.schema[self.cluster_by].dataType)
            partitions_df = partitions_df.withColumn(self.cluster_by, value).where(
                condition
            )
        return {row["_folder"] for row in partitions_df.collect()}

    def _existing(self, partitions: Iterable[str]) -> set[str]:
        in_list = ", ".join(map(text_literal, [_UNPARTITIONED_KEY, *partitions]))
        return self._partitions(expr(f"_folder IN ({in_list})"))

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, folder, prefix=f"{self.cluster_by}=")
        return {name: f"{folder}/{name}" for name in names}

    def _add_partitions(self, locations: Mapping[str, str]) -> None:
        partition_specs = " ".join(
            f"{self._clause(partition)} LOCATION {text_literal(location)}"
            for partition, location in locations.items()
        )
        if partition_specs:
            self._alter(f"ADD {partition_specs}")

    def _point(self, partition: str, location: str) -> None:
        self._alter(f"{self._clause(partition)} SET LOCATION {text_literal(location)}")

    def _location(self, partition: str = _UNPARTITIONED_KEY) -> str:
        return _describe_table(self.spark, self.name, self._clause(partition))[
            "Location"
        ]

    def _parent(self) -> str:
        return self._location().rpartition("/")[0]

    def _clause(self, partition: str) -> str:
        if partition == _UNPARTITIONED_KEY:
            return ""
        value = text_literal(unquote(partition.partition("=")[2]))
        return f"PARTITION ({quoted(self.cluster_by)} = {value})"

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        conformed_df = self.conform(rows)
        return (
            conformed_df.hint("rebalance", self.cluster_by)
            if self.cluster_by
            else conformed_df
        )


def _describe_table(
    spark: SparkSession, name: str, partition_spec: str = ""
) -> dict[str, str]:
    """Return catalog metadata as a dict. Partition values take precedence over table values."""
    metadata = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_qualified_name(name)} {partition_spec}"
    ).collect()
    return {
        row.col_name: row.data_type
        for row in (metadata[::-1] if partition_spec else metadata)
    }


def _properties_sql(values: Mapping[str, object]) -> str:
    return ", ".join(
        f"{text_literal(key)} = {text_literal(str(values[key]))}" for key in values
    )


def _run_property_key(run_id: str) -> str:
    return f"ledgerlake.run.{sha256(run_id.encode()).hexdigest()[:32]}"
