"""Catalog tables that can be looked up by name across runs, even without an external metastore.

Spark's in-memory catalog loses its tables when the process exits. Parquet tables created here
therefore persist their catalog entries in the warehouse so that later runs can re-register them::

    <warehouse>/<schema>.db/<table>/*.parquet
    <warehouse>/_tables/<schema>.<table>/<number>.json
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ledgerlake import files
from ledgerlake.functions.names import quote_qualified_name, text_literal
from ledgerlake.tables.catalog import ENTRY_PROPERTY, CatalogTable, ParquetCatalogTable
from ledgerlake.tables.notes import MetadataLog


class Warehouse:
    """Finds and creates tables by name in ``folder``, by default ``spark.sql.warehouse.dir``.

    Tables of other catalogs and formats are left to their catalog. So are all tables, unless a
    folder is given, if the session has a metastore.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self._folder = files.qualify_path(
            spark, folder or spark.conf.get("spark.sql.warehouse.dir")
        )
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        is_session_catalog = spark.catalog.currentCatalog() == "spark_catalog"
        self._keeps_entries = is_session_catalog and (
            is_in_memory or folder is not None
        )

    def table(
        self,
        name: str,
        schema: StructType,
        adopt: str | None = None,
        partition_by: str | None = None,
        table_format: str = "parquet",
    ) -> CatalogTable:
        """Get or create the named table. A new table uses any files at ``adopt`` as its data."""
        if "." not in name:
            name = f"{self.spark.catalog.currentDatabase()}.{name}"
        self.create_schema(name.rpartition(".")[0])
        persist_entry = (
            self._keeps_entries and table_format == "parquet" and name.count(".") == 1
        )
        if not persist_entry or self.spark.catalog.tableExists(
            quote_qualified_name(name)
        ):
            return CatalogTable.create(
                self.spark, name, schema, adopt, partition_by, table_format
            )
        entry_log = self._entries(name)
        if not self._is_stored(entry_log):
            location = adopt or self._new_location(name, is_reused=bool(entry_log))
            entry = {
                "schema": schema.jsonValue(),
                "location": files.qualify_path(self.spark, location),
                "partition_by": partition_by,
                "moved_partitions": {},
                "properties": {ENTRY_PROPERTY: self._entry_folder(name).encode().hex()},
            }
            entry_log.publish(len(entry_log), entry)
        return ParquetCatalogTable.register(self.spark, name, entry_log.latest())

    def create_schema(self, schema: str) -> None:
        """Create the schema if it does not exist."""
        location_clause = (
            f"LOCATION {text_literal(f'{self._folder}/{schema.lower()}.db')}"
        )
        needs_location = self._keeps_entries and "." not in schema
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)} {location_clause * needs_location}"
        )

    def register_all(self) -> None:
        """Register all tables persisted by earlier runs in the session catalog."""
        for name in self._names():
            if self._is_stored(entry_log := self._entries(name)):
                self.table(name, StructType.fromJson(entry_log.latest()["schema"]))

    def drop_schema(self, schema: str) -> None:
        """Drop the schema and its tables, writing tombstones so later runs don't restore them."""
        self.spark.sql(f"DROP SCHEMA IF EXISTS {quote_qualified_name(schema)} CASCADE")
        for name in self._names(prefix=f"{schema.lower()}."):
            entry_log = self._entries(name)
            entry_log.publish(len(entry_log), {})

    def _new_location(self, name: str, is_reused: bool) -> str:
        """Create the table folder and return its path.

        Uses Spark's default location unless the name is reused. A dropped table may have left
        files there, so a reused name gets a unique folder instead.
        """
        location = f"{self._folder}/{name.lower().replace('.', '.db/')}"
        if is_reused:
            location = files.UniqueFolder(self.spark, *location.rsplit("/", 1)).path
        files.make_folder(self.spark, location)
        return location

    def _names(self, prefix: str = "") -> list[str]:
        folder = f"{self._folder}/_tables"
        if not self._keeps_entries or not files.exists(self.spark, folder):
            return []
        return files.list_names(self.spark, folder, prefix)

    def _entry_folder(self, name: str) -> str:
        return f"{self._folder}/_tables/{name.lower()}"

    def _entries(self, name: str) -> MetadataLog:
        return MetadataLog(self.spark, self._entry_folder(name))

    def _is_stored(self, entry_log: MetadataLog) -> bool:
        entry = entry_log.latest()
        return bool(entry) and files.exists(self.spark, entry["location"])
