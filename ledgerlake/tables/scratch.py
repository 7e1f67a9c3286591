"""Temporary tables in the shared staging folder, for running jobs without modifying real tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.functions.names import text_literal
from ledgerlake.schema import TRANSACTIONS_SCHEMA
from ledgerlake.sources.datasets import dataset_path
from ledgerlake.sources.rejects import REJECTS_SCHEMA
from ledgerlake.staging import new_staging_path
from ledgerlake.tables.catalog import CatalogTable
from ledgerlake.tables.versioned import VersionedTable

SCRATCH_SCHEMA = "ledgerlake_scratch"


def create_empty_table(
    spark: SparkSession, schema: StructType, cluster_by: str | None = None
) -> VersionedTable:
    """Create an empty versioned table."""
    return VersionedTable.create(
        spark, new_staging_path(spark, "table"), schema, cluster_by
    )


def create_table_from_rows(rows: DataFrame) -> VersionedTable:
    """Create a versioned table containing the given rows."""
    table = create_empty_table(rows.sparkSession, rows.schema)
    table.append(rows)
    return table


def create_lake_table(
    spark: SparkSession, data_dir: str, schema: StructType = TRANSACTIONS_SCHEMA
) -> VersionedTable:
    """Create a table over the lake transactions in ``data_dir`` without copying any data."""
    lake_path = dataset_path(data_dir, "lake_transactions")
    return VersionedTable.create(
        spark, new_staging_path(spark, "lake"), schema, "step", adopt=lake_path
    )


def create_quarantine_table(spark: SparkSession) -> VersionedTable:
    """Create an empty table for rejected records."""
    return create_empty_table(spark, REJECTS_SCHEMA, "received_ts")


def create_catalog_table(
    spark: SparkSession,
    prefix: str,
    schema: StructType,
    partition_by: str | None = None,
) -> CatalogTable:
    """Create an empty, uniquely named table in the session catalog."""
    location = text_literal(new_staging_path(spark, "schema"))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCRATCH_SCHEMA} LOCATION {location}")
    name = f"{SCRATCH_SCHEMA}.{prefix}_{uuid4().hex}"
    return CatalogTable.create(
        spark, name, schema, new_staging_path(spark, prefix), partition_by
    )
