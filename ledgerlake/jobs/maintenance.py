"""Schema setup and table compaction for the lake."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from ledgerlake.functions.names import quoted, quote_qualified_name
from ledgerlake.plans.batches import MAX_BATCH_ROWS
from ledgerlake.schema import TRANSACTIONS_SCHEMA
from ledgerlake.tables import CatalogTable, Table, Warehouse

MONITOR_SCHEMA = "monitor"


def compact(
    table: Table, rows_per_file: int = MAX_BATCH_ROWS, compression: str = "gzip"
) -> None:
    """Rewrite a table, deduplicating on all columns but ``created_ts`` and keeping the earliest."""
    df = table.read()
    if "created_ts" in df.columns:
        grouped = df.groupBy(*map(quoted, df.drop("created_ts").columns))
        deduplicated = grouped.agg(F.min("created_ts").alias("created_ts"))
    else:
        deduplicated = df.distinct()
    table.overwrite(
        deduplicated, maxRecordsPerFile=rows_per_file, compression=compression
    )


def list_schemas(spark: SparkSession, catalog: str = "") -> list[str]:
    """Return the schema names in a catalog, defaulting to the current catalog."""
    schemas_df = spark.sql(
        f"SHOW SCHEMAS IN {quote_qualified_name(catalog)}"
        if catalog
        else "SHOW SCHEMAS"
    )
    return [name for (name,) in schemas_df.collect()]


def reset_schema(
    warehouse: Warehouse, schema: str = MONITOR_SCHEMA, table_format: str = "parquet"
) -> CatalogTable:
    """Drop the schema and all its tables, then recreate it with an empty ``transactions`` table."""
    warehouse.drop_schema(schema)
    warehouse.create_schema(schema)
    catalog, _, name = schema.rpartition(".")
    if name.lower() not in map(str.lower, list_schemas(warehouse.spark, catalog)):
        raise RuntimeError(f"the catalog doesn't list the new schema {schema}")
    return warehouse.table(
        f"{schema}.transactions", TRANSACTIONS_SCHEMA, table_format=table_format
    )


def describe_schema(spark: SparkSession, schema: str = MONITOR_SCHEMA) -> DataFrame:
    """Return one row per column of each table in the schema, with the table's ``n_rows``."""
    tables = (
        spark.sql(f"SHOW TABLES IN {quote_qualified_name(schema)}")
        .where("NOT isTemporary")
        .collect()
    )
    if not tables:
        raise ValueError(f"the schema {schema} has no tables")
    descriptions = (
        _describe_table(
            spark.table(quote_qualified_name(f"{schema}.{row.tableName}")),
            row.tableName,
        )
        for row in tables
    )
    return reduce(DataFrame.union, descriptions)


def _describe_table(df: DataFrame, table_name: str) -> DataFrame:
    column_structs = (
        struct(
            lit(position).alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.nullable).alias("nullable"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(count("*").alias("n_rows")).select(
        lit(table_name).alias("table_name"), inline(array(*column_structs)), "n_rows"
    )
