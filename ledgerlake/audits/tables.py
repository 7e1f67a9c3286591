"""Audit a write by comparing table snapshots from before and after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.functions.names import quoted


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows that differ between two snapshots, with the signed count change in ``n_added``.

    Both are counted in one aggregation, so nulls compare as equal and hot keys don't cause skew.
    """
    deltas = after.withColumn("n_added", lit(1)).union(
        before.withColumn("n_added", lit(-1))
    )
    grouped = deltas.groupBy(*map(quoted, after.columns))
    return grouped.agg(F.sum("n_added").alias("n_added")).where("n_added != 0")


def summarize_written_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the total row count, new file count and maximum rows per new file."""
    old_files = _count_rows_per_file(before).selectExpr("file", "true AS is_old")
    return (
        _count_rows_per_file(after)
        .join(old_files, "file", "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "count_if(is_old IS NULL) AS n_files",
            "coalesce(max(count) FILTER (WHERE is_old IS NULL), 0) AS max_file_rows",
        )
    )


def _count_rows_per_file(snapshot: DataFrame) -> DataFrame:
    file_path = col("_metadata.file_path") if snapshot.inputFiles() else lit("")
    return snapshot.groupBy(file_path.alias("file")).count()
