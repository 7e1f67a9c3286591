"""Materialization of intermediate results in the cluster's shared staging directory.

A staged result survives executor loss, truncates lineage, and has a measured size that
determines whether it can be broadcast in a join.
"""

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerlake.files import UniqueFolder
from ledgerlake.operators.lookup import Lookup, estimate_total_bytes
from ledgerlake.session import defaults

# Shuffle files upstream of a staged result are never read again, so clean them up immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_staging_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the staging directory."""
    return UniqueFolder(spark, get_staging_root(spark), label).path


@dataclass(frozen=True)
class StagedResult(Lookup):
    """Rows backed by staged files. When used as a context manager, deletes the files on exit."""

    n_rows: int
    metrics: dict[str, Any]
    folder: UniqueFolder

    def discard(self) -> None:
        """Remove the staged files; ``rows`` can't be read afterwards."""
        self.folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def stage(rows: DataFrame, **metrics: Column) -> StagedResult:
    """Write ``rows`` to the staging directory, computing aggregate ``metrics`` in the same pass."""
    spark = rows.sparkSession
    folder = UniqueFolder(spark, get_staging_root(spark), "staged")
    observation = Observation()
    observed_df = rows.observe(
        observation,
        expr("count(*) AS n_rows"),
        estimate_total_bytes(rows.schema).alias("n_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    with folder.removed_on_error(), defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        observed_df.write.parquet(folder.path)
    metric_values = observation.get
    return StagedResult(
        rows=spark.read.schema(rows.schema).parquet(folder.path),
        n_rows=metric_values.pop("n_rows"),
        n_bytes=metric_values.pop("n_bytes"),
        metrics=metric_values,
        folder=folder,
    )


def read_staged_results(results: Sequence[StagedResult]) -> Lookup:
    """Read staged results that share a schema in a single scan."""
    first_df = results[0].rows
    df = first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder.path for result in results)
    )
    return Lookup(df, sum(result.n_bytes for result in results))
