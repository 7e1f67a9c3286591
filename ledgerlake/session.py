"""SparkSession setup for jobs. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Time zone of the source timestamps and the job schedule.
LOCAL_ZONE = "Asia/Jerusalem"

_SETTINGS = {
    "spark.sql.session.timeZone": LOCAL_ZONE,
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session in the local time zone. Set master, memory and packages via spark-submit."""
    builder = SparkSession.builder.appName("ledgerlake")
    return builder.config(map={**_SETTINGS, **(extra_conf or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, default_conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for SQL settings that are not already set on the session."""
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
