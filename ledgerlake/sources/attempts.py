"""The load history log, with one row per attempt to load an interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.operators.time_ranges import TimeRanges

INTERVAL_COLUMNS = ["interval_start", "interval_end"]


def get_successful_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempts that fully loaded their interval."""
    return attempts.where("outcome = 'ok'")


class LoadHistory(TimeRanges):
    """Successfully loaded intervals, used to check which feed rows could have been fetched."""

    def __init__(self, attempts: DataFrame):
        latest = (
            get_successful_attempts(attempts)
            .groupBy(INTERVAL_COLUMNS)
            .agg(F.max("started_ts").alias("started_ts"))
        )
        super().__init__(latest, *INTERVAL_COLUMNS)

    def covered(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``event_ts`` falls within a loaded interval."""
        return self.join(df, "event_ts", "left_semi")

    def not_covered(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``event_ts`` is null or outside every loaded interval."""
        return self.join(df, "event_ts", "left_anti")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows that are not covered, or arrived after every covering load had started."""
        arrived_on_time = col("received_ts") <= col("started_ts")
        return self.join(df, "event_ts", "left_anti", also=arrived_on_time)
