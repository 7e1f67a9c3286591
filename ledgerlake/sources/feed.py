"""The raw transaction feed: records with ten string fields, fetched by ``event_ts``."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import IntegerType

from ledgerlake.functions.coerce import convert
from ledgerlake.operators.shape import SchemaCaster
from ledgerlake.plans.intervals import TimeWindow
from ledgerlake.schema import FIELDS
from ledgerlake.sources.datasets import read_dataset
from ledgerlake.sources.rejects import as_rejects

RAW_FIELD_NAMES = tuple(field.raw_name for field in FIELDS)


class Feed:
    """Splits batch or streaming feed rows into typed records and rejects."""

    def __init__(self, raw_df: DataFrame):
        self.raw = raw_df

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the full feed from a data directory."""
        return cls(read_dataset(spark, data_dir, "txn_feed"))

    def within(self, window: TimeWindow) -> Self:
        """Filter to rows with ``event_ts`` in the window. The filter is pushed down to the scan."""
        return type(self)(self.raw.where(window.holds(col("event_ts"))))

    def where_step(self, condition: Column) -> Self:
        """Filter on the typed ``step``, so the other fields of excluded rows are never cast."""
        step = convert(col("step"), self.raw.schema["step"].dataType, IntegerType())
        typed_df = self.raw.withColumns({"_as_sent": col("step"), "step": step})
        filtered_df = typed_df.where(condition).withColumn("step", col("_as_sent"))
        return type(self)(filtered_df.drop("_as_sent"))

    def records(self, *extra_cols: str | Column) -> DataFrame:
        """Return ``extra_cols`` and the ten typed fields of each valid record."""
        return SchemaCaster(self.raw).good(*extra_cols)

    def by_sender(self, *extra_cols: str) -> DataFrame:
        """Return valid records plus ``event_ts``, dropping those with no sender or event time."""
        return self.records("event_ts", *extra_cols).dropna(
            subset=["event_ts", "origin_id"]
        )

    def bad_records(self) -> DataFrame:
        """Return ``record_no``, the raw fields and ``bad_fields`` of records that fail to cast."""
        return (
            SchemaCaster(self.raw)
            .bad()
            .select("record_no", *RAW_FIELD_NAMES, "bad_fields")
        )

    def rejects(self) -> DataFrame:
        """Return invalid records in the quarantine schema, with raw fields as a JSON object."""
        return as_rejects(
            SchemaCaster(self.raw).bad(),
            "feed",
            source_id=col("record_no"),
            received_ts=col("received_ts"),
            reason=lit("bad_value"),
            bad_fields=col("bad_fields"),
            content=to_json(struct(*RAW_FIELD_NAMES)),
        )
