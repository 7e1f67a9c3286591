"""The quarantine schema that all sources use for rejected inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampNTZType

from ledgerlake.schema import columns

REJECTS_SCHEMA = StructType(
    columns(
        source=StringType(),
        source_id=StringType(),
        received_ts=TimestampNTZType(),
        reason=StringType(),
        bad_fields=ArrayType(StringType()),
        content=StringType(),
    )
)


def as_rejects(
    df: DataFrame,
    source: str,
    *,
    source_id: Column,
    received_ts: Column,
    reason: Column,
    bad_fields: Column,
    content: Column,
) -> DataFrame:
    """Project each row onto ``REJECTS_SCHEMA``.

    ``source_id`` identifies the record, file or message in its source. ``content`` holds the raw
    input so that it can be fixed and resubmitted.
    """
    values = (lit(source), source_id, received_ts, reason, bad_fields, content)
    pairs = zip(values, REJECTS_SCHEMA, strict=True)
    return df.select(
        *(value.cast(field.dataType).alias(field.name) for value, field in pairs)
    )
