"""Helpers for running vectorized code in Spark tasks, on chunks that fit in the CPU cache.

A chunk is about 1 MiB of whole rows, so a task's memory usage scales with its longest text rather
than its partition size. For the same reason, sessions without an Arrow batch byte limit are given
a limit of a few chunks; both the JVM and Python hold several copies of a batch.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, pa.Array | np.ndarray | list]
ChunkTransform = Callable[[pa.RecordBatch], Columns]

_CHUNK_BYTES = 1 << 20
_VALUE_BYTES = 8
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch byte limit if it is unset, and return ``df`` unchanged.

    The setting must stay on the session because ``df`` is evaluated lazily.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 8 * _CHUNK_BYTES)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of a text or numeric list column."""
    for batch in batches:
        sizes = _estimate_byte_sizes(batch[by])
        chunk_ids = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def _estimate_byte_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _VALUE_BYTES * np.diff(column.offsets)
    return _VALUE_BYTES + pc.binary_length(column).fill_null(0).to_numpy()


def map_chunks(
    df: DataFrame, transform: ChunkTransform, ddl: str, by: str = "text"
) -> DataFrame:
    """Apply ``transform`` to each chunk. It may return any number of rows."""
    schema = _parse_arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(transform(chunk), schema=schema)
            for chunk in iter_chunks(batches, by)
        )

    return limit_arrow_batch_size(df).mapInArrow(process_partition, ddl)


def with_chunk_results(
    df: DataFrame, transform: ChunkTransform, ddl: str, *columns: Column | str
) -> DataFrame:
    """Add a ``found`` struct column by applying ``transform`` to ``text`` and other columns.

    ``transform`` must return one row per input row. Texts of similar length are chunked together,
    which benefits transforms that process them in lockstep.
    """
    schema = _parse_arrow_schema(ddl)

    @arrow_udf(ddl)
    def transform_udf(inputs: pa.Array) -> pa.Array:
        order = np.argsort(_estimate_byte_sizes(inputs.field("text")), kind="stable")
        batch = pa.RecordBatch.from_struct_array(inputs.take(order))
        results = [
            pa.record_batch(transform(chunk), schema=schema)
            for chunk in iter_chunks([batch])
        ]
        return pa.concat_batches(results).to_struct_array().take(np.argsort(order))

    # Mark the UDF as nondeterministic so that filter pushdown doesn't evaluate it twice.
    return limit_arrow_batch_size(df).withColumn(
        "found", transform_udf.asNondeterministic()(struct(*columns))
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    ddl: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``transform`` to each partition, streaming rows in and out as tuples."""
    schema = _parse_arrow_schema(ddl)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for chunk in iter_chunks(batches, by)
            for row in zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )
        )
        buffer, n_bytes = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            n_bytes += sum(
                len(v) if isinstance(v, bytes | str) else _VALUE_BYTES for v in row
            )
            if n_bytes >= _CHUNK_BYTES:
                yield to_record_batch(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return limit_arrow_batch_size(df).mapInArrow(process_partition, ddl)


def as_lists(
    values: pa.Array | np.ndarray | Columns, lengths: np.ndarray
) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths. Multiple columns become structs."""
    if isinstance(values, dict):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text, even if they aren't valid UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def _parse_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
