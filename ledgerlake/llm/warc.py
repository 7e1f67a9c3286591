"""Write pages to WARC archives and read them back.

Output is deterministic: the same rows produce byte-identical files regardless of partitioning.
Pages are range-partitioned by id, and each task rolls over to a new file when the compressed size
would exceed a limit. Files are written under a temporary name and renamed on completion, so tasks
are idempotent. An archive consists of the files in its manifest, which is committed atomically
through a small commit file.

Tasks access the folder through ``pyarrow.fs``: shared mounts, HDFS and the common object stores.
"""

import io
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from ledgerlake import files
from ledgerlake.errors import CommitConflictError
from ledgerlake.llm.batches import map_rows
from ledgerlake.llm.rows import array_literal, join_salted, text_or_empty
from ledgerlake.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    page_record,
    read_records,
)
from ledgerlake.staging import StagedResult, stage

_COMMIT_FILE = "archive.json"
_MANIFEST_SCHEMA = "file_name string, n_pages bigint, n_bytes bigint, sha256 string"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload binary, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, refers_to_record string"
)
_SORT_KEY_TYPE = "struct<page_id: bigint, tie: bigint>"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class WarcLayout:
    """Deduplication, sharding and compression options for a WARC archive.

    Attributes:
        min_revisit_bytes: Duplicate payloads at least this large are stored only for the first page.
        max_file_bytes: Maximum compressed file size. Only a single-page file may exceed it.
        min_shard_bytes, max_shards: Minimum uncompressed shard size and maximum shard count.
        compression_level: The gzip level. Each record is compressed as a separate gzip member.
        date: Capture timestamp written to every record.
    """

    min_revisit_bytes: int = 100
    max_file_bytes: int = 10**9
    min_shard_bytes: int = 8 << 20
    max_shards: int = 16_384
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Archive the ``page_id``, ``url`` and ``html`` of every row and return the manifest.

    A null ``html`` becomes an empty payload, and null ids and URLs round-trip as null. Among
    duplicate payloads, the page with the smallest id becomes the response record: nulls sort last,
    URLs break ties, and only the first of identical rows qualifies. Spaces and control characters
    in URLs are percent-encoded. Empty input produces an archive with no files. A folder can hold
    only one archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{_COMMIT_FILE}"):
        raise CommitConflictError(f"{folder} already holds an archive")
    files.make_folder(spark, folder)
    records_df = _prepare_records(pages)
    manifest_folder = files.UniqueFolder(spark, folder, "manifest")
    index = stage(records_df.drop("payload"), total=F.sum(_estimated_record_bytes()))
    with index, manifest_folder.removed_on_error():
        # A marker row precedes each page with a duplicate payload, so payloads shuffle only once.
        markers_df = _find_revisit_originals(index.rows, layout.min_revisit_bytes)
        bounds = _compute_shard_bounds(index, layout)
        sharded_df = (
            records_df.unionByName(markers_df, allowMissingColumns=True)
            .withColumn("shard", _shard(bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(_sort_key(), "capture", isnull("original"))
            .select("shard", "capture.*", "original", "payload")
        )
        write = partial(_write_shards, folder=folder, layout=layout)
        map_rows(sharded_df, write, _MANIFEST_SCHEMA, by="payload").write.json(
            manifest_folder.path
        )
        commit = json.dumps({"manifest": manifest_folder.name})
        if not files.write_text_atomically(spark, f"{folder}/{_COMMIT_FILE}", commit):
            raise CommitConflictError(
                f"another writer committed an archive to {folder} first"
            )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``n_pages``, ``n_bytes`` and ``sha256`` for each file in an archive."""
    commit = json.loads(files.read_text(spark, f"{folder}/{_COMMIT_FILE}"))
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{commit['manifest']}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archived page, with the fields of ``warc_records.Record``.

    Files are streamed, one per task. Reading fails on a corrupt record or a page count mismatch.
    """
    manifest_df = read_manifest(spark, folder).select("file_name", "n_pages")
    read = partial(_read_files, folder=files.qualify_path(spark, folder))
    return map_rows(
        manifest_df.repartition(max(1, manifest_df.count())),
        read,
        _RECORDS_SCHEMA,
        by="file_name",
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each record, with revisits resolved."""
    staged_df = stage(records_df).rows
    pages = staged_df.selectExpr(
        "page_id", "url", "coalesce(refers_to_record, record_id) AS stored"
    )
    responses_df = staged_df.where("record_type = 'response'")
    payloads_df = responses_df.selectExpr(
        "record_id AS stored", "string(payload) AS html"
    )
    return join_salted(pages, payloads_df, "stored").drop("stored")


def _prepare_records(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    capture = struct(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sha2(payload, 256).alias("digest"),
    )
    return pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        length(payload).alias("n_bytes"),
    )


def _estimated_record_bytes() -> Column:
    return col("n_bytes").cast("bigint") + _HEADER_BYTES


def _sort_key() -> Column:
    """Return the archive's sort key. The hash lets a skewed page id spread across shards."""
    return struct("capture.page_id", xxhash64("capture").alias("tie"))


def _find_revisit_originals(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each distinct ``capture`` with a duplicate payload to the ``original`` that stores it."""
    eligible_df = index_df.where(col("n_bytes") >= min_bytes).select(
        "capture", "capture.digest"
    )
    first_capture = F.min(
        struct(isnull("capture.page_id").alias("is_last"), "capture")
    ).capture
    originals_df = eligible_df.groupBy("digest").agg(
        first_capture.alias("original"), count("*").alias("n_pages")
    )
    duplicates_df = join_salted(
        eligible_df, originals_df.where("n_pages > 1"), "digest"
    )
    return duplicates_df.select("capture", "original").distinct()


def _compute_shard_bounds(index: StagedResult, layout: WarcLayout) -> list[dict]:
    """Compute the sort key boundaries that split the pages into shards of similar size.

    Boundaries come from a deterministic, hash-based sample of about 32 pages per shard, weighted
    by page size. Spark's range partitioner would sample different rows on each run.
    """
    target_bytes = max(
        layout.min_shard_bytes, (index.metrics["total"] or 0) // layout.max_shards
    )
    stride = max(1, target_bytes // _SAMPLES_PER_SHARD)
    sample_df = index.rows.where(
        pmod(xxhash64(_sort_key()), lit(stride)) < _estimated_record_bytes()
    )
    bytes_by_key = sample_df.groupBy(_sort_key().alias("position"))
    bytes_by_key = bytes_by_key.agg(
        F.sum(greatest(_estimated_record_bytes(), lit(stride)))
    ).orderBy("position")
    bounds, current_bytes = [], 0
    for sort_key, n_bytes in bytes_by_key.collect():
        if current_bytes >= target_bytes:
            bounds.append(sort_key.asDict())
            current_bytes = 0
        current_bytes += n_bytes
    return bounds


def _shard(bounds: list[dict]) -> Column:
    """Find a row's shard id by binary search: the number of bounds at or below its sort key."""
    bounds_col = array_literal(bounds, _SORT_KEY_TYPE)
    steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(n: Column, step: Column) -> Column:
        return when(get(bounds_col, n + step - 1) <= _sort_key(), n + step).otherwise(n)

    return aggregate(steps, lit(0), advance)


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


def _write_shards(
    rows: Iterable[tuple], folder: str, layout: WarcLayout
) -> Iterator[tuple]:
    compress = partial(zlib.compress, level=layout.compression_level, wbits=_GZIP_WBITS)
    for shard, shard_rows in groupby(rows, key=itemgetter(0)):
        members = map(compress, _serialize_pages(shard_rows, layout.date))
        member, file_index = next(members, None), 0
        while member:
            stem = f"pages-{shard:05}-{file_index:05}"
            warcinfo = compress(
                build_warcinfo_record(stem + sha256(member).hexdigest(), layout.date)
            )
            with _OpenFile(folder, stem, warcinfo) as file:
                while member and file.has_room(len(member), layout.max_file_bytes):
                    file.add_page(member)
                    member = next(members, None)
            yield file.manifest_row()
            file_index += 1


def _serialize_pages(rows: Iterable[tuple], date: str) -> Iterator[bytes]:
    for capture, capture_rows in groupby(rows, key=lambda row: Capture(*row[1:4])):
        original, copy_index = None, 0
        for *_, marker, payload in capture_rows:
            if marker:
                original = Capture(**marker)
                continue
            refers_to = None if (original, copy_index) == (capture, 0) else original
            yield page_record(capture, copy_index, payload, refers_to, date)
            copy_index += 1


class _OpenFile:
    """Writes to a per-attempt temporary file that is renamed on success and deleted on failure.

    The final name includes a content digest, so it can only collide with an identical file.
    """

    def __init__(self, folder: str, stem: str, warcinfo: bytes):
        self._file_system, self._folder = _file_system(folder)
        self._stem, self._digest = stem, sha256()
        self._n_pages = self._n_bytes = 0
        self._draft = f"{self._folder}/.{stem}-{uuid4().hex}.open"
        self._stream = self._file_system.open_output_stream(self._draft, None, 1 << 20)
        self._write(warcinfo)

    def has_room(self, n_bytes: int, max_bytes: int) -> bool:
        return not self._n_pages or self._n_bytes + n_bytes <= max_bytes

    def add_page(self, member: bytes) -> None:
        self._write(member)
        self._n_pages += 1

    def manifest_row(self) -> tuple:
        digest = self._digest.hexdigest()
        return (
            f"{self._stem}-{digest[:16]}.warc.gz",
            self._n_pages,
            self._n_bytes,
            digest,
        )

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self._n_bytes += len(member)

    def __enter__(self) -> "_OpenFile":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type:
            self._file_system.delete_file(self._draft)
        else:
            self._file_system.move(
                self._draft, f"{self._folder}/{self.manifest_row()[0]}"
            )


def _read_files(manifest_rows: Iterable[tuple], folder: str) -> Iterator[tuple]:
    file_system, path = _file_system(folder)
    for file_name, n_expected in manifest_rows:
        n_pages = 0
        with file_system.open_input_stream(f"{path}/{file_name}", "gzip") as stream:
            for record in read_records(io.BufferedReader(stream, 1 << 20)):
                n_pages += 1
                yield record
        if n_pages != n_expected:
            raise ValueError(
                f"{file_name} holds {n_pages} pages instead of {n_expected}"
            )
