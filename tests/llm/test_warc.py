"""Test WARC formatting, reproducibility, size-based rollover, atomic commits and round trips."""

import gzip
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerlake.errors import CommitConflictError
from ledgerlake.llm import warc
from ledgerlake.llm.warc import WarcLayout, read_warc, restore_pages, write_warc
from ledgerlake.llm.warc_records import page_record, read_records
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = WarcLayout(max_file_bytes=10_000, min_shard_bytes=60_000)


def read_archive_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    """Generate pages, a third of which share a payload. One mimics a WARC record boundary."""
    rng = Random(16)
    shared_body = random_text(rng, 50)
    bodies = [random_text(rng, 50) if i % 3 else shared_body for i in range(300)]
    rows = [
        (page_id, f"http://a.example/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        (300, None, "é\r\n\r\nWARC/1.1\r\n"),
        (None, "http://é.example/", shared_body),
    ]
    return [*rows, rows[0], rows[1], (301, "", random_text(rng, 30_000)), (302, "", "")]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("an archive")
    write_warc(
        frame(spark, PAGES_SCHEMA, pages).repartition(5), str(folder), SMALL_LAYOUT
    )
    return folder


def test_pages_round_trip_and_payloads_are_deduplicated(spark, pages, archive):
    records_df = read_warc(spark, str(archive))
    assert_same_rows(restore_pages(records_df), pages)
    assert records_df.where("record_type = 'response'").count() == len(
        {row[2] for row in pages}
    )


def test_files_are_sorted_rolled_by_size_and_match_manifest(spark, archive):
    files = read_archive_files(archive)
    manifest = warc.read_manifest(spark, str(archive)).collect()
    entries = {row.file_name: (row.n_bytes, row.sha256) for row in manifest}
    assert entries == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }
    assert all(
        row.n_bytes <= SMALL_LAYOUT.max_file_bytes or row.n_pages == 1
        for row in manifest
    )
    assert 3 <= len({name.split("-")[1] for name in files}) < len(files)
    ids = [
        page.page_id
        for name in files
        for page in read_records(gzip.open(archive / name))
    ]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    warcinfo_header = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(data).startswith(warcinfo_header) for data in files.values()
    )
    assert not list(archive.glob(".*.open"))


def test_output_is_independent_of_row_order_and_partitioning(
    cluster_like, pages, archive, tmp_path
):
    write_warc(
        frame(cluster_like, PAGES_SCHEMA, pages[::-1]), str(tmp_path), SMALL_LAYOUT
    )
    assert read_archive_files(tmp_path) == read_archive_files(archive)


def test_committed_archive_cannot_be_overwritten(spark, pages, archive):
    with pytest.raises(CommitConflictError):
        write_warc(frame(spark, PAGES_SCHEMA, pages[:1]), str(archive))


def test_failed_write_commits_nothing_and_can_be_retried(
    spark, pages, tmp_path, monkeypatch
):
    def failing_page_record(capture, *args):
        if capture.page_id == 150:
            raise OSError("made up")
        return page_record(capture, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(warc, "page_record", failing_page_record)
        write_warc(
            frame(spark, PAGES_SCHEMA, pages),
            str(tmp_path),
            WarcLayout(max_file_bytes=10_000),
        )
    assert read_archive_files(tmp_path) and not list(tmp_path.glob(".*.open"))
    assert not (tmp_path / "archive.json").exists()
    manifest_df = write_warc(
        frame(spark, PAGES_SCHEMA, pages[:100]), str(tmp_path), SMALL_LAYOUT
    )
    assert manifest_df.agg(F.sum("n_pages")).first()[0] == 100
    assert read_warc(spark, str(tmp_path)).count() == 100


def test_detects_corrupted_payload(spark, tmp_path):
    write_warc(
        frame(spark, PAGES_SCHEMA, [(1, "http://a.example/ x\r\n", "original")]),
        str(tmp_path),
    )
    assert read_warc(spark, str(tmp_path)).first().url == "http://a.example/%20x%0D%0A"
    ((name, data),) = read_archive_files(tmp_path).items()
    # Simulate payload corruption.
    corrupted = gzip.decompress(data).replace(b"original", b"tampered")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()
