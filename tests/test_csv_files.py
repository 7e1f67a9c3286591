"""Tests for reading CSV directories. All data, including malformed lines, is synthetic."""

import gzip
import logging

from pyspark.sql.functions import spark_partition_id

from ledgerlake.sources.csv_files import CsvFiles
from tests.helpers import assert_same_rows
from tests.plain_python import HEADER

HEADER_LINE = ",".join(HEADER)


def make_csv_line(step: object) -> str:
    return f"{step},PAYMENT,9.5,C1,10,0.5,M1,,0,0"


def record(step: int) -> tuple:
    return step, "PAYMENT", 9.5, "C1", 10.0, 0.5, "M1", None, 0.0, False


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    reordered_header = ["id", "step", *reversed(HEADER[1:-1]), "isFraud", "memo"]
    (tmp_path / "day").mkdir()
    (tmp_path / "plain.csv").write_text(
        f"{HEADER_LINE}\n{make_csv_line(1)}\n\n{make_csv_line(1)}"
    )
    (tmp_path / "windows.csv").write_bytes(
        f"\ufeff{HEADER_LINE}\r\n{make_csv_line(2)}\r\n".encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER_LINE}\n{make_csv_line(3)}".encode())
    )
    (tmp_path / "day" / "re ordered.csv").write_text(
        ",".join(reordered_header)
        + '\n7,"4",0,"",M1,0.5,10," C1 ",9.5,PAYMENT,0,"says ""a, b"""\n'
    )
    with CsvFiles.from_folder(spark, str(tmp_path)) as files:
        assert_same_rows(files.records(), map(record, [1, 1, 2, 3, 4]))


def test_reports_all_rejected_files_and_lines(spark, tmp_path, caplog):
    short_header = ",".join(HEADER[:-1])
    (tmp_path / "refused.csv").write_text(f"{short_header}\n{make_csv_line(1)}\n")
    (tmp_path / "dirty.csv").write_text(
        "\n".join(
            [
                HEADER_LINE,
                make_csv_line(1),
                "1,PAYMENT",
                make_csv_line(2) + ",more",
                make_csv_line("x"),
                HEADER_LINE,
            ]
        )
    )
    numeric_columns = [
        name for name in HEADER if name not in ("type", "nameOrig", "nameDest")
    ]
    with CsvFiles.from_folder(spark, str(tmp_path)) as files, caplog.at_level(
        logging.WARNING
    ):
        files.log_faults()
        assert_same_rows(
            files.shape().rejects().select("reason", "bad_fields", "content"),
            [
                ("refused_file", ["isFraud"], short_header),
                ("malformed_line", [], "1,PAYMENT"),
                ("malformed_line", [], make_csv_line(2) + ",more"),
                ("bad_value", ["step"], make_csv_line("x")),
                ("bad_value", numeric_columns, HEADER_LINE),
            ],
        )
    assert "refused 1 files and left out 2 malformed lines" in caplog.text


def test_splits_large_file_across_partitions(cluster_like, tmp_path):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_192)
    lines = [
        HEADER_LINE if step % 100 == 0 else make_csv_line(step) for step in range(2_000)
    ]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    with CsvFiles.from_folder(session, str(tmp_path)) as files:
        parsed = files.shape()
        assert_same_rows(
            parsed.records(), (record(step) for step in range(2_000) if step % 100)
        )
        assert parsed.rejects().count() == 19
        assert parsed.records().select(spark_partition_id()).distinct().count() > 5
