"""Read CSV files, parsing each according to its own header.

Spark's CSV reader applies one header to all files, but the input files vary in column order and
count. Files are therefore read as text lines, with large files split across tasks, and each line
is joined to its file's header. Multiline fields are not supported.
"""

import logging
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_replace, when

from ledgerlake.functions.csv_text import split_fields
from ledgerlake.operators.shape import SchemaCaster, with_column_evaluated_once
from ledgerlake.schema import FIELD_NAMES
from ledgerlake.sources.csv_headers import REQUIRED_COLUMNS, Headers
from ledgerlake.sources.shaped import LOADED, ParsedInputs

logger = logging.getLogger(__name__)

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add source file metadata to the output of Spark's batch or streaming text reader."""
    return lines.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start = 0 AS starts_file",
        "value AS line_text",
    )


class CsvFiles:
    """Parser that converts the lines of CSV files into typed records and rejects.

    A file with an invalid header is rejected entirely. Empty lines are skipped, and a line whose
    field count differs from its header's is malformed.

    As a context manager, it removes its staged headers on exit.
    """

    def __init__(self, lines: DataFrame, header_candidates: DataFrame | None = None):
        """Extract headers from ``header_candidates`` if given, which must contain every header."""
        self._lines = lines
        self._openings = header_candidates
        self._headers = Headers(
            lines if header_candidates is None else header_candidates
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read all files under ``folder`` recursively, using each path as the ``file_id``."""
        return cls.from_text_lines(
            with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
        )

    @classmethod
    def from_text_lines(cls, lines: DataFrame) -> Self:
        """Build from ``with_file_metadata`` output, which must still be in read order."""
        first_splits = lines.where("starts_file")
        position = {"position": monotonically_increasing_id()}
        return cls(lines.withColumns(position), first_splits.withColumns(position))

    @classmethod
    def from_archive(cls, lines: DataFrame) -> Self:
        """Build from archived rows of ``file_id``, ``line_no`` (1-based) and ``line_text``."""
        line_no = col("line_no")
        # Spark's text reader strips the byte-order mark, but archived lines still contain it.
        header = regexp_replace("line_text", _LEADING_BYTE_ORDER_MARK, "")
        text = (
            when(line_no > 1, col("line_text")).when(line_no == 1, header).otherwise("")
        )
        columns = {"starts_file": line_no == 1, "position": line_no, "line_text": text}
        return cls(lines.withColumns(columns))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._headers.discard()

    def column_range(self) -> DataFrame:
        """Return ``field_names`` and ``field_values`` for each well-formed line of accepted files.

        Both arrays span the columns from ``step`` through ``isFraud``.
        """
        slice_args = "positions[0], element_at(positions, -1) - positions[0] + 1"
        return self._well_formed_lines().selectExpr(
            "file_id",
            f"slice(names, {slice_args}) AS field_names",
            f"transform(slice(fields, {slice_args}), text -> nullif(text, '')) AS field_values",
        )

    def records(self, *extra_columns: str | Column) -> DataFrame:
        """Return successfully cast records, plus any ``extra_columns`` such as ``file_id``."""
        return SchemaCaster(_with_raw_fields(self._well_formed_lines())).good(
            *extra_columns
        )

    def shape(self) -> ParsedInputs:
        """Parse the input and tag each row with its outcome.

        Each rejected file yields one 'refused_file' row. Data lines of accepted files are tagged
        as 'malformed_line', 'bad_value' or loaded.
        """
        rejected_files = self._headers.rows.where("NOT accepted").selectExpr(
            "file_id",
            "'refused_file' AS outcome",
            "header_text AS content",
            "missing_columns AS bad_fields",
        )
        parsed = self._typed_lines().unionByName(
            rejected_files, allowMissingColumns=True
        )
        return ParsedInputs(parsed, "csv", id_column="file_id")

    def log_faults(self) -> None:
        """Warn about rejected files and malformed lines, for reads without a quarantine table."""
        n_rejected_files = self._headers.n_refused
        n_malformed = self._data_lines().where("NOT is_well_formed").count()
        if n_rejected_files or n_malformed:
            logger.warning(
                "refused %d files and left out %d malformed lines",
                n_rejected_files,
                n_malformed,
            )

    def audit(self) -> DataFrame:
        """Return each file's header validation result and line counts by expected load outcome."""
        record_counts = (
            self._typed_lines().groupBy("file_id", "outcome", *FIELD_NAMES).count()
        )
        count_exprs = {
            "n_malformed": "sum(count) FILTER (WHERE outcome = 'malformed_line')",
            "n_rejected": "sum(count) FILTER (WHERE outcome = 'bad_value')",
            "n_duplicates": f"sum(count - 1) FILTER (WHERE outcome = '{LOADED}')",
            "n_distinct": f"count_if(outcome = '{LOADED}')",
        }
        file_counts = record_counts.groupBy("file_id").agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
        )
        headers = self._headers if self._openings is None else Headers(self._lines)
        validation_results = headers.rows.select(
            "file_id", "accepted", "missing_columns", "n_lines"
        )
        return validation_results.join(file_counts, "file_id", "left").fillna(
            0, list(count_exprs)
        )

    def _data_lines(self) -> DataFrame:
        lines = self._headers.data_lines(self._lines)
        lines = with_column_evaluated_once(
            lines, "fields", split_fields(col("line_text"))
        )
        return lines.withColumn("is_well_formed", F.expr("size(fields) = size(names)"))

    def _well_formed_lines(self) -> DataFrame:
        return self._data_lines().where("is_well_formed")

    def _typed_lines(self) -> DataFrame:
        lines = _with_raw_fields(self._data_lines())
        outcome = (
            when(~col("is_well_formed"), "malformed_line")
            .when(col("is_bad"), "bad_value")
            .otherwise(LOADED)
        )
        typed = SchemaCaster(lines).all("file_id", "is_well_formed", "line_text")
        return typed.select(
            "file_id",
            outcome.alias("outcome"),
            when(outcome != LOADED, col("line_text")).alias("content"),
            "bad_fields",
            *FIELD_NAMES,
        )


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add the required columns as strings, using null for empty fields and malformed lines."""
    field_exprs = (
        f"nullif(get(fields, IF(is_well_formed, positions[{index}] - 1, NULL)), '') AS {name}"
        for index, name in enumerate(REQUIRED_COLUMNS)
    )
    raw_struct = F.expr(f"struct({', '.join(field_exprs)})")
    return with_column_evaluated_once(lines, "raw", raw_struct).select(
        *lines.columns, "raw.*"
    )
