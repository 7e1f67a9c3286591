"""Extract and validate each CSV file's header, and join it to the file's lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    desc,
    expr,
    lit,
    size,
    transform,
    when,
)

from ledgerlake.functions.csv_text import split_fields
from ledgerlake.schema import FIELDS
from ledgerlake.staging import stage

REQUIRED_COLUMNS = [field.header for field in FIELDS]
_LAYOUT_COLUMNS = ["header_text", "names", "positions", "accepted"]


class Headers:
    """CSV file headers and their validation results.

    A file is accepted if each required column occurs exactly once in its header, with ``step``
    first and ``isFraud`` last among the required columns.

    Attributes:
        rows: One row per ``file_id``, with ``header_text``, the column ``names``, the ``positions``
            of the required columns, ``missing_columns`` and the ``accepted`` flag. ``n_lines``
            counts the non-empty lines after the header, among the lines passed in.
    """

    def __init__(self, lines: DataFrame):
        """Stage each file's header: its ``starts_file`` line with the lowest ``position``."""
        self._staged = stage(
            _validate_headers(_extract_headers(lines)),
            n_refused=expr("count_if(NOT accepted)"),
            is_any_repeated=expr("bool_or(accepted AND n_header_copies > 1)"),
        )
        self.rows = self._staged.rows
        self.n_refused = self._staged.metrics["n_refused"]

    def data_lines(self, lines: DataFrame) -> DataFrame:
        """Return the non-empty data lines of accepted files, with ``names`` and ``positions``.

        File splits can differ between Spark jobs, so position can't identify the header again.
        It is filtered out by text instead, and any data lines identical to it are added back.
        """
        metadata_columns = ["file_id", "names", "positions"]
        data = (
            self._with_layout(lines.where("line_text != ''"))
            .where("accepted AND NOT (starts_file AND line_text = header_text)")
            .select(*metadata_columns, "line_text")
        )
        if not self._staged.metrics["is_any_repeated"]:
            return data
        repeated_headers = (
            "explode(array_repeat(header_text, int(n_header_copies - 1)))"
        )
        return data.union(
            self.rows.where("accepted").selectExpr(*metadata_columns, repeated_headers)
        )

    def discard(self) -> None:
        """Remove the staged headers."""
        self._staged.discard()

    def _with_layout(self, lines: DataFrame) -> DataFrame:
        """Join each line to its file's header layout.

        If there are too many headers to broadcast, default to the most common one and look up
        only the files that differ from it.
        """
        if self._staged.is_small or not self._staged.n_rows:
            return self._staged.join_to(lines, "file_id")
        default_layout = (
            self.rows.groupBy(_LAYOUT_COLUMNS).count().sort(desc("count")).first()
        )
        overrides = self._staged.where(
            col("header_text") != default_layout["header_text"]
        )
        return overrides.join_to(lines, "file_id", how="left").withColumns(
            {
                name: coalesce(name, lit(default_layout[name]))
                for name in _LAYOUT_COLUMNS
            }
        )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_text``, ``n_lines`` and header count in ``starts_file`` lines.

    A string aggregation buffer would force a sort-based aggregate over all lines, so header
    candidates go in the grouping key instead. A first line that contains no required column name
    is treated as an empty header.
    """
    text = col("line_text")
    has_required_column = reduce(or_, map(text.contains, REQUIRED_COLUMNS))
    line_groups = (
        lines.withColumn("position", expr("IF(starts_file, position, NULL)"))
        .groupBy(
            "file_id",
            when(col("starts_file") & has_required_column, text).alias("text"),
        )
        .agg(
            expr("min(position) AS position"),
            expr("min_by(int(line_text != ''), position) AS first_is_filled"),
            expr("count_if(line_text != '') AS n_filled"),
        )
    )
    return line_groups.groupBy("file_id").agg(
        expr("coalesce(min_by(text, position), '') AS header_text"),
        expr("min_by(n_filled, position) AS n_header_copies"),
        expr(
            "sum(n_filled) - coalesce(min_by(first_is_filled, position), 0) AS n_lines"
        ),
    )


def _validate_headers(headers: DataFrame) -> DataFrame:
    required = lit(REQUIRED_COLUMNS)
    parsed = headers.withColumn("names", split_fields(col("header_text"))).withColumns(
        {
            "positions": transform(
                required, lambda name: array_position("names", name).cast("int")
            ),
            "missing_columns": array_sort(array_except(required, "names")),
            "n_required": size(
                F.filter("names", lambda name: name.isin(REQUIRED_COLUMNS))
            ),
        }
    )
    return parsed.selectExpr(
        "* EXCEPT (n_required)",
        """size(missing_columns) = 0 AND n_required = size(positions)
           AND array_min(positions) = positions[0]
           AND array_max(positions) = element_at(positions, -1) AS accepted""",
    )
