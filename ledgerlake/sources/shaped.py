"""Single-pass extraction of valid records and rejects from inputs that are expensive to parse."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.schema import FIELD_NAMES
from ledgerlake.sources.rejects import as_rejects
from ledgerlake.staging import stage

LOADED = "loaded"


@dataclass(frozen=True)
class ParsedInputs:
    """All inputs from a source, each tagged with its parse ``outcome``.

    Attributes:
        rows: The parsed inputs. Rows with outcome 'loaded' have the ten typed fields; all others
            have their raw ``content`` and ``bad_fields``.
        source: The source name recorded in the quarantine table.
        id_column: The column that identifies an input in its source.
        time_column: The arrival timestamp column, if the source has one.
    """

    rows: DataFrame
    source: str
    id_column: str
    time_column: str | None = None

    @contextmanager
    def staged(self) -> Iterator[Self]:
        """Materialize the inputs so they are parsed only once within the ``with`` block."""
        with stage(self.rows) as parsed:
            yield replace(self, rows=parsed.rows)

    def records(self, *extra_cols: str | Column) -> DataFrame:
        """Return ``extra_cols`` and the ten typed fields of each valid input."""
        return self.rows.where(col("outcome") == LOADED).select(
            *extra_cols, *FIELD_NAMES
        )

    def rejects(self) -> DataFrame:
        """Return the rejected inputs in the quarantine schema."""
        return as_rejects(
            self.rows.where(col("outcome") != LOADED),
            self.source,
            source_id=col(self.id_column),
            received_ts=col(self.time_column) if self.time_column else lit(None),
            reason=col("outcome"),
            bad_fields=col("bad_fields"),
            content=col("content"),
        )
