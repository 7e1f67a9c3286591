"""Append-only log of numbered JSON files whose latest entry holds a table's current metadata."""

import json
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import files
from ledgerlake.errors import CommitConflictError


class MetadataLog:
    """A log of immutable, atomically written files named ``0.json``, ``1.json`` and so on."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._n_known = 0

    def __len__(self) -> int:
        """Count entries by exponential search. Numbers are contiguous, so no listing is needed."""
        stride = 1
        while stride:
            if files.exists(self._spark, self._path(self._n_known + stride - 1)):
                self._n_known += stride
                stride *= 2
            else:
                stride //= 2
        return self._n_known

    def get(self, number: int) -> dict[str, Any]:
        """Return the entry with the given number."""
        return json.loads(files.read_text(self._spark, self._path(number)))["note"]

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        return self.get(n_entries - 1) if (n_entries := len(self)) else {}

    def publish(self, number: int, entry: dict[str, Any]) -> None:
        """Atomically commit the entry under the given number.

        Raises:
            CommitConflictError: if an entry with that number already exists.
        """
        now = datetime.now(UTC).isoformat(timespec="seconds")
        payload = json.dumps({"note": entry, "published": now})
        if not files.write_text_atomically(self._spark, self._path(number), payload):
            raise CommitConflictError(
                f"another writer has published {self._path(number)}"
            )

    def as_rows(self, fields_ddl: str) -> DataFrame:
        """Return one row per entry with the given fields and its ``published`` timestamp."""
        schema = f"note struct<{fields_ddl}>, published string"
        entries_df = self._spark.read.json(
            self._folder, schema, pathGlobFilter="*.json"
        )
        return entries_df.select("note.*", "published")

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number}.json"
