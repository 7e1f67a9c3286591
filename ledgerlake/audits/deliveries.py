"""Detect files that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

_FINGERPRINT_COLUMNS = ["n_lines", "first_hash", "second_hash"]


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file in ``lines`` to the lowest file id with the same lines in the same order.

    Loading a file flagged ``is_copy`` on its own would store its records again. Files are compared
    by a 128-bit fingerprint aggregated from per-line hashes, so no file has to be reassembled.
    """
    fingerprints = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        bit_xor(xxhash64("line_no", "line_text")).alias("first_hash"),
        bit_xor(xxhash64("line_text", "line_no")).alias("second_hash"),
    )
    originals = fingerprints.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("file_id").alias("original_id")
    )
    return fingerprints.join(originals, _FINGERPRINT_COLUMNS).selectExpr(
        "file_id", "n_lines", "original_id", "file_id != original_id AS is_copy"
    )
