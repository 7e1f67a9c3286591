"""Utilities for small files on any Hadoop-compatible file system (local, HDFS, object stores)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that start with ``prefix``."""
    fs, hadoop_path = _locate(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(
    spark: SparkSession, folder: str, target_folder: str, prefix: str
) -> None:
    """Move files whose names start with ``prefix`` from ``folder`` to ``target_folder``."""
    fs, target_path = _locate(spark, target_folder)
    fs.mkdirs(target_path)
    for name in list_names(spark, folder, prefix):
        _, source_path = _locate(spark, f"{folder}/{name}")
        if not fs.rename(source_path, target_path.suffix(f"/{name}")):
            raise OSError(f"can't move {name} from {folder} to {target_folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically write text to a new file. Return False if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    is_committed = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not is_committed:
        fs.delete(temp_path, False)
    return is_committed


class UniqueFolder:
    """A directory with a unique random name, so it can be deleted without affecting other data."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    @property
    def name(self) -> str:
        return self._path.rpartition("/")[2]

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        """Delete the directory and any partial output if the ``with`` block raises."""
        try:
            yield
        except Exception:
            self.remove()
            raise
