"""Read and write small state files on any file system Spark can access, using Spark's credentials."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string: a Py4J call per entry would be slow for a job with a long history.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(
            f"{path} exists already; is a second job writing to this folder?"
        )


class Journal:
    """A directory of write-once JSON records keyed by sequence number. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        """Return the existing sequence numbers in ascending order."""
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in list_dir(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def read(self, seq_no: int) -> dict[str, Any]:
        """Read the record with the given sequence number."""
        return json.loads(read_text(self.spark, self._path(seq_no)))

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the highest sequence number and its record, or ``(0, {})`` if the journal is empty."""
        seq_nos = self.numbers()
        return (seq_nos[-1], self.read(seq_nos[-1])) if seq_nos else (0, {})

    def write(self, seq_no: int, record: dict[str, Any]) -> None:
        """Write a record under an unused sequence number. Timestamps are serialized as strings."""
        write_text_atomic(
            self.spark, self._path(seq_no), json.dumps(record, default=str) + "\n"
        )

    def _path(self, seq_no: int) -> str:
        return f"{self.folder}/{seq_no:07d}.json"
