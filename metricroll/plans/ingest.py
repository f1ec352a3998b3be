"""Ingest text exports of events into a typed table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.schema import EVENT_SCHEMA
from metricroll.sinks.tables import Table
from metricroll.sources.event_lines import BAD_STATUSES, OK, parse_event_lines
from metricroll.sources.text_files import list_files, read_lines


class LineIngest:
    """Ingests text files into events and quarantined lines. Each file is identified by name and loaded once.

    Both outputs are partitions of one table, so lines are parsed once and each load is committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._lines = Table(spark, f"{path}/lines")
        self._files = Table(spark, f"{path}/files")

    def load_folder(self, folder: str) -> None:
        """Load the new text files in ``folder`` without opening those already loaded."""
        paths = [
            file.path
            for file in self._not_loaded(list_files(self.spark, folder)).collect()
        ]
        # Escape special characters, because Spark treats paths as glob patterns.
        self.load(
            read_lines(
                self.spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
            )
        )

    def load(self, lines: DataFrame) -> None:
        """Load rows of ``file_name``, ``line_no`` and ``line``, skipping files that are already loaded."""
        lines = self._not_loaded(lines)
        load_no = self._files.version + 1
        self._files.append(lines.select("file_name").distinct(), partition=load_no)
        parsed = parse_event_lines(lines).withColumn(
            "line", F.when(F.col("status") != OK, F.col("line"))
        )
        self._lines.append(parsed, partition=F.col("status"), load=load_no)

    def events(self) -> DataFrame:
        """Return the valid rows with the event schema."""
        return self._lines.read([OK]).select(*EVENT_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the file name, line number, raw text and status of each invalid line."""
        return self._lines.read(BAD_STATUSES).select(
            "file_name", "line_no", "line", "status"
        )

    def outcomes(self) -> DataFrame:
        """Return the file name, line number, status and parsed values of every loaded line, including headers."""
        return self._lines.read().drop("line")

    def _not_loaded(self, df: DataFrame) -> DataFrame:
        if not self._lines.exists:
            return df
        # Files are registered before their lines are written, so they count as loaded only if that write committed.
        return df.join(self._files.read(self._lines.loads), "file_name", "left_anti")
