"""Incremental extracts of the rows inserted or updated since the previous extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.files import Journal
from metricroll.operators.versions import get_changed_rows
from metricroll.sinks.tables import Table


class ChangeExtracts:
    """Numbered incremental extracts, each in its own directory under ``path``. The first begins at ``start``."""

    def __init__(self, spark: SparkSession, path: str, start: datetime) -> None:
        self.spark = spark
        self.path = path
        self.start = start
        self._finished = Journal(spark, f"{path}/finished")

    def extract_until(self, events: DataFrame, end: datetime) -> int | None:
        """Extract changes since the last extract, up to ``end``. Return the new number, or ``None`` if none is due."""
        last_no, last_bounds = self._finished.latest()
        start = (
            datetime.fromisoformat(last_bounds["end"]) if last_bounds else self.start
        )
        if end <= start:
            return None
        self.table(last_no + 1).replace(get_changed_rows(events, start, end))
        self._finished.write(last_no + 1, {"start": start, "end": end})
        return last_no + 1

    def repeat(self, events: DataFrame, extract_no: int) -> None:
        """Rerun a completed extract, overwriting it with the rows currently in its window."""
        bounds = self._finished.read(extract_no)
        start = datetime.fromisoformat(bounds["start"])
        end = datetime.fromisoformat(bounds["end"])
        self.table(extract_no).replace(get_changed_rows(events, start, end))

    def table(self, extract_no: int) -> Table:
        """Return the table for the given extract."""
        return Table(self.spark, f"{self.path}/extract-{extract_no:07d}")

    def read(self) -> DataFrame:
        """Read all completed extracts, with ``extract_no`` as the first column. At least one must exist."""
        tables = [self.table(number) for number in self._finished.numbers()]
        folders = [folder for table in tables for folder in table.folders()]
        extract_no = F.regexp_extract(
            "_metadata.file_path", r".*/extract-(\d+)/", 1
        ).cast("int")
        df = self.spark.read.load(folders, "parquet", tables[-1].read().schema)
        return df.select(extract_no.alias("extract_no"), "*")
