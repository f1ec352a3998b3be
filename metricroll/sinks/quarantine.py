"""Write valid rows and quarantine invalid rows in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import session_defaults
from metricroll.sinks.tables import Table

# Concurrent writers let a task stream rows to each partition directory. Without them, or once this limit is reached,
# Spark falls back to sorting the rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 3}


@dataclass(frozen=True)
class QuarantineResult:
    """The written data: every row (``all``), valid rows (``good``) and invalid rows (``quarantine``)."""

    all: DataFrame
    good: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid: Column, path: str
) -> QuarantineResult:
    """Overwrite the table at ``path`` with ``df``, writing valid and invalid rows to separate partitions."""
    table = Table(df.sparkSession, path)
    with session_defaults(df.sparkSession, _CONCURRENT_WRITERS_CONF):
        table.replace(df, partition=F.when(is_valid, "good").otherwise("quarantine"))
    return QuarantineResult(
        table.read(), table.read(["good"]), table.read(["quarantine"])
    )
