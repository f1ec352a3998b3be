"""Operators for late-arriving, duplicate and updated events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import time_range_half_open
from metricroll.functions.times import time_literal
from metricroll.operators.counts import event_hour
from metricroll.spec import MetricSpec

UPDATED_COLUMN = "updated_ts"


def get_changed_rows(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the rows inserted or updated in ``[start, end)``, with all columns."""
    return events.filter(time_range_half_open(UPDATED_COLUMN, start, end))


def split_into_loads(
    events: DataFrame, cutoffs: Sequence[datetime], *, undated_last: bool = False
) -> list[DataFrame]:
    """Split events into incremental loads: one before each of the ascending ``cutoffs`` and one after the last.

    Each row is in exactly one load. Rows with a null load time go in the first, or the last if ``undated_last`` is set.
    """
    predicates = [
        F.col(UPDATED_COLUMN) < time_literal(cutoffs[0]),
        *(
            time_range_half_open(UPDATED_COLUMN, start, end)
            for start, end in pairwise(cutoffs)
        ),
        F.col(UPDATED_COLUMN) >= time_literal(cutoffs[-1]),
    ]
    predicates[-1 if undated_last else 0] |= F.isnull(UPDATED_COLUMN)
    return [events.filter(predicate) for predicate in predicates]


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the most recently updated row.

    Ties go to the greatest row, comparing the remaining columns in order with nulls lowest. The result is independent
    of row order, so this can be applied incrementally to a stored result plus new rows.
    """
    other_columns = [
        column for column in df.columns if column not in (key, UPDATED_COLUMN)
    ]
    latest = df.groupBy(key).agg(
        F.max(F.struct(UPDATED_COLUMN, *other_columns)).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*df.columns)


def deduplicated_counts(events: DataFrame, spec: MetricSpec) -> DataFrame:
    """Return hourly counts of all rows (``raw_value``) and of only the latest version of each id (``value``)."""
    key = spec.counted_column
    time_column = spec.time_column
    df = events.select(key, UPDATED_COLUMN, time_column, *spec.series).dropna(
        subset=[key, time_column]
    )
    combined = df.withColumn("_raw", F.lit(True)).unionByName(
        get_latest_versions(df, key).withColumn("_raw", F.lit(False))
    )
    return combined.groupBy(event_hour(spec), *spec.series).agg(
        F.count_if("_raw").alias("raw_value"), F.count_if(~F.col("_raw")).alias("value")
    )
