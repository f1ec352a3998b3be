"""Ingest and count events whose timestamps are strings in source-specific formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks, checkpoint_df
from metricroll.functions.time_formats import parse_event_time
from metricroll.functions.times import epoch_seconds
from metricroll.operators.counts import hourly_counts
from metricroll.sinks.quarantine import QuarantineResult, write_with_quarantine
from metricroll.spec import MetricSpec


def ingest_text_timestamps(
    df: DataFrame, spec: MetricSpec, formats: Mapping[int, str], path: str
) -> QuarantineResult:
    """Parse each event's timestamp with the ``strptime`` format for its ``source_no`` and write the result.

    A row is quarantined with its original ``time_text`` if that value is null or invalid in its source's format, or
    if the source has no configured format.
    """
    time_text = F.col(spec.time_column)
    parse_exprs = (
        F.when(
            F.col("source_no") == source_no,
            parse_event_time(time_text, timestamp_format, null_on_error=True),
        )
        for source_no, timestamp_format in formats.items()
    )
    parsed_time = F.coalesce(*parse_exprs, F.lit(None).cast("timestamp_ntz"))
    parsed_df = df.withColumns({"time_text": time_text, spec.time_column: parsed_time})
    is_valid = F.isnotnull(spec.time_column)
    with bounded_tasks(df):
        return write_with_quarantine(
            parsed_df.withColumn("time_text", F.when(~is_valid, F.col("time_text"))),
            is_valid,
            path,
        )


def counts_by_source(result: QuarantineResult, spec: MetricSpec) -> DataFrame:
    """Aggregate ``value`` and ``last_read_ts`` by source, series and hour. ``timestamp`` is null if parsing failed."""
    counts_df = hourly_counts(
        result.all, spec.split_by("source_no"), last_read_ts=F.max(spec.time_column)
    )
    timestamp = epoch_seconds(F.col("hour"), spec.time_zone).alias("timestamp")
    with bounded_tasks(counts_df):
        return checkpoint_df(
            counts_df.select(
                "source_no", timestamp, *spec.series, "value", "last_read_ts"
            )
        )
