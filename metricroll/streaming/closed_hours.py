"""Streaming counts that are emitted once, when their hourly window closes.

An hour closes once the latest event time is at least the lag past its end. Spark then emits it, evicts its state and
drops late rows for it. Unlike the scheduled job's wall clock, the watermark does not advance while no events arrive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import event_time
from metricroll.functions.times import hours, hours_between, time_literal
from metricroll.operators.counts import filter_countable_events, event_count
from metricroll.spec import MetricSpec
from metricroll.windows import DEFAULT_LAG_HOURS

# Spark's watermark needs a timezone-aware timestamp and starts at the Unix epoch, so pre-1970 events would always be
# late. Stream time is therefore shifted so that 0001-01-01 maps to the Unix epoch.
_STREAM_EPOCH = datetime(1, 1, 1)
_STREAM_HOUR = "stream_hour"


def _with_watermark(events: DataFrame, spec: MetricSpec, lag_hours: int) -> DataFrame:
    """Watermark events on the end of their hour in stream time. An hour closes when the watermark reaches its end."""
    hour_end = (
        hours_between(
            time_literal(_STREAM_EPOCH), event_time(spec).cast("timestamp_ntz")
        )
        + 1
    )
    bucketed_df = events.dropna(subset=spec.time_column).withColumn(
        _STREAM_HOUR, F.timestamp_seconds(hour_end * 3600)
    )
    # Add one hour to the delay because the latest stream time is the end of an hour that is still in progress.
    return bucketed_df.withWatermark(_STREAM_HOUR, f"{lag_hours + 1} hours")


def _with_hour(closed_df: DataFrame) -> DataFrame:
    hour = time_literal(_STREAM_EPOCH) + hours(
        F.expr(f"unix_seconds({_STREAM_HOUR}) div 3600 - 1")
    )
    return closed_df.select(hour.alias("hour"), *closed_df.drop(_STREAM_HOUR).columns)


def aggregate_closed_hours(
    events: DataFrame, spec: MetricSpec, lag_hours: int, *aggregates: Column
) -> DataFrame:
    """Return a stream of ``hour``, series columns and ``aggregates`` for each closed hour and series with events."""
    return _with_hour(
        _with_watermark(events, spec, lag_hours)
        .groupBy(_STREAM_HOUR, *spec.series)
        .agg(*aggregates)
    )


def closed_counts(
    events: DataFrame, spec: MetricSpec, lag_hours: int = DEFAULT_LAG_HOURS
) -> DataFrame:
    """Return a stream of event counts per closed hour and series."""
    return aggregate_closed_hours(events, spec, lag_hours, event_count(spec))


def closed_distinct_counts(
    events: DataFrame, spec: MetricSpec, lag_hours: int = DEFAULT_LAG_HOURS
) -> DataFrame:
    """Like ``closed_counts``, but count distinct IDs per hour and series. ID state is evicted when the hour closes."""
    keys = [_STREAM_HOUR, *spec.series]
    # Unlike dropDuplicates, an aggregation deduplicates events map-side, before the shuffle.
    ids_df = (
        _with_watermark(filter_countable_events(events, spec), spec, lag_hours)
        .groupBy(*keys, spec.counted_column)
        .count()
    )
    return _with_hour(ids_df.groupBy(*keys).agg(F.count("*").alias("value")))
