"""Hourly counts without zero fill. Each is a plain aggregation with a map-side combine before the shuffle."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks, checkpoint_df, num_partitions_for_rows
from metricroll.functions.predicates import (
    event_time,
    event_window_filter,
    history_floor_filter,
    in_window,
    valid_transaction_flag,
    time_range_closed,
)
from metricroll.functions.times import (
    epoch_seconds,
    format_time,
    hour_bucket,
    time_literal,
)
from metricroll.spec import WIDE_METRIC, MetricSpec
from metricroll.windows import TimeWindow, floor_hour

WIDE_KEYS = ("hour", *WIDE_METRIC.series)

# Maps each flag to the ID column it is derived from.
PLACEMENT_FLAGS = {
    "placement_flag": "transaction_id",
    "source_placement_flag": "source_transaction_id",
}


def event_hour(spec: MetricSpec) -> Column:
    """Return the event time truncated to the hour, aliased as ``hour``."""
    return hour_bucket(event_time(spec)).alias("hour")


def event_count(spec: MetricSpec) -> Column:
    """Return an aggregate that counts a group's events as ``value``. IDs are not deduplicated."""
    if spec.pre_counted:
        return F.coalesce(F.sum(spec.counted_column), F.lit(0)).alias("value")
    return F.count(spec.counted_column or "*").alias("value")


def filter_countable_events(events: DataFrame, spec: MetricSpec) -> DataFrame:
    """Drop rows with a null time or counted column, since they contribute to no hourly count."""
    return events.dropna(
        subset=list(filter(None, [spec.time_column, spec.counted_column]))
    )


def hourly_counts(
    events: DataFrame, spec: MetricSpec, **aggregates: Column
) -> DataFrame:
    """Group events by ``hour`` and series, computing ``value`` and any extra aggregates."""
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return events.groupBy(event_hour(spec), *spec.series).agg(
        event_count(spec), *extra_aggs
    )


def window_counts(
    events: DataFrame, spec: MetricSpec, window: TimeWindow | None, **aggregates: Column
) -> DataFrame:
    """Return ``hourly_counts`` for the events in ``window``, or for all timestamped events if it is ``None``."""
    return hourly_counts(
        events.filter(event_window_filter(spec, window)), spec, **aggregates
    )


def series_catalogue(events: DataFrame, spec: MetricSpec) -> DataFrame:
    """Return the known series: distinct dimension combinations since the history floor, regardless of window."""
    return events.filter(history_floor_filter(spec)).select(*spec.series).distinct()


def tally(
    events: DataFrame, spec: MetricSpec, count_filter: Column, **aggregates: Column
) -> DataFrame:
    """Compute the zero-fill inputs in one pass: ``hour``, series, ``value`` and ``is_known``.

    ``is_known`` is true if any row in the group passes the history floor filter. Rows that do not match
    ``count_filter`` are grouped under a null hour for their series, where they matter only for ``is_known``.
    """
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    grouped = events.groupBy(
        F.when(count_filter, event_hour(spec)).alias("hour"), *spec.series
    )
    return grouped.agg(
        event_count(spec),
        F.bool_or(history_floor_filter(spec)).alias("is_known"),
        *extra_aggs,
    )


def missing_flags(spec: MetricSpec, columns: Collection[str]) -> dict[str, str]:
    """Map each placement flag that the metric needs but the table lacks to its source ID column, if present."""
    missing = set(spec.series).difference(columns)
    return {
        flag: source
        for flag, source in PLACEMENT_FLAGS.items()
        if flag in missing and source in columns
    }


def with_missing_flags(events: DataFrame, spec: MetricSpec) -> DataFrame:
    """Add the flag columns reported by ``missing_flags``."""
    for flag, source in missing_flags(spec, events.columns).items():
        events = events.withColumn(flag, valid_transaction_flag(source))
    return events


def with_placement_flags(events: DataFrame) -> DataFrame:
    """Add flags for whether an offer was shown alongside a transaction and whether it was first placed with one."""
    return events.withColumns(
        {
            flag: valid_transaction_flag(column)
            for flag, column in PLACEMENT_FLAGS.items()
        }
    )


def wide_hourly_counts(events: DataFrame, window: TimeWindow) -> DataFrame:
    """Count rows as ``n_rows`` by hour, served and source dimensions, and placement flags."""
    return (
        with_placement_flags(events.filter(in_window("served_ts", window)))
        .withColumn("hour", hour_bucket(F.col("served_ts")))
        .groupBy(*WIDE_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )


def observed_hours(
    events: DataFrame, spec: MetricSpec, start: datetime, end: datetime
) -> DataFrame:
    """Summarize each hour with events from ``start`` to ``end`` inclusive. Boundary hours are flagged as partial."""
    events_in_range = events.filter(time_range_closed(spec.time_column, start, end))
    hour = F.col("hour")
    return (
        hourly_counts(events_in_range, spec, n_rows=F.count("*"))
        .groupBy("hour")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_series"))
        .select(
            "hour",
            format_time(hour).alias("hour_text"),
            epoch_seconds(hour, spec.time_zone).alias("epoch_seconds"),
            "n_rows",
            "n_series",
            hour.isin(
                time_literal(floor_hour(start)), time_literal(floor_hour(end))
            ).alias("is_partial"),
        )
    )


def hourly_subtotals(counts: DataFrame, spec: MetricSpec) -> DataFrame:
    """Roll up hourly counts to each prefix of the dimension list; ``depth`` is the number of dimensions retained."""
    with bounded_tasks(counts):
        counts = checkpoint_df(counts.select("hour", *spec.series, "value"))
    depth = F.col("depth")
    value_sum = F.sum("value").alias("value")
    depths = F.lit(list(range(1, len(spec.series) + 1))).cast("array<int>")
    num_partitions = num_partitions_for_rows(
        counts.sparkSession, counts.count() * len(spec.series)
    )
    # Every depth above 0 groups by hour and the first dimension, so the exploded rows need no further shuffle.
    subtotals = (
        counts.repartition(num_partitions, "hour", *spec.series[:1])
        .withColumn("depth", F.explode(depths))
        .withColumns(
            {
                name: F.when(depth > index, F.col(name))
                for index, name in enumerate(spec.series)
                if index
            }
        )
        .groupBy("hour", "depth", *spec.series)
        .agg(value_sum)
    )
    totals = counts.groupBy("hour").agg(F.lit(0).alias("depth"), value_sum)
    return subtotals.unionByName(totals, allowMissingColumns=True)


def daily_totals(counts: DataFrame, spec: MetricSpec) -> DataFrame:
    """Aggregate hourly counts by day and series, including the peak hour. Ties resolve to the earliest hour."""
    # Pack count and reversed hour into one number. Unlike a struct, it can be aggregated without a sort.
    peak_key = F.col("value") * 24 + (23 - F.hour("hour"))
    peak_offset = (23 - F.col("peak") % 24).cast("interval hour")
    return (
        counts.filter(F.col("value") > 0)
        .groupBy(F.to_date("hour").alias("day"), *spec.series)
        .agg(
            F.sum("value").alias("value"),
            F.count("*").cast("int").alias("active_hours"),
            F.max(peak_key).alias("peak"),
        )
        .withColumn("peak_hour", F.col("day").cast("timestamp_ntz") + peak_offset)
        .withColumn("peak_value", F.expr("peak div 24"))
        .drop("peak")
    )
