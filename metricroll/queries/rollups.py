"""Hourly counts, with and without zero fill, and their encoding as metric points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.functions.points import metric_name
from metricroll.operators import counts, dense
from metricroll.operators.batching import batch_grid, sort_by_time
from metricroll.operators.encoding import encode_grid, grid_point_json, summarize_grid
from metricroll.operators.ordering import limit_rows
from metricroll.operators.versions import deduplicated_counts
from metricroll.queries.common import JANUARY, build_january_grid, offers
from metricroll.sources.tables import read_table
from metricroll.spec import SHORT_METRIC, STANDARD_METRIC, Dimension, MetricSpec

EVENT_TYPE_METRIC = MetricSpec(
    (Dimension("EventType", "event_type"),),
    what="events_per_hour",
    ver="1",
    time_column="ts",
    counted_column="event_id",
    date_column="ts",
)


def dense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January's events per observed hour for every known series, filling missing counts with zero."""
    return dense.dense_rollup(offers(spark, data_dir), STANDARD_METRIC, JANUARY)


def dense_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill every calendar hour so that a total outage appears as zeros."""
    return dense.calendar_rollup(offers(spark, data_dir), STANDARD_METRIC, JANUARY)


def dense_rollup_live_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill only the week after each row so that not-yet-active and retired series emit no points."""
    return dense.active_series_rollup(offers(spark, data_dir), STANDARD_METRIC, JANUARY)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and rows per hour and series over all history. Rows with a null timestamp get a null hour."""
    return counts.hourly_counts(
        offers(spark, data_dir), STANDARD_METRIC, n_rows=F.count("*")
    )


def series_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series eligible for zero fill (those with a row dated after 2014) and their metric names."""
    known_series = counts.series_catalogue(offers(spark, data_dir), STANDARD_METRIC)
    return known_series.withColumn(
        "name", metric_name(STANDARD_METRIC, known_series.schema)
    )


def deduplicated_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts deduplicated to each event's latest version, plus raw counts that include duplicates."""
    return deduplicated_counts(offers(spark, data_dir), STANDARD_METRIC)


def wide_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January's rows by hour, served and source dimensions, and transaction placement flags."""
    return counts.wide_hourly_counts(offers(spark, data_dir), JANUARY)


def wide_counts_preview(
    spark: SparkSession, data_dir: str, limit: int | str = 1000
) -> DataFrame:
    """Return the first ``limit`` wide counts in key order, or every row if ``limit`` is ``"ALL"``.

    The preview is stateless and does not advance the pointer.
    """
    return limit_rows(wide_hourly_counts(spark, data_dir), counts.WIDE_KEYS, limit)


def observed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours with events between inclusive bounds that, like legacy pointers, are not hour-aligned."""
    start = datetime(2024, 1, 1, 10, 59, 7)
    end = datetime(2024, 1, 30, 10, 59, 7)
    return counts.observed_hours(offers(spark, data_dir), STANDARD_METRIC, start, end)


def hourly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly subtotals at every rollup level, from the grand total to all five dimensions."""
    hourly = counts.window_counts(offers(spark, data_dir), STANDARD_METRIC, None)
    return counts.hourly_subtotals(hourly, STANDARD_METRIC)


def daily_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and series, with the number of active hours and the peak hour."""
    return counts.daily_totals(
        counts.window_counts(offers(spark, data_dir), STANDARD_METRIC, None),
        STANDARD_METRIC,
    )


def events_metric_points(
    spark: SparkSession, data_dir: str, spec: MetricSpec = EVENT_TYPE_METRIC
) -> DataFrame:
    """Build zero-filled points from ``events``, which has its own time column, counted column and string dimension."""
    grid = dense.build_event_grid(read_table(spark, data_dir, "events"), spec, None)
    return (
        encode_grid(grid, spec)
        .points()
        .select(*spec.series, "name", "timestamp", "value")
    )


def metric_points_json(
    spark: SparkSession, data_dir: str, spec: MetricSpec = STANDARD_METRIC
) -> DataFrame:
    """Serialize January's points to JSON, numbered from 1 in the order a single sender would post them."""
    points = sort_by_time(encode_grid(build_january_grid(spark, data_dir, spec), spec))
    return points.select(
        (F.col("position") + 1).alias("seq"),
        "timestamp",
        grid_point_json(spec).alias("point_json"),
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a January run would send: point count, zero count, value total, and first and last points."""
    return summarize_grid(
        encode_grid(build_january_grid(spark, data_dir), STANDARD_METRIC)
    )


def short_points_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize January's points in the legacy layout: four dimensions and no version, measure name or tags."""
    points = encode_grid(
        build_january_grid(spark, data_dir, SHORT_METRIC), SHORT_METRIC
    ).points()
    return points.select(
        "name", "timestamp", "value", grid_point_json(SHORT_METRIC).alias("point_json")
    )


def newest_first_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch January's points newest first and return each batch's totals and request body hash."""
    return batch_grid(
        build_january_grid(spark, data_dir),
        STANDARD_METRIC,
        shards=1,
        newest_first=True,
    ).select(
        "batch_no",
        "n_points",
        "value_total",
        F.col("first_timestamp").alias("newest_timestamp"),
        F.col("last_timestamp").alias("oldest_timestamp"),
        F.sha2("body", 256).alias("body_sha256"),
    )
