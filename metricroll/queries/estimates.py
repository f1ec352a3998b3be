"""Sketch- and model-based queries. Results are approximate, so tests check them against error bounds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metricroll.cluster import scratch_dir
from metricroll.models.anomalies import find_anomalies
from metricroll.models.baseline import compare_with_baseline, fit_baseline
from metricroll.models.nowcast import backtest_nowcast
from metricroll.models.profiles import cluster_profiles, daily_profiles
from metricroll.models.running_baseline import compare_with_running_baseline
from metricroll.operators.counts import with_placement_flags
from metricroll.queries.common import JANUARY, offers
from metricroll.reports import sketches
from metricroll.sinks.tables import Table
from metricroll.spec import LAYOUTS, STANDARD_METRIC
from metricroll.windows import TimeWindow

TRAINING_WINDOW = TimeWindow(JANUARY.start, datetime(2024, 1, 24))
HOLDOUT_WINDOW = TimeWindow(TRAINING_WINDOW.end, JANUARY.end)
NOWCAST_TIME = datetime(2024, 1, 28, 11)


def approx_grid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the series cardinality and zero-filled points per day for each dimension layout."""
    layouts = {name: spec.series for name, spec in LAYOUTS.items()}
    return sketches.estimate_grid_sizes(
        with_placement_flags(offers(spark, data_dir)), STANDARD_METRIC, layouts
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and offers per institution and week using only stored daily sketches."""
    sketch_table = Table(spark, scratch_dir(spark, "summaries"))
    distinct_columns = {"events": "served_id", "offers": "offer_id"}
    sketch_table.replace(
        sketches.daily_summaries(
            offers(spark, data_dir), STANDARD_METRIC, "institution_id", distinct_columns
        )
    )
    return sketches.weekly_estimates(sketch_table.read(), "institution_id")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ingestion delay per load date."""
    return sketches.delay_quantiles(offers(spark, data_dir), STANDARD_METRIC)


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter series that account for at least 0.5% of all events."""
    return sketches.heavy_hitter_series(offers(spark, data_dir), STANDARD_METRIC)


def open_hours_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-institution nowcasts with final counts for the 96-hour lag window as of 28 January."""
    return backtest_nowcast(
        offers(spark, data_dir), STANDARD_METRIC, "institution_id", NOWCAST_TIME
    )


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume per series for January's last week from the preceding days and compare with actuals."""
    events = offers(spark, data_dir)
    return compare_with_baseline(
        events,
        STANDARD_METRIC,
        fit_baseline(events, STANDARD_METRIC, TRAINING_WINDOW),
        HOLDOUT_WINDOW,
    )


def series_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops and spikes in each series' full history, comparing each hour with a baseline of earlier hours."""
    return find_anomalies(
        compare_with_running_baseline(offers(spark, data_dir), STANDARD_METRIC),
        STANDARD_METRIC,
    )


def series_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into four clusters by daily profile to identify the hours in which zeros are expected."""
    return cluster_profiles(daily_profiles(offers(spark, data_dir), STANDARD_METRIC))
