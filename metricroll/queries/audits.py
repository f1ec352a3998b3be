"""Exact audit reports on the event table: data quality, late arrivals, outages, inactive series and zero-fill cost."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from metricroll.queries.common import JANUARY, build_january_grid, offers
from metricroll.reports import activity, lateness, quality
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import TimeWindow

DAILY_RUN = time(11, 5)
CANDIDATE_LAGS = (0, 24, 48, 72, 96, 120, 145, 168)


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that make delivered counts wrong or incomplete, per institution."""
    return quality.count_quality_issues(
        offers(spark, data_dir), STANDARD_METRIC, "institution_id"
    )


def script_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points where a date-filtered, non-null-safe script differs from event-time counts, ahead of a migration."""
    window = TimeWindow(datetime(2024, 1, 1, 11), datetime(2024, 1, 30, 11))
    return quality.compare_rollups(offers(spark, data_dir), STANDARD_METRIC, window)


def placement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often offers were placed next to a transaction, per day and route between channels."""
    return quality.placement_rates(offers(spark, data_dir))


def late_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events loaded after their hour was delivered, per daily run and institution."""
    return lateness.late_event_losses(
        offers(spark, data_dir), STANDARD_METRIC, "institution_id", DAILY_RUN
    )


def lag_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate lags by how many points would be complete, undercounted or incorrectly zero."""
    return lateness.lag_tradeoff(
        offers(spark, data_dir), STANDARD_METRIC, CANDIDATE_LAGS
    )


def recommended_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum lags that capture 50%, 95% and 99% of each institution's events."""
    return lateness.recommended_lags(
        offers(spark, data_dir), STANDARD_METRIC, "institution_id"
    )


def outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find January's total outages, during which no points are delivered, not even zeros."""
    return activity.outage_spans(offers(spark, data_dir), STANDARD_METRIC, JANUARY)


def silent_series_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of 24 or more consecutive zeros in previously active series, which zero fill is meant to expose."""
    return activity.zero_count_spans(
        build_january_grid(spark, data_dir), STANDARD_METRIC
    )


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily catalogue growth and how many series are still active."""
    return activity.series_churn(offers(spark, data_dir), STANDARD_METRIC)


def zero_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count January's zero-filled points and all-zero series, per institution."""
    return activity.zero_fill_cost(
        build_january_grid(spark, data_dir), "institution_id"
    )


def largest_weekly_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 largest week-over-week drops in hourly counts."""
    window = TimeWindow(datetime(2024, 1, 8), JANUARY.end)
    return activity.largest_drops(offers(spark, data_dir), STANDARD_METRIC, window)
