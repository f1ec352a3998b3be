"""Reports on data quality issues that affect event counts, and on offer placement rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import (
    any_null,
    date_range,
    history_floor_filter,
    in_window,
)
from metricroll.operators.counts import (
    filter_countable_events,
    event_hour,
    series_catalogue,
    with_placement_flags,
)
from metricroll.operators.joins import join_null_safe
from metricroll.operators.versions import UPDATED_COLUMN
from metricroll.spec import MetricSpec
from metricroll.windows import TimeWindow


def count_quality_issues(events: DataFrame, spec: MetricSpec, by: str) -> DataFrame:
    """Count the rows failing each data quality check, grouped by the dimension ``by``. A row may fail several checks.

    Uses a single scan with three aggregations: by distinct row, by series, and by report group.
    """
    event_time = F.col(spec.time_column)
    event_date = F.col(spec.date_column)
    row_count = F.col("_copies")
    checks = {
        "n_rows": F.lit(True),
        "null_id": F.isnull(spec.counted_column),
        "null_time": event_time.isNull(),
        "null_date": event_date.isNull(),
        "null_dimension": any_null(*spec.series),
        "date_mismatch": event_date != F.to_date(event_time),
        "loaded_early": F.col(UPDATED_COLUMN) < event_time,
    }
    series_counts = (
        events.groupBy(*events.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*spec.series)
        .agg(
            *(
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.sum(row_count - 1).alias("extra_copies"),
            F.when(F.bool_or(history_floor_filter(spec)), 0)
            .otherwise(F.sum(row_count))
            .alias("uncatalogued"),
        )
    )
    return series_counts.groupBy(by).agg(
        *(F.sum(name).alias(name) for name in [*checks, "extra_copies", "uncatalogued"])
    )


def compare_rollups(
    events: DataFrame, spec: MetricSpec, window: TimeWindow
) -> DataFrame:
    """Reconcile ``date_filtered_rollup`` over the window's dates with ``dense_rollup``.

    Returns the mismatched points and the cause of each mismatch.
    """
    time_filter = in_window(spec.time_column, window)
    date_filter = date_range(
        spec.date_column, window.start.date(), window.end.date()
    ) & ~any_null(*spec.series)
    mismatches = (
        filter_countable_events(events, spec)
        .filter(time_filter | date_filter)
        .groupBy(event_hour(spec), *spec.series)
        .agg(
            F.count_if(date_filter).alias("script_value"),
            F.count_if(time_filter).alias("new_value"),
        )
        .filter(F.col("script_value") != F.col("new_value"))
    )
    cause = (
        F.when(any_null(*spec.series), "null_dimension")
        .when(~in_window("hour", window), "outside_window")
        .otherwise("served_date")
    )
    catalogued_mismatches = join_null_safe(
        mismatches, series_catalogue(events, spec), spec.series, "left_semi"
    )
    return catalogued_mismatches.withColumn("cause", cause)


def placement_rates(events: DataFrame) -> DataFrame:
    """Compute how often offers were placed next to a transaction, per day, source channel and served channel."""
    group_keys = ["day", "source_channel_id", "channel_id"]
    placed = F.col("placement_flag")
    source_placed = F.col("source_placement_flag")
    flags = {
        "n_placed": placed,
        "n_source_placed": source_placed,
        "n_both": placed * source_placed,
    }
    return (
        with_placement_flags(events.dropna(subset="served_ts"))
        .withColumn("day", F.to_date("served_ts"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(flag).alias(name) for name, flag in flags.items()),
            (F.sum(placed) / F.count("*")).alias("placed_share"),
            F.count_distinct("institution_id").alias("n_institutions"),
        )
    )
