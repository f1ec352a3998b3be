"""Reports on outages, inactive series, count drops and series catalogue growth.

These reports describe the zero-filled points, but are computed from the sparse counts without materializing zero rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.functions.predicates import (
    event_window_filter,
    history_floor_filter,
    in_window,
)
from metricroll.functions.times import hours, hours_between, time_literal
from metricroll.operators.counts import event_hour, series_catalogue, window_counts
from metricroll.operators.dense import DenseGrid
from metricroll.operators.ordering import cumulative_sum_exclusive
from metricroll.spec import MetricSpec
from metricroll.windows import HOUR, WEEK_HOURS, TimeWindow


def outage_spans(events: DataFrame, spec: MetricSpec, window: TimeWindow) -> DataFrame:
    """Return spans of hours with no events, for which no points are sent, and the number of points missing in each."""
    observed_hours = (
        events.filter(event_window_filter(spec, window))
        .select(event_hour(spec))
        .distinct()
    )
    # Collects at most window.hours values. A span runs from the end of one observed hour to the start of the next.
    sorted_hours = observed_hours.agg(
        F.sort_array(F.collect_list("hour")).alias("observed")
    )
    starts = F.array_prepend(
        F.transform("observed", lambda hour: hour + hours(1)),
        time_literal(window.start),
    )
    ends = F.array_append("observed", time_literal(window.end))
    n_series = series_catalogue(events, spec).select(F.count("*")).scalar()
    return (
        sorted_hours.select(
            F.inline(F.arrays_zip(starts, ends)).alias("span_from", "span_to")
        )
        .withColumn("n_hours", hours_between(F.col("span_from"), F.col("span_to")))
        .filter(F.col("n_hours") > 0)
        .withColumn("missing_points", F.col("n_hours") * n_series)
    )


def zero_count_spans(
    grid: DenseGrid, spec: MetricSpec, min_points: int = 24
) -> DataFrame:
    """Return spans of at least ``min_points`` zeros after a nonzero count, flagging trailing spans as ``ongoing``."""

    def zero_span_after(cell: Column, index: Column) -> Column:
        next_slot = F.get("cells", index + 1)["slot"]
        return F.struct(
            (cell["slot"] + 1).alias("slot"),
            (F.coalesce(next_slot, F.lit(grid.spine.size)) - cell["slot"] - 1).alias(
                "n_points"
            ),
            cell["value"].alias("value_before"),
            next_slot.isNull().alias("ongoing"),
        )

    n_points = F.col("n_points")
    candidate_spans = grid.timelines().select(
        *spec.series, F.inline(F.transform("cells", zero_span_after))
    )
    spans = candidate_spans.filter(n_points >= min_points)
    with_first_hour = grid.spine.attach_to(spans, "slot").withColumnRenamed(
        "hour", "first_hour"
    )
    with_last_hour = grid.spine.attach_to(
        with_first_hour.withColumn("slot", F.col("slot") + n_points - 1), "slot"
    )
    return with_last_hour.select(
        *spec.series,
        "first_hour",
        F.col("hour").alias("last_hour"),
        n_points.cast("bigint"),
        "value_before",
        "ongoing",
    )


def zero_fill_cost(grid: DenseGrid, dimension: str) -> DataFrame:
    """Count the zero-valued points and all-zero series for each value of ``dimension``."""
    n_cells = F.size("cells")
    n_points = F.count("*") * grid.spine.size
    n_zero = n_points - F.sum(n_cells)
    series_total = F.aggregate(
        "cells.value", F.lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    return (
        grid.timelines()
        .groupBy(dimension)
        .agg(
            F.count("*").alias("n_series"),
            F.count_if(n_cells == 0).alias("n_silent_series"),
            n_points.alias("n_points"),
            n_zero.alias("n_zero"),
            F.sum(series_total).alias("value_total"),
            F.try_divide(n_zero, n_points).alias("zero_share"),
        )
    )


def series_churn(events: DataFrame, spec: MetricSpec) -> DataFrame:
    """Count series per date: active, first seen, last seen, known to date, and retired before that date."""
    day = F.col(spec.date_column)
    # Each window partition has one row per date, regardless of the series' event volume.
    series_window = Window.partitionBy(*spec.series)
    daily_counts = (
        events.filter(history_floor_filter(spec))
        .select(day, *spec.series)
        .distinct()
        .select(
            day,
            (day == F.min(day).over(series_window)).alias("is_new"),
            (day == F.max(day).over(series_window)).alias("is_last"),
        )
        .groupBy(day)
        .agg(
            F.count("*").alias("n_active"),
            F.count_if("is_new").alias("n_new"),
            F.count_if("is_last").alias("n_last"),
        )
    )
    running_totals = cumulative_sum_exclusive(
        checkpoint_df(daily_counts),
        [],
        [spec.date_column],
        n_known=F.col("n_new"),
        n_retired=F.col("n_last"),
    )
    return running_totals.withColumn("n_known", F.col("n_known") + F.col("n_new"))


def largest_drops(
    events: DataFrame,
    spec: MetricSpec,
    window: TimeWindow,
    top_n: int = 20,
    period_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Return each day's ``top_n`` largest period-over-period drops in hourly counts, including drops to zero."""
    counts = window_counts(
        events, spec, TimeWindow(window.start - period_hours * HOUR, window.end)
    )
    # Emit each count twice: as value for its own hour, and as value_before for the hour one period later.
    stacked_counts = F.stack(
        F.lit(2),
        "hour",
        F.lit(None),
        "value",
        F.col("hour") + hours(period_hours),
        "value",
        F.lit(None),
    )
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("fall"), "hour", *spec.series
    )
    return (
        counts.select(
            *spec.series, stacked_counts.alias("hour", "value_before", "value")
        )
        .filter(in_window("hour", window))
        .groupBy("hour", *spec.series)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("value_before", "value")
            )
        )
        .withColumns(
            {"day": F.to_date("hour"), "fall": F.col("value_before") - F.col("value")}
        )
        .filter(F.col("fall") > 0)
        # Spark pushes down the rank limit, so each task shuffles only its top rows per day.
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("day", "rank_no", "hour", *spec.series, "value_before", "value", "fall")
    )
