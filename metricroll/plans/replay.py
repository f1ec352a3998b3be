"""Recompute past hours in a points table and plan backfills. Neither operation touches job state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import in_window
from metricroll.functions.times import hours, time_literal
from metricroll.operators.counts import event_hour
from metricroll.sinks.tables import Table
from metricroll.sources.events import EventSource, as_event_source
from metricroll.spec import MetricSpec
from metricroll.windows import FIRST_RUN_HOURS, TimeWindow


def replay(
    points: Table,
    events: DataFrame | EventSource,
    spec: MetricSpec,
    start: datetime,
    end: datetime,
    as_of: datetime,
) -> None:
    """Overwrite the hours ``[start, end)`` in ``points`` with the counts a run at ``as_of`` would have produced.

    Events served after the window or loaded after ``as_of`` are excluded, even from the catalogue, so a replay is
    deterministic. The table is partitioned by day, and only the window's partitions are rewritten. Raises
    ``ValueError`` if the bounds are reversed or not aligned to the hour.
    """
    window = TimeWindow(start, end)
    df = as_event_source(events).as_it_stood(spec, end, as_of).points(spec, window)
    days = window.days
    if points.exists:
        df = df.unionByName(
            points.read({days[0], days[-1]}).filter(~in_window("hour", window))
        )
    points.replace(df, only=days, partition=F.to_date("hour"))


def plan_backfill(
    events: DataFrame,
    spec: MetricSpec,
    history: TimeWindow,
    n_parts: int = 20,
    max_hours: int = FIRST_RUN_HOURS,
) -> DataFrame:
    """Split ``history`` into consecutive windows of up to ``max_hours`` observed hours and ``1 / n_parts`` of its rows.

    Windows are packed greedily, and an hour that exceeds the row budget gets its own window. Each boundary depends on
    all earlier ones, so the split is a fold over the hourly totals, of which there are at most ``history.hours``.
    """
    hourly_totals = (
        events.filter(in_window(spec.time_column, history))
        .groupBy(event_hour(spec))
        .count()
    )
    sorted_totals = hourly_totals.agg(
        F.sort_array(F.collect_list(F.struct("hour", "count"))).alias("totals"),
        F.expr(f"(sum(count) + {n_parts - 1}) div {n_parts}").alias("budget"),
    )

    def build_window(
        start: Column, hour_total: Column, n_hours: Column, n_rows: Column
    ) -> Column:
        return F.struct(
            start.alias("window_from"),
            (hour_total["hour"] + hours(1)).alias("window_to"),
            (n_hours + 1).cast("bigint").alias("n_hours"),
            (n_rows + hour_total["count"]).alias("n_rows"),
        )

    def add_hour(acc: Column, hour_total: Column) -> Column:
        current = acc["current"]
        fits = (current["n_hours"] < max_hours) & (
            current["n_rows"] + hour_total["count"] <= F.col("budget")
        )
        extended_window = build_window(
            current["window_from"], hour_total, current["n_hours"], current["n_rows"]
        )
        new_window = build_window(
            F.coalesce(current["window_to"], time_literal(history.start)),
            hour_total,
            F.lit(0),
            F.lit(0),
        )
        return F.when(
            fits, F.struct(acc["done"].alias("done"), extended_window.alias("current"))
        ).otherwise(
            F.struct(get_all_windows(acc).alias("done"), new_window.alias("current"))
        )

    def get_all_windows(acc: Column) -> Column:
        return F.when(acc["current"].isNull(), acc["done"]).otherwise(
            F.array_append(acc["done"], acc["current"])
        )

    window_type = "struct<window_from timestamp_ntz, window_to timestamp_ntz, n_hours bigint, n_rows bigint>"
    empty_array = F.array().cast(f"array<{window_type}>")
    initial_acc = F.struct(
        empty_array.alias("done"), F.lit(None).cast(window_type).alias("current")
    )
    windows = sorted_totals.select(
        F.posexplode(F.aggregate("totals", initial_acc, add_hour, get_all_windows))
    )
    return windows.select((F.col("pos") + 1).cast("bigint").alias("window_no"), "col.*")
