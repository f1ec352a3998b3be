"""Zero fill: generate one point for every known series in every hour.

Points far outnumber counts because most points are zero. Only the counts are shuffled, into one row per series, and
each series is then exploded into hours within its partition. The points themselves are never joined against the
counts, sorted or shuffled here. The size of a series' row is bounded by the window length, regardless of event volume.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df, parallelism
from metricroll.functions.points import composite_key
from metricroll.functions.predicates import (
    any_null,
    date_range,
    event_window_filter,
    in_window,
)
from metricroll.functions.times import format_time, hours, hours_between, time_literal
from metricroll.operators.counts import tally, window_counts
from metricroll.operators.joins import join_null_safe
from metricroll.operators.ordering import number_rows
from metricroll.spec import MetricSpec
from metricroll.windows import HOUR, WEEK_HOURS, TimeWindow

# Over a century of hours. Spine size depends only on the time range, not on event volume.
MAX_SPINE_HOURS = 1_000_000


def _check_spine_size(n_hours: int) -> None:
    if n_hours > MAX_SPINE_HOURS:
        raise ValueError(
            f"more than {MAX_SPINE_HOURS:,} hours to fill; cut the work into shorter windows"
        )


@dataclass(frozen=True)
class Spine:
    """Time spine for zero fill. ``hours`` has ``size`` rows, each with an ``hour`` and its zero-based ``slot``."""

    hours: DataFrame
    size: int

    @classmethod
    def observed(cls, counts: DataFrame, within: TimeWindow | None = None) -> Spine:
        """Build a spine from the distinct hours in ``counts``, optionally restricted to the window ``within``.

        The hours are materialized so that all downstream steps see the same set. Unless the window already fits the
        size limit, their count is checked before they are collected to the driver.
        """
        distinct_hours = (
            counts.filter(in_window("hour", within)).select("hour").distinct()
        )
        if within is None or within.hours > MAX_SPINE_HOURS:
            distinct_hours = checkpoint_df(distinct_hours)
            _check_spine_size(distinct_hours.count())
        hours_table = distinct_hours.toArrow()
        numbered = hours_table.sort_by("hour").append_column(
            "slot", [range(hours_table.num_rows)]
        )
        hours_df = counts.sparkSession.createDataFrame(
            numbered, "hour timestamp_ntz, slot int"
        )
        return cls(hours_df, hours_table.num_rows)

    @classmethod
    def calendar(cls, spark: SparkSession, window: TimeWindow) -> Spine:
        """Build a spine covering every hour of ``window``."""
        _check_spine_size(window.hours)
        slots = spark.range(window.hours, numPartitions=1).select(
            F.col("id").cast("int").alias("slot")
        )
        return cls(
            slots.withColumn("hour", time_literal(window.start) + hours(F.col("slot"))),
            window.hours,
        )

    def as_array(self, column: str, *, reverse: bool = False) -> Column:
        """Collect a string column of the spine into a constant array ordered by slot."""
        values = [
            value
            for _, value in sorted(
                self.hours.select("slot", column).collect(), reverse=reverse
            )
        ]
        return F.from_json(F.lit(json.dumps(values)), "array<string>")

    def attach_to(self, df: DataFrame, on: str) -> DataFrame:
        """Join the spine to ``df`` on ``slot`` or ``hour``. The spine's size limit makes it safe to broadcast."""
        return df.join(F.broadcast(self.hours), on)


@dataclass(frozen=True)
class DenseGrid:
    """The cross product of ``spine`` hours and ``catalogue`` series, not yet expanded into rows.

    Compute anything that depends only on the series or only on the hour here, to avoid repeating it per point.

    Attributes:
        catalogue: Exactly one row per series. Columns not in ``series`` are passed through to its points.
        counts: ``hour``, series and ``value``. Rows outside the spine or catalogue are ignored.
    """

    spine: Spine
    catalogue: DataFrame
    counts: DataFrame
    series: Sequence[str]

    def with_series_columns(self, **columns: Column) -> DenseGrid:
        """Add columns that are computed once per series."""
        return replace(self, catalogue=self.catalogue.withColumns(columns))

    def with_hour_columns(self, **columns: Column) -> DenseGrid:
        """Add columns that are computed once per hour."""
        return replace(
            self, spine=replace(self.spine, hours=self.spine.hours.withColumns(columns))
        )

    def cells(self) -> DataFrame:
        """Return the series columns, ``slot`` and ``value`` of each non-zero count whose hour is in the spine."""
        return self.spine.attach_to(self.counts.filter("value <> 0"), "hour").select(
            *self.series, "slot", "value"
        )

    def timelines(self) -> DataFrame:
        """Return the catalogue with each series' ``cells`` as a sorted array of ``(slot, value)``."""
        # The catalogue adds one null-cell row per known series. Unlike an equi-join, grouping matches null keys.
        cells_df = self.cells().select(
            *self.series, F.struct("slot", "value").alias("cells")
        )
        extra_cols = [
            column for column in self.catalogue.columns if column not in self.series
        ]
        return (
            cells_df.unionByName(self.catalogue, allowMissingColumns=True)
            .repartition(parallelism(cells_df.sparkSession), *self.series)
            .groupBy(*self.series)
            .agg(
                *(
                    F.first(column, ignorenulls=True).alias(column)
                    for column in extra_cols
                ),
                F.sort_array(F.collect_list("cells")).alias("cells"),
                F.bool_or(F.isnull("cells")).alias("_known"),
            )
            .filter("_known")
            .drop("_known")
        )

    def points(self) -> DataFrame:
        """Return one row per series and hour, with the catalogue columns, spine columns and ``value``."""
        filled = self.timelines().withColumn(
            "cells", densify_counts("cells", self.spine.size)
        )
        # posexplode_outer stops the optimizer from inferring a filter that would zero-fill every series twice.
        exploded = filled.select(
            *self.catalogue.columns, F.posexplode_outer("cells").alias("slot", "value")
        )
        return self.spine.attach_to(exploded, "slot")

    def points_in_order(self, tile_size: int = 1000) -> DataFrame:
        """Return ``hour``, series and ``value``, globally ordered across partitions by hour, then series.

        Each partition covers a contiguous range of that order. It receives the counts in its range and one copy of
        each *tile* (block of consecutive series) it needs. Points are generated in order, so they are neither
        shuffled nor sorted.
        """
        catalogue = checkpoint_df(self.catalogue.select(*self.series))
        num_partitions = parallelism(self.counts.sparkSession)
        n_tiles = -(-catalogue.count() // tile_size)
        partition_id = F.expr(
            f"int((slot * {n_tiles}L + tile) * {num_partitions} div {max(1, self.spine.size * n_tiles)}) AS part"
        )
        ranked = checkpoint_df(number_rows(catalogue, [], self.series, "rank"))
        tile = F.expr(f"rank div {tile_size} AS tile")

        cell = F.expr(f"struct(rank % {tile_size} AS slot, value) AS cell")
        cells = (
            join_null_safe(self.cells(), ranked, self.series)
            .select("slot", tile, cell)
            .select("*", partition_id)
        )
        slots = F.expr(
            f"explode(slice(sequence(0, {self.spine.size}), 1, {self.spine.size})) AS slot"
        )
        tile_slots = (
            ranked.filter(f"rank % {tile_size} = 0")
            .select(slots, tile)
            .select("*", partition_id)
        )
        tiles = ranked.groupBy(tile).agg(
            F.sort_array(F.collect_list(F.struct(*self.series))).alias("keys")
        )
        packed = (
            cells.unionByName(tile_slots, allowMissingColumns=True)
            .unionByName(
                tile_slots.drop("slot").distinct().join(tiles, "tile"),
                allowMissingColumns=True,
            )
            .repartitionById(num_partitions, "part")
            .groupBy("part", "tile", "slot")
            .agg(
                F.first("keys").alias("keys"),
                F.sort_array(F.collect_list("cell")).alias("cells"),
            )
            .withColumn(
                "keys",
                F.first("keys", ignorenulls=True).over(
                    Window.partitionBy("part", "tile")
                ),
            )
        )
        ordered = self.spine.attach_to(packed, "slot").sortWithinPartitions(
            "slot", "tile"
        )
        points = F.arrays_zip(
            "keys", densify_counts("cells", "size(keys)").alias("value")
        )
        return ordered.select("hour", F.inline_outer(points)).select(
            "hour", "keys.*", "value"
        )


def densify_counts(cells: str, size: int | str) -> Column:
    """Expand sparse cells into a zero-filled array of length ``size`` in a single pass.

    ``cells`` names a column holding a sorted array of ``(slot, value)``. ``size`` may also be a column name.
    """

    def build_zeros_sql(prev_cell: str, end_slot: int | str) -> str:
        return f"array_repeat(0L, int({end_slot} - coalesce({prev_cell}.slot + 1, 0)))"

    padded_cell = f"concat({build_zeros_sql(f'get({cells}, place - 1)', 'cell.slot')}, array(cell.value))"
    trailing_zeros = build_zeros_sql(f"try_element_at({cells}, -1)", size)
    return F.expr(
        f"concat(flatten(transform({cells}, (cell, place) -> {padded_cell})), {trailing_zeros})"
    )


def build_zero_filled_grid(
    spine: Spine, catalogue: DataFrame, counts: DataFrame, series: Sequence[str]
) -> DenseGrid:
    """Build a grid for the series in ``catalogue``, dropping any duplicates and extra columns."""
    return DenseGrid(spine, catalogue.select(*series).distinct(), counts, series)


def build_event_grid(
    events: DataFrame,
    spec: MetricSpec,
    window: TimeWindow | None,
    *,
    catalogue: DataFrame | None = None,
) -> DenseGrid:
    """Build a grid of the known series and the observed hours of ``window`` in one pass over ``events``.

    Discovering the known series requires a full history scan. Pass a stored ``catalogue`` to read only the window.
    """
    spec.check_source(events.schema)
    window_filter = event_window_filter(spec, window)
    counts = checkpoint_df(
        tally(
            events if catalogue is None else events.filter(window_filter),
            spec,
            window_filter,
        )
    )
    known_series = counts.filter("is_known") if catalogue is None else catalogue
    return build_zero_filled_grid(
        Spine.observed(counts, window), known_series, counts, spec.series
    )


def dense_rollup(
    events: DataFrame, spec: MetricSpec, window: TimeWindow | None = None
) -> DataFrame:
    """Return ``hour``, series and ``value`` for every observed hour and known series, filling gaps with 0."""
    return (
        build_event_grid(events, spec, window)
        .points()
        .select("hour", *spec.series, "value")
    )


def calendar_rollup(
    events: DataFrame, spec: MetricSpec, window: TimeWindow
) -> DataFrame:
    """Like ``dense_rollup``, but for every hour of the window. Outages appear as zeros with ``hour_observed`` false."""
    calendar = Spine.calendar(events.sparkSession, window)
    grid = build_event_grid(events, spec, window)
    observed = grid.spine.hours.select("hour", F.lit(True).alias("hour_observed"))
    flagged = replace(
        calendar,
        hours=calendar.hours.join(observed, "hour", "left").fillna(
            False, ["hour_observed"]
        ),
    )
    return (
        replace(grid, spine=flagged)
        .points()
        .select("hour", *spec.series, "value", "hour_observed")
    )


def active_series_rollup(
    events: DataFrame,
    spec: MetricSpec,
    window: TimeWindow,
    alive_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Zero-fill a series only while it is active: each hour in which it has a row and the next ``alive_hours - 1``.

    Each fill range stops before the series' next hour with a row, so no duplicate points are generated.
    """
    lookback = TimeWindow(window.start - (alive_hours - 1) * HOUR, window.end)
    offset = hours_between(time_literal(window.start), F.col("hour"))
    event_offset = F.col("_own")
    next_offset = F.lead(event_offset).over(
        Window.partitionBy(*spec.series).orderBy(event_offset)
    )
    counts = checkpoint_df(window_counts(events, spec, lookback))
    spine = Spine.observed(counts, window)
    active_hours = (
        counts.select(*spec.series, "value", offset.alias("_own"))
        .repartition(parallelism(events.sparkSession), *spec.series)
        .withColumn(
            "_end",
            F.least(next_offset, event_offset + alive_hours, F.lit(window.hours)),
        )
        .filter(F.col("_end") > 0)
        .withColumn(
            "_offset",
            F.explode(
                F.sequence(F.greatest(event_offset, F.lit(0)), F.col("_end") - 1)
            ),
        )
    )
    points = replace(spine, hours=spine.hours.withColumn("_offset", offset)).attach_to(
        active_hours, "_offset"
    )
    value = F.when(F.col("_offset") == event_offset, F.col("value")).otherwise(0)
    return points.select("hour", *spec.series, value.alias("value"))


def date_filtered_rollup(
    events: DataFrame, spec: MetricSpec, start_date: date, end_date: date
) -> DataFrame:
    """Reproduce the zero fill of warehouse scripts, for comparison with their output.

    Rows are filtered on their date column, and counts are matched to the grid as if joined on the string
    ``match_key``. A null dimension makes that key null, so such a series reports only zeros.
    """
    counts = checkpoint_df(
        tally(events, spec, date_range(spec.date_column, start_date, end_date))
    )
    return (
        build_zero_filled_grid(
            Spine.observed(counts),
            counts.filter("is_known"),
            counts.filter(~any_null(*spec.series)),
            spec.series,
        )
        .with_hour_columns(_hour_key=format_time(F.col("hour")))
        .with_series_columns(_series_key=composite_key(*map(F.col, spec.series)))
        .points()
        .withColumn(
            "match_key", composite_key(F.col("_hour_key"), F.col("_series_key"))
        )
        .select("hour", *spec.series, "match_key", "value")
    )
