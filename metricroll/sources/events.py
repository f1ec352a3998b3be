"""Event sources for metric jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.functions.predicates import (
    event_window_filter,
    in_window,
    loaded_by,
    loaded_since,
    source_scan_window,
)
from metricroll.functions.times import hour_bucket, time_literal
from metricroll.operators.counts import event_count, tally, with_missing_flags
from metricroll.operators.dense import DenseGrid, Spine, build_zero_filled_grid
from metricroll.sources.warehouse import Warehouse, WarehouseTable
from metricroll.spec import TIME_TYPES, MetricSpec
from metricroll.windows import TimeWindow


class EventSource(ABC):
    """Base class for event sources. Each aggregates events in the most efficient way for its backend."""

    @abstractmethod
    def rows(self, spec: MetricSpec) -> DataFrame:
        """Return all events as a lazily evaluated DataFrame."""

    @abstractmethod
    def tally(
        self, spec: MetricSpec, window: TimeWindow, progress: Mapping[str, Any]
    ) -> DataFrame:
        """Apply ``operators.counts.tally`` to a window. Rows outside it that ``progress`` covers may be skipped."""

    def progress(self, window: TimeWindow) -> dict[str, Any]:
        """Return the window's end as the load-time high-water mark.

        Once this window's series are stored, a later ``tally`` may skip rows loaded before the mark. It trails the
        current time by the full lag, so loads still in progress are not missed.
        """
        return {"loaded_until": window.end.isoformat()}

    def check(self, spec: MetricSpec) -> None:
        """Raise ``SchemaError`` if the event schema is incompatible with the metric."""
        spec.check_source(self.rows(spec).schema)

    def grid(self, spec: MetricSpec, window: TimeWindow) -> DenseGrid:
        """Build a zero-filled grid of the window's observed hours by all known series, for stateless callers."""
        self.check(spec)
        counts_df = checkpoint_df(self.tally(replace(spec, zero_fill=True), window, {}))
        return build_zero_filled_grid(
            Spine.observed(counts_df, window),
            counts_df.filter("is_known"),
            counts_df,
            spec.series,
        )

    def points(self, spec: MetricSpec, window: TimeWindow) -> DataFrame:
        """Return ``hour``, the series columns and ``value`` for every point a run over the window would send."""
        points_df = (
            self.grid(spec, window).points()
            if spec.zero_fill
            else self.tally(spec, window, {})
        )
        return points_df.dropna(subset="hour").select("hour", *spec.series, "value")

    def as_it_stood(
        self, spec: MetricSpec, before: datetime, as_of: datetime
    ) -> EventSource:
        """Return a point-in-time view of the events earlier than ``before`` that were loaded by ``as_of``."""
        is_visible = (F.col(spec.time_column) < time_literal(before)) & loaded_by(
            as_of, spec.load_column
        )
        return TableEvents(self.rows(spec).filter(is_visible))


@dataclass(frozen=True)
class TableEvents(EventSource):
    """An event source backed by a DataFrame."""

    events: DataFrame

    def rows(self, spec: MetricSpec) -> DataFrame:
        return with_missing_flags(self.events, spec)

    def tally(
        self, spec: MetricSpec, window: TimeWindow, progress: Mapping[str, Any]
    ) -> DataFrame:
        df = self.rows(spec)
        is_counted = event_window_filter(spec, window)
        if not spec.zero_fill:
            return tally(df.filter(is_counted), spec, is_counted)
        high_water_mark = _loaded_until(progress, spec, df)
        is_new = (
            loaded_since(high_water_mark, spec.load_column)
            if high_water_mark
            else F.lit(True)
        )
        if high_water_mark and spec.day_column:
            # Use two scans, because combining the predicates with OR would prevent pruning on either.
            return tally(df.filter(is_counted), spec, is_counted).union(
                tally(df.filter(is_new), spec, F.lit(False))
            )
        return tally(df.filter(is_counted | is_new), spec, is_counted)


@dataclass(frozen=True)
class WarehouseEvents(EventSource):
    """An event source that pushes counting and series discovery down to a SQL warehouse. No raw events are fetched."""

    spark: SparkSession
    warehouse: Warehouse
    before: datetime | None = None
    as_of: datetime | None = None

    def table(self, spec: MetricSpec) -> WarehouseTable:
        """Return the event table after validating its schema."""
        return WarehouseTable(self.spark, self.warehouse, spec, self.before, self.as_of)

    def rows(self, spec: MetricSpec) -> DataFrame:
        return self.table(spec).events

    def tally(
        self, spec: MetricSpec, window: TimeWindow, progress: Mapping[str, Any]
    ) -> DataFrame:
        table = self.table(spec)
        counts_df = table.hourly_counts(source_scan_window(spec, window))
        if spec.zero_fill:
            series_df = table.known_series(_loaded_until(progress, spec, table.events))
            counts_df = counts_df.unionByName(series_df, allowMissingColumns=True)
        sum_spec = replace(
            _pre_aggregated_spec(spec, "value"),
            time_column="hour",
            date_column="last_date",
        )
        return tally(counts_df, sum_spec, event_window_filter(sum_spec, window))

    def as_it_stood(
        self, spec: MetricSpec, before: datetime, as_of: datetime
    ) -> EventSource:
        return replace(self, before=before, as_of=as_of)


@dataclass(frozen=True)
class SharedCounts(EventSource):
    """Event counts pre-aggregated in a single scan and shared across several metrics and windows."""

    counts: DataFrame

    @classmethod
    def of(
        cls,
        events_df: DataFrame,
        specs: Sequence[MetricSpec],
        windows: Sequence[TimeWindow],
    ) -> SharedCounts:
        """Count by the dimensions of all ``specs``, which must share the same time, date and counted columns.

        Rows outside the windows get a null event time and are retained only for series discovery.
        """
        time_col = specs[0].time_column
        date_col = specs[0].date_column
        dimensions = dict.fromkeys(column for spec in specs for column in spec.series)
        scan_windows = {
            source_scan_window(spec, window) for spec in specs for window in windows
        }
        in_any_window = reduce(
            or_, (in_window(time_col, window) for window in scan_windows), F.lit(False)
        )
        grouped = events_df.groupBy(
            F.when(in_any_window, hour_bucket(F.col(time_col))).alias(time_col),
            *dimensions,
        )
        return cls(
            checkpoint_df(
                grouped.agg(
                    event_count(specs[0]).alias("n_events"),
                    F.max(date_col).alias(date_col),
                )
            )
        )

    def rows(self, spec: MetricSpec) -> DataFrame:
        return self.counts

    def check(self, spec: MetricSpec) -> None:
        super().check(_pre_aggregated_spec(spec, "n_events"))

    def tally(
        self, spec: MetricSpec, window: TimeWindow, progress: Mapping[str, Any]
    ) -> DataFrame:
        return TableEvents(self.counts).tally(
            _pre_aggregated_spec(spec, "n_events"), window, {}
        )


def as_event_source(events: DataFrame | EventSource) -> EventSource:
    """Wrap a DataFrame in ``TableEvents``, or return an ``EventSource`` unchanged."""
    return events if isinstance(events, EventSource) else TableEvents(events)


def _pre_aggregated_spec(spec: MetricSpec, count_col: str) -> MetricSpec:
    return replace(spec, counted_column=count_col, pre_counted=True, day_column=None)


def _loaded_until(
    progress: Mapping[str, Any], spec: MetricSpec, events_df: DataFrame
) -> datetime | None:
    is_incremental = (
        "loaded_until" in progress
        and dict(events_df.dtypes).get(spec.load_column) in TIME_TYPES
    )
    return datetime.fromisoformat(progress["loaded_until"]) if is_incremental else None
