"""Row predicates. Range filters compare an untransformed column with literals to allow predicate pushdown."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricroll.functions.times import adjust_for_dst_gap, time_literal
from metricroll.spec import MetricSpec
from metricroll.windows import HOUR, TimeWindow


def time_range_half_open(column: str, start: datetime, end: datetime) -> Column:
    """Match timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (F.col(column) >= time_literal(start)) & (F.col(column) < time_literal(end))


def time_range_closed(column: str, start: datetime, end: datetime) -> Column:
    """Match timestamps from ``start`` to ``end``, inclusive."""
    return F.col(column).between(time_literal(start), time_literal(end))


def in_window(column: str, window: TimeWindow | None) -> Column:
    """Match timestamps in ``window``, or all non-null timestamps if no window is given."""
    return (
        time_range_half_open(column, window.start, window.end)
        if window
        else F.isnotnull(column)
    )


def date_range(column: str, start: date, end: date) -> Column:
    """Match dates from ``start`` to ``end``, inclusive."""
    return F.col(column).between(start, end)


def event_time(spec: MetricSpec) -> Column:
    """Return the event time to aggregate by. Times in a DST gap move to the next hour, with the same Unix time."""
    time = F.col(spec.time_column)
    return (
        adjust_for_dst_gap(time.cast("timestamp_ntz"), spec.time_zone)
        if spec.clock_may_skip
        else time
    )


def source_scan_window(spec: MetricSpec, window: TimeWindow) -> TimeWindow:
    """Return the source time range to scan for ``window``. A one-day lookback covers any historical clock gap."""
    return (
        TimeWindow(window.start - 24 * HOUR, window.end)
        if spec.clock_may_skip
        else window
    )


def event_window_filter(spec: MetricSpec, window: TimeWindow | None) -> Column:
    """Match the events counted in ``window``, with partition pruning on ``day_column`` if it is set."""
    if window is None:
        return F.isnotnull(spec.time_column)
    scan_window = source_scan_window(spec, window)
    predicate = in_window(spec.time_column, scan_window)
    if scan_window != window:
        predicate &= (event_time(spec) >= time_literal(window.start)) & (
            event_time(spec) < time_literal(window.end)
        )
    if spec.day_column is not None:
        predicate &= date_range(
            spec.day_column, scan_window.days[0], scan_window.days[-1]
        )
    return predicate


def history_floor_filter(spec: MetricSpec) -> Column:
    """Match rows dated on or after ``spec.known_since``, which determine the set of known series."""
    return F.col(spec.date_column) >= spec.known_since


def loaded_by(as_of: datetime, column: str = "updated_ts") -> Column:
    """Match rows loaded at or before ``as_of``. Rows with a null load time always match."""
    return F.isnull(column) | (F.col(column) <= time_literal(as_of))


def loaded_since(since: datetime, column: str = "updated_ts") -> Column:
    """Match rows loaded at or after ``since``. Rows with a null load time may be new, so they always match."""
    return F.isnull(column) | (F.col(column) >= time_literal(since))


def valid_transaction_flag(column: str) -> Column:
    """Return 1 for a valid transaction id, else 0. Null and ids of 1 or less mean no transaction."""
    return F.when(F.col(column) > 1, 1).otherwise(0)


def any_null(*columns: str) -> Column:
    """Match rows with a null in at least one of the columns."""
    return F.greatest(F.lit(False), *map(F.isnull, columns))


def is_accepted(column: str = "status") -> Column:
    """Return whether an HTTP status is 2xx. A null status (no response) counts as a failure."""
    return F.expr(f"coalesce({column} >= 200 AND {column} <= 299, false)")
