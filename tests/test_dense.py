from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from metricroll.operators import dense
from metricroll.operators.dense import (
    calendar_rollup,
    date_filtered_rollup,
    dense_rollup,
    build_event_grid,
    active_series_rollup,
)
from metricroll.schema import SchemaError
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import TimeWindow
from tests.helpers import ts, event, make_events_df, collect_sorted

WINDOW = TimeWindow(ts("2016-08-19 10:00"), ts("2016-08-19 14:00"))


@pytest.fixture(scope="module")
def events(spark):
    return make_events_df(
        spark,
        [
            event("2014-12-31 23:59:59", 40),  # before the history cutoff
            event("2015-01-01 00:00:00", 30),  # inactive series
            event("2016-08-19 09:59:59", 10),
            event("2016-08-19 10:00:00", 10, served_id=9_000_000_004),
            event("2016-08-19 10:30:00", 10, served_id=None),
            event("2016-08-19 10:59:59.999999", 10, served_id=9_000_000_004),
            event("2016-08-19 11:15:00", 20),
            event("2016-08-19 11:20:00", 10, channel_id=None),
            event(
                "2016-08-19 13:10:00", 20, served_id=None
            ),  # not counted, but marks the hour as observed
            event("2016-08-19 14:00:00", 10),
            event("2016-08-20 08:00:00", 50),  # first seen after the window
        ],
    )


def count_and_sum(points_df):
    return tuple(points_df.agg(F.count("*"), F.sum("value")).first())


def test_every_known_series_has_a_point_in_every_observed_hour(events):
    rollup_df = dense_rollup(events, STANDARD_METRIC, WINDOW)
    points = collect_sorted(
        rollup_df, F.hour("hour"), "institution_id", "channel_id", "value"
    )
    series = [(10, None), (10, 1), (20, 1), (30, 1), (50, 1)]
    counts = {(10, 10, 1): 2, (11, 20, 1): 1, (11, 10, None): 1}
    assert points == [
        (hour, *key, counts.get((hour, *key), 0))
        for hour in (10, 11, 13)
        for key in series
    ]


def test_counts_rows_when_counted_column_is_none(events):
    assert count_and_sum(
        dense_rollup(events, replace(STANDARD_METRIC, counted_column=None), WINDOW)
    ) == (15, 6)


def test_empty_hour_has_no_points(events):
    assert dense_rollup(
        events,
        STANDARD_METRIC,
        TimeWindow(ts("2016-08-19 12:00"), ts("2016-08-19 13:00")),
    ).isEmpty()


def test_calendar_rollup_zero_fills_empty_hours(events):
    points_df = calendar_rollup(events, STANDARD_METRIC, WINDOW)
    assert count_and_sum(points_df) == (20, 4)
    assert (
        collect_sorted(points_df.filter("not hour_observed"), F.hour("hour"), "value")
        == [(12, 0)] * 5
    )


def test_string_join_key_yields_zero_for_series_with_null_dimension(events):
    points_df = date_filtered_rollup(
        events, STANDARD_METRIC, date(2016, 8, 19), date(2016, 8, 19)
    )
    assert count_and_sum(points_df) == (25, 5)
    assert (
        collect_sorted(points_df.filter("channel_id is null"), "match_key", "value")
        == [(None, 0)] * 5
    )
    assert collect_sorted(points_df.filter("value = 2"), "match_key") == [
        ("2016-08-19 10:00:00+10+1+1+1+1",)
    ]


def test_series_is_zero_filled_only_while_active(events):
    points_df = active_series_rollup(events, STANDARD_METRIC, WINDOW, alive_hours=3)
    assert collect_sorted(
        points_df, "institution_id", "channel_id", F.hour("hour"), "value"
    ) == [
        (10, None, 11, 1),
        (10, None, 13, 0),
        (10, 1, 10, 2),
        (10, 1, 11, 0),
        (20, 1, 11, 1),
        (20, 1, 13, 0),
    ]


def test_explicit_catalogue_determines_grid_series(spark, events):
    catalogue_df = make_events_df(
        spark, [event(None, 20), event(None, 20), event(None, 99)]
    )
    points_df = build_event_grid(
        events, STANDARD_METRIC, WINDOW, catalogue=catalogue_df
    ).points()
    assert collect_sorted(points_df, "institution_id", "value") == [
        (20, 0),
        (20, 0),
        (20, 1),
        (99, 0),
        (99, 0),
        (99, 0),
    ]


def test_timestamp_ltz_column_uses_session_time_zone(events):
    ltz_df = events.withColumn("served_ts", F.col("served_ts").cast("timestamp"))
    assert collect_sorted(
        dense_rollup(ltz_df, STANDARD_METRIC, WINDOW)
    ) == collect_sorted(dense_rollup(events, STANDARD_METRIC, WINDOW))


def test_schema_error_lists_all_missing_and_mistyped_columns(events):
    invalid_df = events.drop("channel_id").withColumn("served_ts", F.lit("soon"))
    with pytest.raises(SchemaError, match="served_ts is string.*channel_id is missing"):
        dense_rollup(invalid_df, STANDARD_METRIC, WINDOW)


def test_exceeding_max_spine_hours_raises_instead_of_truncating(events, monkeypatch):
    monkeypatch.setattr(dense, "MAX_SPINE_HOURS", 2)
    with pytest.raises(ValueError, match="shorter windows"):
        dense_rollup(events, STANDARD_METRIC)


@pytest.mark.parametrize("tile_size", [1, 2, 1000])
def test_points_are_ordered_regardless_of_tile_size(events, tile_size):
    ordered_df = build_event_grid(events, STANDARD_METRIC, WINDOW).points_in_order(
        tile_size
    )
    assert list(map(tuple, ordered_df.collect())) == collect_sorted(
        dense_rollup(events, STANDARD_METRIC, WINDOW)
    )
