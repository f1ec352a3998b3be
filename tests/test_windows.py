from datetime import UTC, datetime
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricroll.windows import HOUR, TimeWindow, closed_hours_end, due_window
from tests.helpers import ts


@pytest.mark.parametrize(
    ("clock", "cutoff"),
    [
        ("2024-01-20 11:00:00", "2024-01-16 11:00"),
        ("2024-01-20 11:05:07", "2024-01-16 11:00"),
        ("2024-01-20 11:59:30", "2024-01-16 11:00"),
        ("2024-01-20 00:10:00", "2024-01-16 00:00"),
    ],
)
def test_cutoff_excludes_incomplete_hour(clock, cutoff):
    assert closed_hours_end(ts(clock)) == ts(cutoff)


def test_initial_window_spans_five_days():
    assert due_window(None, ts("2024-01-20 11:05")) == TimeWindow(
        ts("2024-01-11 11:00"), ts("2024-01-16 11:00")
    )


@pytest.mark.parametrize("lag_hours", [96, 145])
def test_no_window_is_due_unless_cutoff_is_after_high_watermark(lag_hours):
    assert due_window(ts("2024-01-16 11:00"), ts("2024-01-20 11:59"), lag_hours) is None


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (ts("2024-01-02"), ts("2024-01-01")),
        (ts("2024-01-01"), ts("2024-01-01")),
        (ts("2024-01-01 00:00:00.000001"), ts("2024-01-02")),
        (ts("2024-01-01").replace(tzinfo=UTC), ts("2024-01-02").replace(tzinfo=UTC)),
    ],
)
def test_rejects_invalid_bounds(start, end):
    with pytest.raises(ValueError):
        TimeWindow(start, end)


def test_rejects_negative_lag():
    with pytest.raises(ValueError):
        due_window(None, ts("2024-01-20"), -1)


@given(
    calls=st.lists(
        st.tuples(
            st.datetimes(datetime(2024, 1, 1), datetime(2024, 3, 1)),
            st.integers(0, 200),
        )
    ),
    max_hours=st.integers(1, 99),
)
def test_windows_have_no_overlaps_or_gaps_for_any_run_time_and_lag(calls, max_hours):
    windows = []
    for run_time, lag_hours in calls:
        if window := due_window(
            windows[-1].end if windows else None, run_time, lag_hours
        ):
            assert window.end <= run_time - lag_hours * HOUR
            windows += window.split(max_hours)
    assert all(earlier.end == later.start for earlier, later in pairwise(windows))
    assert all(subwindow.hours <= max_hours for subwindow in windows)
