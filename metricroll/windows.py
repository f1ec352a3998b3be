"""Time windows, and the cutoff that determines which hours a run may deliver."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

HOUR = timedelta(hours=1)
WEEK_HOURS = 168

# Most events are loaded within four days of their event time. A job without a pointer uses a five-day lookback.
DEFAULT_LAG_HOURS = 96
FIRST_RUN_HOURS = 120


def floor_hour(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the start of its hour."""
    return timestamp.replace(minute=0, second=0, microsecond=0)


@dataclass(frozen=True)
class TimeWindow:
    """An hour-aligned, half-open interval ``[start, end)`` in the source's timezone-naive time.

    A receiver keeps only the first value it gets for an hour, so a window must never split an hour.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound.tzinfo is not None or bound != floor_hour(bound):
                raise ValueError(
                    f"window bound {bound} is not a whole hour without a zone"
                )
        if self.start >= self.end:
            raise ValueError(
                f"window start {self.start} is not before its end {self.end}"
            )

    @property
    def hours(self) -> int:
        """Length in hours."""
        return (self.end - self.start) // HOUR

    @property
    def days(self) -> list[date]:
        """The dates that overlap the window."""
        return list(
            map(
                date.fromordinal,
                range(self.start.toordinal(), (self.end - HOUR).toordinal() + 1),
            )
        )

    def split(self, max_hours: int | None) -> list[TimeWindow]:
        """Split into consecutive windows of at most ``max_hours`` each; ``None`` disables splitting."""
        step = max_hours or self.hours
        starts = [self.start + offset * HOUR for offset in range(0, self.hours, step)]
        return [
            TimeWindow(start, end)
            for start, end in zip(starts, [*starts[1:], self.end])
        ]


def closed_hours_end(as_of: datetime, lag_hours: int = DEFAULT_LAG_HOURS) -> datetime:
    """Return the cutoff before which every hour has had ``lag_hours`` for late events to arrive."""
    if lag_hours < 0:
        raise ValueError(f"the lag must not be negative, got {lag_hours}")
    return floor_hour(as_of - lag_hours * HOUR)


def due_window(
    pointer: datetime | None, as_of: datetime, lag_hours: int = DEFAULT_LAG_HOURS
) -> TimeWindow | None:
    """Return the closed hours starting at ``pointer``, or ``None`` if there are none (e.g. after a lag increase)."""
    cutoff = closed_hours_end(as_of, lag_hours)
    start = pointer or cutoff - FIRST_RUN_HOURS * HOUR
    return TimeWindow(start, cutoff) if start < cutoff else None
