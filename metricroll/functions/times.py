"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts timestamps in a daylight
saving (DST) gap. These functions use intervals instead, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Interval casts truncate toward zero. Measuring from 0001-01-01 means they always round down.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH_SECONDS = int((datetime(1970, 1, 1) - _ORIGIN).total_seconds())


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.lit(count).cast("interval hour")


def _since_origin(time: Column) -> Column:
    return time.cast("timestamp_ntz") - time_literal(_ORIGIN)


def hour_bucket(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return time_literal(_ORIGIN) + _since_origin(time).cast("interval hour")


def hour_ceiling(time: Column) -> Column:
    """Round ``time`` up to the hour, leaving whole hours unchanged."""
    return hour_bucket(time + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))


def epoch_day(column: str) -> Column:
    """Convert a timestamp to days since 1970-01-01."""
    return F.unix_date(F.to_date(column))


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed number of full hours from ``start`` to ``end``."""
    return (end - start).cast("interval hour").cast("bigint")


def interval_seconds(start: Column, end: Column) -> Column:
    """Return the signed number of seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column, zone: Column | str = "UTC") -> Column:
    """Convert a local time in ``zone`` to Unix seconds, rounding down.

    Nonexistent and ambiguous local times use the UTC offset in effect before the transition.
    """
    utc_time = F.convert_timezone(F.lit(zone), F.lit("UTC"), time)
    return _since_origin(utc_time).cast("bigint") - _UNIX_EPOCH_SECONDS


def adjust_for_dst_gap(time: Column, zone: str) -> Column:
    """Shift a time in a DST gap of ``zone`` to the valid local time for that instant. Other times are unchanged."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), F.convert_timezone(F.lit(zone), F.lit("UTC"), time)
    )


def format_time(time: Column) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)
