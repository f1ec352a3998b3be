"""Seasonal baseline for a series' hourly volume: its level times an hour-of-day factor times a weekday factor.

Most series have too few events to estimate their own seasonality. Series that peak at a similar time of day are
therefore pooled, and each is shrunk toward its pool. The fewer events a series has, the stronger the shrinkage.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.functions.arrays import histogram, normalize_array, sum_arrays
from metricroll.functions.times import hours_between, time_literal
from metricroll.operators.counts import window_counts
from metricroll.operators.dense import DenseGrid, Spine
from metricroll.spec import MetricSpec
from metricroll.windows import HOUR, WEEK_HOURS, TimeWindow

NUM_POOLS = 8

# Prior strength of the pool, in events, relative to a series' own hour-of-day and weekday histograms.
HOUR_PRIOR_EVENTS = 200
WEEKDAY_PRIOR_EVENTS = 500

# Inactivity at either end of the history is treated as random for this many mean inter-arrival times (at least a day).
CHANCE_GAPS = 5

# Half-life of the level during any further trailing inactivity, since the series may have been discontinued.
DECAY_HOURS = 72


def fit_baseline(events: DataFrame, spec: MetricSpec, history: TimeWindow) -> DataFrame:
    """Fit a ``level``, 24 ``hour_factors`` and 7 ``weekday_factors`` for each series with an event in ``history``."""
    angle = F.col("hour_of_day") * (2 * math.pi / 24)
    peak_angle = F.atan2(
        *(
            F.sum((trig_fn(angle) * 1000).cast("bigint") * F.col("value"))
            for trig_fn in (F.sin, F.cos)
        )
    )
    per_series = checkpoint_df(
        window_counts(events, spec, history)
        .filter(F.col("value") > 0)
        .withColumns({"hour_of_day": F.hour("hour"), "weekday": F.weekday("hour")})
        .groupBy(*spec.series)
        .agg(
            _decayed_event_rate(
                F.sum("value"), F.min("hour"), F.max("hour"), history
            ).alias("level"),
            F.pmod(
                F.rint(peak_angle * (NUM_POOLS / (2 * math.pi))).cast("int"),
                F.lit(NUM_POOLS),
            ).alias("pool"),
            histogram("hour_of_day", 24, "value").alias("by_hour"),
            histogram("weekday", 7, "value").alias("by_weekday"),
        )
    )
    pools = per_series.groupBy("pool").agg(
        _smooth_shares(sum_arrays("by_hour", 24)).alias("pool_by_hour"),
        _smooth_shares(sum_arrays("by_weekday", 7)).alias("pool_by_weekday"),
    )
    hour_weights = _shrink_toward_pool("by_hour", HOUR_PRIOR_EVENTS)
    # Normalize by exposure, since some weekdays occur more often in the history than others.
    weekday_weights = F.zip_with(
        _shrink_toward_pool("by_weekday", WEEKDAY_PRIOR_EVENTS),
        F.lit(_hours_per_weekday(history)),
        lambda n_events, n_hours: n_events / n_hours,
    )
    return per_series.join(F.broadcast(pools), "pool").select(
        *spec.series,
        "level",
        F.transform(normalize_array(hour_weights), lambda share: share * 24).alias(
            "hour_factors"
        ),
        F.transform(normalize_array(weekday_weights), lambda share: share * 7).alias(
            "weekday_factors"
        ),
    )


def compare_with_baseline(
    events: DataFrame, spec: MetricSpec, baseline: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return ``value`` and ``forecast`` for every series in ``baseline`` and every calendar hour in ``window``."""
    spine = Spine.calendar(events.sparkSession, window)
    forecast = (
        F.col("level")
        * F.get("hour_factors", "hour_of_day")
        * F.get("weekday_factors", "weekday")
    )
    return (
        DenseGrid(spine, baseline, window_counts(events, spec, window), spec.series)
        .with_hour_columns(hour_of_day=F.hour("hour"), weekday=F.weekday("hour"))
        .points()
        .select("hour", *spec.series, "value", forecast.alias("forecast"))
    )


def _decayed_event_rate(
    n_events: Column, first_hour: Column, last_hour: Column, history: TimeWindow
) -> Column:
    """Return events per hour while the series was active, with exponential decay for trailing inactivity."""
    grace_hours = F.greatest(CHANCE_GAPS * history.hours / n_events, F.lit(24))
    leading_gap = F.greatest(
        hours_between(time_literal(history.start), first_hour) - grace_hours, F.lit(0)
    )
    trailing_gap = F.greatest(
        hours_between(last_hour, time_literal(history.end)) - grace_hours, F.lit(0)
    )
    return (
        n_events
        / (history.hours - leading_gap - trailing_gap)
        * F.pow(0.5, trailing_gap / DECAY_HOURS)
    )


def _smooth_shares(counts: Column) -> Column:
    """Normalize counts with add-one (Laplace) smoothing, so that no bin has zero probability."""
    return normalize_array(F.transform(counts, lambda count: count + 1))


def _shrink_toward_pool(column: str, prior_events: int) -> Column:
    return F.zip_with(
        column,
        f"pool_{column}",
        lambda count, pool_share: count + prior_events * pool_share,
    )


def _hours_per_weekday(history: TimeWindow) -> list[int]:
    if history.hours < WEEK_HOURS:
        raise ValueError("the history must cover a week")
    weekdays = Counter(
        (history.start + offset * HOUR).weekday() for offset in range(history.hours)
    )
    return [weekdays[day] for day in range(7)]
