"""Reports on late-arriving events and lag selection. Events with a null load time are never considered late."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.functions.times import hour_bucket, hour_ceiling, hours, hours_between
from metricroll.operators.counts import (
    filter_countable_events,
    event_hour,
    hourly_counts,
)
from metricroll.operators.versions import UPDATED_COLUMN
from metricroll.spec import MetricSpec
from metricroll.windows import DEFAULT_LAG_HOURS


def required_lag_hours(spec: MetricSpec) -> Column:
    """Return the minimum lag for an event to be on time, in whole hours after its hour ends, or null if unknown."""
    delay_hours = (
        hours_between(
            hour_bucket(F.col(spec.time_column)), hour_ceiling(F.col(UPDATED_COLUMN))
        )
        - 1
    )
    return F.when(F.isnotnull(UPDATED_COLUMN), F.greatest(delay_hours, F.lit(0)))


def delivery_run_time(hour: Column, run_at: time, lag_hours: int) -> Column:
    """Return the timestamp of the first daily run at least ``lag_hours`` after the end of ``hour``."""
    run_offset = timedelta(
        hours=run_at.hour, minutes=run_at.minute, seconds=run_at.second
    )
    # Round the earliest eligible time up to a run date: subtract the run offset, add just under a day, and truncate.
    run_date = F.to_date(
        hour
        + hours(lag_hours + 1)
        + F.lit(timedelta(days=1, microseconds=-1) - run_offset)
    )
    return run_date.cast("timestamp_ntz") + F.lit(run_offset)


def late_event_losses(
    events: DataFrame,
    spec: MetricSpec,
    by: str,
    run_at: time,
    lag_hours: int = DEFAULT_LAG_HOURS,
) -> DataFrame:
    """Count events loaded after their hour was delivered, and the undercounted points, per daily run and ``by``."""
    point_counts = (
        filter_countable_events(events, spec)
        .withColumn("hour", event_hour(spec))
        .withColumn("run_ts", delivery_run_time(F.col("hour"), run_at, lag_hours))
        .groupBy("run_ts", "hour", *spec.series)
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col(UPDATED_COLUMN) > F.col("run_ts")).alias("n_lost"),
        )
    )
    return point_counts.groupBy("run_ts", by).agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_lost").alias("n_lost"),
        (F.sum("n_lost") / F.sum("n_events")).alias("lost_share"),
        F.count_if(F.col("n_lost") > 0).alias("short_points"),
    )


def lag_tradeoff(events: DataFrame, spec: MetricSpec, lags: Sequence[int]) -> DataFrame:
    """Count the complete, undercounted and false-zero points for each candidate lag in a single scan."""
    lags = sorted(set(lags))
    point_counts = hourly_counts(
        filter_countable_events(events, spec).withColumn(
            "_needed", required_lag_hours(spec)
        ),
        spec,
        **{f"late_{lag}": F.count_if(F.col("_needed") > lag) for lag in lags},
    )

    def summarize_lag(lag: int) -> Column:
        late_count = F.col(f"late_{lag}")
        value = F.col("value")
        return F.struct(
            F.lit(lag).alias("lag_hours"),
            F.count_if(late_count == 0).alias("n_complete"),
            F.count_if((late_count > 0) & (late_count < value)).alias("n_short"),
            F.count_if(late_count == value).alias("n_false_zero"),
            (F.sum(value - late_count) / F.sum(value)).alias("event_share"),
        )

    return point_counts.agg(
        F.array(*map(summarize_lag, lags)).alias("outcomes")
    ).select(F.inline("outcomes"))


def recommended_lags(
    events: DataFrame,
    spec: MetricSpec,
    by: str,
    percentiles: Sequence[int] = (50, 95, 99),
    current_lag: int = DEFAULT_LAG_HOURS,
) -> DataFrame:
    """Compute exact percentiles of the lag required for events to be on time, grouped by ``by``.

    Percentiles come from a histogram with one row per whole hour of lag, so its size is independent of event volume.
    """
    lag, count = F.col("lag"), F.col("count")
    histogram = (
        filter_countable_events(events, spec)
        .dropna(subset=UPDATED_COLUMN)
        .groupBy(by, required_lag_hours(spec).alias("lag"))
        .count()
    )
    window = Window.partitionBy(by)
    cumulative_counts = histogram.withColumns(
        {
            "within": F.sum(count).over(window.orderBy(lag)),
            "all": F.sum(count).over(window),
        }
    )
    return cumulative_counts.groupBy(by).agg(
        F.sum(count).alias("n_events"),
        *(
            F.min(F.when(F.col("within") * 100 >= F.col("all") * p, lag)).alias(
                f"lag_{p}"
            )
            for p in percentiles
        ),
        F.max(lag).alias("lag_max"),
        (F.sum(F.when(lag <= current_lag, count).otherwise(0)) / F.sum(count)).alias(
            f"share_within_{current_lag}"
        ),
    )
