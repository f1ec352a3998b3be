"""Estimate final counts for hours still receiving events, using the Cape Cod loss reserving method (Stanard, 1985).

Settled hours provide the completeness curve (the fraction of an hour's events received by each age) and the daily
seasonality. The current level is estimated from recent hours, adjusted for both. The estimate for an open hour is its
observed count plus the outstanding fraction of its expected volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df, parallelism
from metricroll.functions.predicates import in_window, loaded_by
from metricroll.functions.times import hour_bucket, hours, hours_between, time_literal
from metricroll.operators.counts import filter_countable_events, event_count, event_hour
from metricroll.operators.joins import join_null_safe
from metricroll.reports.lateness import required_lag_hours
from metricroll.spec import MetricSpec
from metricroll.windows import DEFAULT_LAG_HOURS, HOUR, TimeWindow, floor_hour

SETTLED_HOURS = 240

# Prior strengths, in events: the pooled arrival curve for each group, and a uniform profile for each hour of the day.
ARRIVAL_PRIOR_EVENTS = 3
SEASONALITY_PRIOR_EVENTS = 1


def nowcast(
    events: DataFrame,
    spec: MetricSpec,
    by: str,
    as_of: datetime,
    open_hours: int = DEFAULT_LAG_HOURS,
    settled_hours: int = SETTLED_HOURS,
) -> DataFrame:
    """Return ``seen_value`` and an ``estimate`` of the final count per ``by`` group and open hour before ``as_of``.

    Only events loaded by ``as_of``, which must be a whole hour, are used. Hours older than ``settled_hours`` are treated
    as complete and used for fitting. Their events that arrived after that cutoff count as missing at every earlier age.
    """
    if as_of != floor_hour(as_of):
        raise ValueError(f"the clock must be a whole hour, got {as_of}")
    settled_age = max(settled_hours, open_hours)
    latest_hour = time_literal(as_of - HOUR)
    age, count = F.col("age"), F.col("count")
    is_settled = age >= settled_age
    # Rows per group are bounded: recent hours by age, settled hours by lag and hour of day, and one row for the rest.
    counts = checkpoint_df(
        filter_countable_events(events, spec)
        .filter(loaded_by(as_of))
        .withColumn(
            "age", hours_between(hour_bucket(F.col(spec.time_column)), latest_hour)
        )
        .groupBy(
            by,
            F.when(age.between(0, settled_age - 1), age).alias("recent_age"),
            F.when(
                is_settled,
                F.least(
                    F.coalesce(required_lag_hours(spec), F.lit(0)), F.lit(settled_age)
                ),
            ).alias("lag"),
            F.when(is_settled, age % 24).alias("phase"),
        )
        .count()
    )

    # Align all three measures on one spine of ages in hours, which has no gaps for any group.
    age_spine = (
        counts.select(by)
        .distinct()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(settled_age))))
    )
    measures = {"recent_age": "seen_value", "lag": "arrivals", "phase": "in_phase"}
    for dimension, measure in measures.items():
        measure_counts = counts.dropna(subset=dimension).select(
            by, F.col(dimension).alias("age"), count.alias(measure)
        )
        age_spine = age_spine.unionByName(measure_counts, allowMissingColumns=True)
    all_arrivals = counts.groupBy(F.col("lag").alias("age")).agg(
        F.sum(count).alias("all_arrivals")
    )
    by_age = (
        age_spine.repartition(parallelism(events.sparkSession), by)
        .groupBy(by, age)
        .agg(*(F.sum(measure).alias(measure) for measure in measures.values()))
        .join(F.broadcast(all_arrivals), "age", "left")
        .fillna(0, [*measures.values(), "all_arrivals"])
    )

    cumulative_window = Window.partitionBy(by).orderBy(age)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pooled_completeness = (F.sum("all_arrivals").over(cumulative_window) + 1) / (
        F.sum("all_arrivals").over(group_window) + 1
    )
    completeness = (
        F.sum("arrivals").over(cumulative_window)
        + ARRIVAL_PRIOR_EVENTS * pooled_completeness
    ) / (F.sum("arrivals").over(group_window) + ARRIVAL_PRIOR_EVENTS)
    seasonality = (
        F.sum("in_phase").over(Window.partitionBy(by, age % 24))
        + SEASONALITY_PRIOR_EVENTS
    )
    level = F.sum("seen_value").over(group_window) / F.sum(
        F.col("rhythm") * F.col("arrived")
    ).over(group_window)
    return (
        by_age.withColumns({"arrived": completeness, "rhythm": seasonality})
        .withColumn(
            "estimate",
            F.col("seen_value") + level * F.col("rhythm") * (1 - F.col("arrived")),
        )
        .filter(age < open_hours)
        .select(by, (latest_hour - hours(age)).alias("hour"), "seen_value", "estimate")
    )


def backtest_nowcast(
    events: DataFrame,
    spec: MetricSpec,
    by: str,
    as_of: datetime,
    open_hours: int = DEFAULT_LAG_HOURS,
) -> DataFrame:
    """Return the nowcast for a past ``as_of`` time, joined with the ``final_value`` known now."""
    is_recent = in_window(
        spec.time_column, TimeWindow(as_of - open_hours * HOUR, as_of)
    )
    actuals = (
        events.filter(is_recent)
        .groupBy(by, event_hour(spec))
        .agg(event_count(spec).alias("final_value"))
    )
    estimates = nowcast(events, spec, by, as_of, open_hours)
    return join_null_safe(estimates, actuals, [by, "hour"], "left").fillna(
        0, ["final_value"]
    )
