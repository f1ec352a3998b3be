"""Monitor a stream for new and inactive series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricroll.cluster import checkpoint_df
from metricroll.functions.predicates import history_floor_filter
from metricroll.functions.times import epoch_day, hours, time_literal
from metricroll.operators.joins import join_null_safe
from metricroll.plans.merges import reduce_by
from metricroll.spec import MetricSpec
from metricroll.streaming.closed_hours import aggregate_closed_hours
from metricroll.streaming.runner import StreamContext
from metricroll.windows import DEFAULT_LAG_HOURS

CATALOGUE = "catalogue"
ALERTS = "alerts"
LAST_SEEN = "last_seen"


def register_new_series(
    events: DataFrame, spec: MetricSpec, context: StreamContext
) -> StreamingQuery:
    """Add each series to the ``catalogue`` table once, when its first qualifying row arrives.

    ``wave`` is the 1-based number of that micro-batch, and ``first_served_ts`` is the series' earliest event time in it.
    """

    def append_new_series(batch_df: DataFrame, batch_id: int) -> None:
        catalogue = context.table(CATALOGUE)
        series_df = batch_df.groupBy(*spec.series).agg(
            F.lit(batch_id + 1).alias("wave"),
            F.min(spec.time_column).alias("first_served_ts"),
        )
        new_df = (
            join_null_safe(series_df, catalogue.read(), spec.series, "left_anti")
            if catalogue.exists
            else series_df
        )
        catalogue.append(new_df, load=batch_id)

    return context.for_each_batch(
        events.filter(history_floor_filter(spec)).select(
            *spec.series, spec.time_column
        ),
        append_new_series,
    )


def track_inactivity_alerts(
    events: DataFrame,
    spec: MetricSpec,
    context: StreamContext,
    max_gap_hours: int = 24,
    lag_hours: int = DEFAULT_LAG_HOURS,
) -> StreamingQuery:
    """Maintain the ``alerts`` table, with one row each time a series has no events for more than ``max_gap_hours``.

    An alert is raised with a null ``resumed_ts`` as soon as the gap appears in the closed hours. If the series resumes,
    the same row is updated with that timestamp. Events are aggregated to the first and last timestamp of each hour,
    which preserves every gap longer than an hour and keeps a high-volume series as small as any other.
    """
    if max_gap_hours < 1:
        raise ValueError(f"a silence must last at least an hour, got {max_gap_hours}")

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        closed_df = checkpoint_df(batch_df)
        alerts = context.table(ALERTS)
        last_seen = context.table(LAST_SEEN)
        closed_until = closed_df.agg(F.max("hour") + hours(1)).first()[0]
        if closed_until is None and alerts.exists:
            return
        activity_df = closed_df.filter(~F.col("is_tick")).select(
            *spec.series, "first", "last", F.lit(False).alias("alerted")
        )
        if last_seen.exists:
            activity_df = activity_df.unionByName(last_seen.read())
        gaps_df = checkpoint_df(
            _find_inactivity_gaps(
                activity_df, spec, closed_until or datetime.min, max_gap_hours
            )
        )

        is_open = F.isnull("resumed_ts")
        updates_df = gaps_df.filter(F.col("is_silence") & ~(is_open & F.col("alerted")))
        alerts.merge(
            updates_df.select(
                *spec.series, F.col("last").alias("silent_since"), "resumed_ts"
            ),
            reduce_by([*spec.series, "silent_since"], resumed_ts=F.max),
            ordinal=epoch_day("silent_since"),
            load=batch_id,
        )
        latest_df = gaps_df.filter(is_open).select(
            *spec.series, "first", "last", F.col("is_silence").alias("alerted")
        )
        last_seen.replace(latest_df, load=batch_id)

    return context.for_each_batch(
        _closed_hour_activity(events, spec, lag_hours), upsert_alerts
    )


def _closed_hour_activity(
    events: DataFrame, spec: MetricSpec, lag_hours: int
) -> DataFrame:
    """Return the ``first`` and ``last`` event time per closed hour and series, plus heartbeat rows (``is_tick``).

    An empty hour would close without any output, so each event also emits a heartbeat into the latest hour it closes.
    """
    event_time = F.col(spec.time_column)
    activity_df = events.select(*spec.series, event_time, F.lit(False).alias("is_tick"))
    heartbeats_df = events.select(
        (event_time - hours(lag_hours + 1)).alias(spec.time_column),
        F.lit(True).alias("is_tick"),
    )
    heartbeat_spec = spec.split_by("is_tick")
    combined_df = activity_df.unionByName(heartbeats_df, allowMissingColumns=True)
    return aggregate_closed_hours(
        combined_df,
        heartbeat_spec,
        lag_hours,
        F.min(event_time).alias("first"),
        F.max(event_time).alias("last"),
    )


def _find_inactivity_gaps(
    activity_df: DataFrame, spec: MetricSpec, closed_until: datetime, max_gap_hours: int
) -> DataFrame:
    """Return the hourly rows that precede a gap and each series' latest row, with ``resumed_ts`` and ``is_silence``."""
    next_event_ts = F.lead("first").over(
        Window.partitionBy(*spec.series).orderBy("last")
    )
    return (
        activity_df.withColumn("resumed_ts", next_event_ts)
        .withColumn(
            "is_silence",
            F.coalesce("resumed_ts", time_literal(closed_until))
            > F.col("last") + hours(max_gap_hours),
        )
        .filter(F.col("is_silence") | F.isnull("resumed_ts"))
    )
