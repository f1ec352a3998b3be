"""Reconcile a job's delivered points against the current event data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.operators.batching import explode_bodies
from metricroll.operators.encoding import counts_to_points
from metricroll.operators.joins import join_null_safe
from metricroll.sources.events import TableEvents
from metricroll.spec import MetricSpec
from metricroll.windows import TimeWindow


def find_stale_points(
    batches: DataFrame, events: DataFrame, spec: MetricSpec, window: TimeWindow
) -> DataFrame:
    """Return the points of a run whose ``shipped_value`` differs from the recomputed ``current_value``.

    ``batches`` is the run's outbox, and ``current_value`` is what the same run would deliver now. Missing points are
    treated as delivered with value 0, which avoids shuffling the zeros. The receiver does not accept corrections, so
    these discrepancies are permanent.
    """
    delivered = (
        explode_bodies(batches)
        .filter("value <> 0")
        .selectExpr("name", "timestamp", "value AS shipped_value")
    )
    counts = checkpoint_df(TableEvents(events).tally(spec, window, {}))
    if spec.zero_fill:
        counts = join_null_safe(
            counts,
            counts.filter("is_known").select(*spec.series).distinct(),
            spec.series,
        )
    current = counts_to_points(counts.dropna(subset="hour"), spec).withColumnRenamed(
        "value", "current_value"
    )
    joined = delivered.join(current, ["name", "timestamp"], "full").fillna(
        0, ["shipped_value", "current_value"]
    )
    return joined.filter(F.col("shipped_value") != F.col("current_value"))
