"""Incremental merges that keep tables up to date without rereading earlier loads.

Each merge commits a load identifier together with the rows, so retrying it after an interruption is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import history_floor_filter
from metricroll.functions.times import epoch_day
from metricroll.operators.counts import window_counts
from metricroll.operators.versions import get_latest_versions
from metricroll.sinks.tables import Table
from metricroll.spec import MetricSpec


def reduce_by(
    keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function for ``Table.merge`` that aggregates each named column with its own function."""
    return lambda df: df.groupBy(*keys).agg(
        *(func(column).alias(column) for column, func in agg_funcs.items())
    )


def merge_mirror(
    mirror: Table,
    null_key_table: Table,
    events: DataFrame,
    load_id: int | str,
    key: str = "served_id",
) -> None:
    """Upsert the latest version of each event into ``mirror``, and append rows with a null key to ``null_key_table``.

    Ids tend to increase over time, so the mirror is range-partitioned by id and a load touches few partitions. Ranges
    are sized so that the bulk of the first load spans one full cycle of the table's partition ring.
    """
    null_key_table.append(events.filter(F.isnull(key)), load=load_id)
    ids_per_range = mirror.notes.get("ids_per_range")
    if ids_per_range is None and (
        percentiles := events.agg(F.percentile_approx(key, [0.05, 0.95])).first()[0]
    ):
        ids_per_range = (percentiles[1] - percentiles[0]) // mirror.ring_size + 1
    mirror.merge(
        events.filter(F.isnotnull(key)),
        lambda df: get_latest_versions(df, key),
        ordinal=F.call_function("div", F.col(key), F.lit(ids_per_range or 1)),
        load=load_id,
        notes={"ids_per_range": ids_per_range},
    )


def merge_catalogue(
    catalogue: Table, events: DataFrame, spec: MetricSpec, load_no: int
) -> None:
    """Upsert one row per known series: ``first_date``, ``last_date``, ``n_rows`` and ``added_in`` (its first load)."""
    series_stats = (
        events.filter(history_floor_filter(spec))
        .groupBy(*spec.series)
        .agg(
            F.min(spec.date_column).alias("first_date"),
            F.max(spec.date_column).alias("last_date"),
            F.count("*").alias("n_rows"),
            F.lit(load_no).alias("added_in"),
        )
    )
    combine = reduce_by(
        spec.series, first_date=F.min, last_date=F.max, n_rows=F.sum, added_in=F.min
    )
    catalogue.merge(series_stats, combine, is_reduced=True, load=load_no)


def merge_hourly_counts(
    counts: Table, events: DataFrame, spec: MetricSpec, load_id: int | str
) -> None:
    """Add a load's events to the stored hourly counts. ``value_before`` holds the count from the table's first load."""
    value_before = F.lit(None).cast("bigint") if counts.exists else F.col("value")
    counts.merge(
        window_counts(events, spec, None).withColumn("value_before", value_before),
        reduce_by(["hour", *spec.series], value_before=F.max, value=F.sum),
        ordinal=epoch_day("hour"),
        is_reduced=True,
        load=load_id,
    )


def classify_restatements(counts: Table) -> DataFrame:
    """Read the ``merge_hourly_counts`` table and add ``change_kind``: ``inserted``, ``updated`` or ``unchanged``."""
    change_kind = (
        F.when(F.isnull("value_before"), "inserted")
        .when(F.col("value") != F.col("value_before"), "updated")
        .otherwise("unchanged")
    )
    return counts.read().withColumn("change_kind", change_kind)
