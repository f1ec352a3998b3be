"""Approximate aggregations using bounded-size sketches, where exact results would shuffle most of the table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.functions.predicates import history_floor_filter
from metricroll.functions.times import interval_seconds
from metricroll.operators.counts import event_count
from metricroll.operators.versions import UPDATED_COLUMN
from metricroll.spec import MetricSpec

# HyperLogLog with 2**14 registers: a standard error of 0.8% in at most 16 KiB.
HLL_BITS = 14

# Merge table-wide sketches in two stages so that no single task receives a sketch from every other task.
NUM_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("_merge_group")


def estimate_grid_sizes(
    events: DataFrame, spec: MetricSpec, layouts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the series cardinality and daily point count for each named list of dimension columns."""

    def hash_dimensions(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
        return F.xxhash64(*columns, *map(F.isnull, columns))

    def estimate_cardinality(index: int, layout: str) -> Column:
        merged = F.hll_union_agg(F.get("sketches", index))
        return F.struct(
            F.lit(layout).alias("layout"),
            F.hll_sketch_estimate(merged).alias("approx_series"),
        )

    return (
        events.filter(history_floor_filter(spec))
        .select(
            _merge_group(),
            F.array(*map(hash_dimensions, layouts.values())).alias("keys"),
        )
        .groupBy("_merge_group")
        .agg(
            F.array(
                *(
                    F.hll_sketch_agg(F.get("keys", i), HLL_BITS)
                    for i in range(len(layouts))
                )
            ).alias("sketches")
        )
        .agg(
            F.array(
                *(estimate_cardinality(i, layout) for i, layout in enumerate(layouts))
            ).alias("estimates")
        )
        .select(F.inline("estimates"))
        .withColumn("approx_daily_points", F.col("approx_series") * 24)
    )


def daily_summaries(
    events: DataFrame, spec: MetricSpec, by: str, distinct_columns: Mapping[str, str]
) -> DataFrame:
    """Compute the exact event count (``value``) and HLL sketches, grouped by ``by`` and day.

    ``distinct_columns`` maps each output sketch name to its source column.
    """
    return (
        events.dropna(subset=spec.time_column)
        .groupBy(by, F.to_date(spec.time_column).alias("day"))
        .agg(
            event_count(spec),
            *(
                F.hll_sketch_agg(column, HLL_BITS).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )


def weekly_estimates(summaries: DataFrame, by: str) -> DataFrame:
    """Roll up ``daily_summaries`` into weeks starting on Monday, with an ``approx_`` distinct count per sketch."""
    sketch_columns = [
        name for name, type_name in summaries.dtypes if type_name == "binary"
    ]
    return summaries.groupBy(by, F.trunc("day", "week").alias("week_start")).agg(
        F.sum("value").alias("value"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in sketch_columns
        ),
    )


def delay_quantiles(
    events: DataFrame,
    spec: MetricSpec,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute quantiles (within ``rank_error``) and the maximum of event-to-load delay in seconds, per load date."""
    delay = F.floor(
        interval_seconds(F.col(spec.time_column), F.col(UPDATED_COLUMN))
    ).cast("bigint")
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        events.dropna(subset=[spec.time_column, UPDATED_COLUMN])
        .select(F.to_date(UPDATED_COLUMN).alias("load_day"), delay.alias("delay"))
        .groupBy("load_day")
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
            F.max("delay").alias("max_seconds"),
        )
    )


def heavy_hitter_series(
    events: DataFrame, spec: MetricSpec, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the series with at least ``min_share`` of all events, using a frequent-items sketch.

    Only sketches are shuffled. ``approx_value`` is accurate to within ``error * n_events``. Every series at or above
    ``min_share`` is reported, and none below ``min_share - 2 * error``.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("the error must be positive and less than half the share")
    # The sketch's error is at most 3.5 / sketch_size, and at most max_candidates series can be near the threshold.
    sketch_size = math.ceil(3.5 / error)
    max_candidates = math.ceil(1 / (min_share - 2 * error))
    series_keys = (
        events.dropna(subset=spec.counted_column) if spec.counted_column else events
    ).select(*spec.series)
    merged = (
        series_keys.select(
            _merge_group(), F.to_json(F.struct(*spec.series)).alias("key")
        )
        .groupBy("_merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {sketch_size})").alias("sketch"),
            F.count("*").alias("n_events"),
        )
        # Group by a constant: in a global aggregation, an empty task would try to combine zero sketches and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("n_events").alias("n_events"),
        )
    )
    return (
        merged.select(
            "n_events",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
        )
        .filter(F.col("count") >= F.col("n_events") * (min_share - error))
        .select(
            F.from_json("item", series_keys.schema).alias("series"),
            F.col("count").alias("approx_value"),
            "n_events",
        )
        .select("series.*", "approx_value", "n_events")
    )
