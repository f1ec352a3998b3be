"""Reports on multi-site run records: ``site_id``, ``run_no``, window bounds as strings, totals and a dry-run flag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.functions.parsing import parse_lag_hours, parse_strictly
from metricroll.functions.times import (
    format_time,
    hour_bucket,
    hour_ceiling,
    hours,
    hours_between,
    interval_seconds,
    time_literal,
)
from metricroll.operators.ordering import (
    cumulative_max_exclusive,
    cumulative_sum_exclusive,
)
from metricroll.plans.state import run_label
from metricroll.windows import DEFAULT_LAG_HOURS, FIRST_RUN_HOURS


def parse_window_bounds(runs: DataFrame) -> DataFrame:
    """Parse ``window_from`` and ``window_to`` as timestamps. Malformed values become null."""
    bounds = ("window_from", "window_to")
    return runs.withColumns(
        {bound: parse_strictly(F.col(bound), "timestamp_ntz") for bound in bounds}
    )


def run_history(runs: DataFrame) -> DataFrame:
    """Return each run's label, window bounds, window length and throughput.

    ``missing_before`` counts the aborted runs immediately preceding it.
    """
    start = F.col("window_from")
    end = F.col("window_to")
    runtime = F.col("runtime_seconds")
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    throughput = F.when(
        (runtime > 0) & (runtime < float("inf")), F.col("n_points") / runtime
    )
    return cumulative_max_exclusive(
        parse_window_bounds(runs), ["site_id"], ["run_no"], previous=F.col("run_no")
    ).select(
        "site_id",
        "run_no",
        run_label(F.col("run_no")).alias("run_label"),
        format_time(start).alias("from_text"),
        format_time(end).alias("to_text"),
        interval_seconds(start, end).cast("double").alias("window_seconds"),
        throughput.alias("points_per_second"),
        (F.col("run_no") - F.col("previous") - 1).alias("missing_before"),
    )


def next_run_windows(
    runs: DataFrame, specs: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each site's watermark (``pointer``) and the closed hours that a run at ``run_time`` would deliver.

    The watermark is derived from the run history, excluding dry runs. The lag comes from the site's latest spec.
    If a recorded window ends mid-hour, that hour counts as delivered.
    """
    max_window_end = F.max(F.when(~F.col("dry_run"), F.col("window_to")))
    sites = (
        parse_window_bounds(runs)
        .groupBy("site_id")
        .agg(
            F.max_by("spec_id", "run_no").alias("spec_id"),
            hour_ceiling(max_window_end).alias("pointer"),
        )
    )
    return (
        sites.join(specs.select("spec_id", "lag_hours"), "spec_id", "left")
        .withColumn("lag_hours", parse_lag_hours(F.col("lag_hours"), DEFAULT_LAG_HOURS))
        .withColumn(
            "cutoff", hour_bucket(time_literal(run_time) - hours(F.col("lag_hours")))
        )
        .withColumn(
            "window_from",
            F.coalesce("pointer", F.col("cutoff") - hours(FIRST_RUN_HOURS)),
        )
        .withColumn(
            "hours_due",
            F.greatest(hours_between(F.col("window_from"), F.col("cutoff")), F.lit(0)),
        )
        .select("site_id", "lag_hours", "pointer", "window_from", "cutoff", "hours_due")
    )


def gaps_and_overlaps(runs: DataFrame) -> DataFrame:
    """Find gaps and overlaps in each site's run windows, with the maximum number of overlapping runs in each.

    Dry runs are excluded. A sweep-line algorithm over the window bounds avoids comparing runs pairwise.
    """

    def classify_coverage(n_runs: Column) -> Column:
        return F.when(n_runs == 0, "gap").when(n_runs == 1, "once").otherwise("overlap")

    deltas = (
        parse_window_bounds(runs)
        .filter(~F.col("dry_run") & (F.col("window_from") < F.col("window_to")))
        .select(
            "site_id", F.expr("stack(2, window_from, 1, window_to, -1) AS (at, change)")
        )
        .groupBy("site_id", "at")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    # Each row represents the interval since the previous boundary; n_runs is the number of windows covering it.
    coverage = checkpoint_df(
        cumulative_sum_exclusive(
            checkpoint_df(deltas), ["site_id"], ["at"], n_runs=F.col("change")
        )
    )
    n_runs = F.col("n_runs")
    transition_ts = F.when(
        classify_coverage(n_runs) != classify_coverage(n_runs + F.col("change")),
        F.col("at"),
    )
    return (
        cumulative_max_exclusive(coverage, ["site_id"], ["at"], span_from=transition_ts)
        .filter(F.isnotnull("span_from") & (n_runs != 1))
        .groupBy("site_id", "span_from")
        .agg(
            F.max("at").alias("span_to"),
            classify_coverage(F.max(n_runs)).alias("kind"),
            F.max(n_runs).alias("max_runs"),
        )
    )
