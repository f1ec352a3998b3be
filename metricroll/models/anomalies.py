"""Detect drops and bursts relative to the baseline with a Poisson CUSUM (Page, 1954).

Each hour adds the log-likelihood ratio of a multiple of the forecast versus the forecast itself. The sum resets
whenever it falls to zero. Anomalies are thus detected within an hour in high-volume series, and days in low-volume ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.functions.times import hours
from metricroll.spec import MetricSpec

# Floating-point tolerance: the two CUSUM computations may round differently, but by far less than this.
_ROUNDING = 1e-3


def find_anomalies(
    comparison: DataFrame,
    spec: MetricSpec,
    drop_factor: float = 0.1,
    burst_factor: float = 4.0,
    threshold: float = 10.0,
) -> DataFrame:
    """Find anomalous intervals in the output of ``compare_with_baseline`` or ``compare_with_running_baseline``.

    Each row is one interval from ``first_hour`` to ``last_hour``, with ``value`` observed and ``expected`` forecast
    events. ``kind`` is ``drop`` or ``burst``. ``score`` is the log-likelihood ratio, which reached ``threshold`` in
    ``raised_hour``. With accurate forecasts, a series raises a false alert less than once in ``exp(threshold)`` hours.

    If a ``support`` column is present, a negative binomial likelihood accounts for forecast uncertainty. Inactivity on
    a series' first day is not evidence of a drop, since it may just be the series' off-peak hours.
    """
    # The CUSUM does not carry over from one active period of a series to the next.
    period_start = (
        F.col("hour") - hours(F.col("age")) if "age" in comparison.columns else F.lit(0)
    )
    cusum_keys = [*spec.series, "life", "kind"]
    # A series has one row per hour, regardless of its event volume.
    cumulative_window = (
        Window.partitionBy(*cusum_keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    factors = {"drop": drop_factor, "burst": burst_factor}
    total, score = F.col("total"), F.col("score")

    def accumulate_until_threshold(acc: Column, log_ratio: Column) -> Column:
        updated = F.greatest(acc + F.coalesce(log_ratio, F.lit(0.0)), F.lit(0.0))
        return F.when(acc >= threshold - _ROUNDING, acc).otherwise(updated)

    def get_kind_if_triggered(kind: str) -> Column:
        return F.when(
            F.aggregate(F.col("hours")[kind], F.lit(0.0), accumulate_until_threshold)
            >= threshold - _ROUNDING,
            kind,
        )

    # Prefilter in a single pass, so intervals are computed only for active periods whose CUSUM reaches the threshold.
    hourly_ratios = F.struct(
        "hour",
        "value",
        "forecast",
        *(_log_likelihood_ratio(comparison, f).alias(k) for k, f in factors.items()),
    )
    scored = (
        comparison.select(
            *spec.series, period_start.alias("life"), hourly_ratios.alias("weighed")
        )
        .groupBy(*spec.series, "life")
        .agg(F.sort_array(F.collect_list("weighed")).alias("hours"))
        .withColumn("kind", F.explode(F.array(*map(get_kind_if_triggered, factors))))
        .filter(F.isnotnull("kind"))
        .select(*cusum_keys, F.inline("hours"))
        .withColumn(
            "total",
            F.sum(F.expr("if(kind = 'drop', `drop`, burst)")).over(cumulative_window),
        )
        .withColumn("low", F.least(F.min(total).over(cumulative_window), F.lit(0.0)))
        .withColumn("score", total - F.col("low"))
        .filter(score > 0)
    )
    # Hours in the same interval share the running minimum their sum started from. The interval ends at the peak score.
    interval_keys = [*cusum_keys, "low"]
    return (
        scored.withColumn(
            "peak",
            F.max(F.struct(score, "hour")).over(Window.partitionBy(*interval_keys)),
        )
        .filter(
            (F.col("peak.score") >= threshold) & (F.col("hour") <= F.col("peak.hour"))
        )
        .groupBy(*interval_keys)
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.min(F.when(score >= threshold, F.col("hour"))).alias("raised_hour"),
            F.sum("value").alias("value"),
            F.sum("forecast").alias("expected"),
            F.max(score).alias("score"),
        )
        .drop("life", "low")
    )


def _log_likelihood_ratio(comparison: DataFrame, multiplier: float) -> Column:
    """Return the log-likelihood ratio of an hour's value under ``multiplier`` times the forecast versus the forecast."""
    factor = F.lit(multiplier)
    value = F.col("value")
    forecast = F.col("forecast")
    if "support" not in comparison.columns:
        return value * F.log(factor) - (factor - 1) * forecast
    support = F.col("support")
    scale_ratio = (support + factor * forecast) / (support + forecast)
    log_ratio = value * F.log(factor) - (value + support) * F.log(scale_ratio)
    return F.when((factor > 1) | (F.col("age") >= 24), log_ratio).otherwise(0.0)
