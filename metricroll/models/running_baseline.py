"""Rolling hourly forecasts for every series, each using only earlier hours, so the full history can be evaluated.

The forecast is the series' recent mean times an hour-of-day factor. That factor is shrunk toward the pooled seasonality
of all series, more strongly for newer or lower-volume series. Day-of-week effects are not modeled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks, checkpoint_df, num_partitions_for_rows
from metricroll.functions.times import hours, hours_between
from metricroll.operators.counts import window_counts
from metricroll.operators.dense import MAX_SPINE_HOURS, densify_counts
from metricroll.spec import MetricSpec
from metricroll.windows import WEEK_HOURS

# Prior strength, in events, of the pooled seasonality relative to a series' own counts for one hour of the day.
SEASONALITY_PRIOR_EVENTS = 3

# Historical counts are capped at this multiple of the mean, unless the same hour of the previous day was as high.
# Otherwise a burst would make the same hours of the next day look like a drop.
REMEMBERED_PEAK = 3


def compare_with_running_baseline(
    events: DataFrame,
    spec: MetricSpec,
    lookback_days: int = 14,
    active_hours: int = WEEK_HOURS,
) -> DataFrame:
    """Return ``value`` and ``forecast`` for each calendar hour in which a series is active, up to the table's last hour.

    A series stays active for ``active_hours`` after each event; if it resumes later, a new active period starts. ``age``
    is the number of hours since the period began. The first hour is omitted because it has no history. ``support`` is
    the number of events from the last ``lookback_days`` that the forecast is based on.

    Most of these hours are zeros, so they are never materialized or shuffled. They are exploded from the sparse counts
    once to fit the pooled seasonality, and again for the result, which keeps each series in a single partition.
    """
    with bounded_tasks(events):
        periods = checkpoint_df(
            _build_active_periods(events, spec, lookback_days, active_hours)
        )
    n_partitions = num_partitions_for_rows(
        events.sparkSession, periods.agg(F.sum("n_hours")).first()[0] or 0
    )
    hourly_stats = _explode_active_periods(
        periods.repartition(n_partitions, *spec.series), spec, lookback_days
    )
    prior = SEASONALITY_PRIOR_EVENTS
    pooled = hourly_stats.groupBy("hour").agg(
        ((F.sum("n_same_hour") + prior) / (F.sum("if_flat") + prior)).alias("pooled")
    )
    pooled = checkpoint_df(pooled)
    if pooled.count() <= MAX_SPINE_HOURS:
        pooled = F.broadcast(pooled)
    weight = F.col("n_same_hour") + prior * F.col("pooled")
    forecast = F.col("level") * weight / (F.col("if_flat") + prior)
    support = F.least(weight, F.col("n_recent") + 0.5)
    columns = [
        "hour",
        *spec.series,
        "value",
        forecast.alias("forecast"),
        support.alias("support"),
        "age",
    ]
    return hourly_stats.join(pooled, "hour").select(*columns)


def _build_active_periods(
    events: DataFrame, spec: MetricSpec, lookback_days: int, active_hours: int
) -> DataFrame:
    """Sessionize each series into one row per active period, with its start hour (``life``), ``n_hours`` and ``cells``.

    ``cells`` has one struct per hour with events: its offset in the period (``slot``), its ``value``, the capped value
    (``usual``), the running ``total`` of capped values, and the ``span`` in hours to the next cell or the period's end.
    """
    counts = checkpoint_df(window_counts(events, spec, None).filter("value > 0"))
    hour = F.col("hour")
    series_window = Window.partitionBy(*spec.series).orderBy("hour")
    end = counts.select(F.max(hour) + hours(1)).scalar()
    is_period_start = F.coalesce(
        hours_between(F.lag(hour).over(series_window), hour) > active_hours, F.lit(True)
    )
    span = F.least(
        hours_between(hour, F.coalesce(F.lead(hour).over(series_window), end)),
        F.lit(active_hours),
    )
    age = F.col("slot")
    period_window = Window.partitionBy(*spec.series, "life").orderBy("slot")

    def running_sum(column: str, lag_hours: int) -> Column:
        return F.coalesce(
            F.sum(column).over(
                period_window.rangeBetween(Window.unboundedPreceding, -lag_hours)
            ),
            F.lit(0),
        )

    # Subtracting two running sums is cheaper than a sliding window frame.
    recent_total = running_sum("value", 1) - running_sum(
        "value", 24 * lookback_days + 1
    )
    cap = REMEMBERED_PEAK * (
        F.try_divide(recent_total, F.least(age, F.lit(24 * lookback_days))) + 1
    )
    previous_day_value = F.sum("value").over(period_window.rangeBetween(-24, -24))
    return (
        counts.withColumns({"is_born": is_period_start, "span": span})
        .withColumn("life", F.max(F.when(F.col("is_born"), hour)).over(series_window))
        .withColumn("slot", hours_between(F.col("life"), hour))
        .withColumn(
            "usual",
            F.least(
                "value", F.when(age >= 24, F.greatest(F.ceil(cap), previous_day_value))
            ),
        )
        .withColumn("total", running_sum("usual", 0))
        .groupBy(*spec.series, "life")
        .agg(
            F.sum("span").alias("n_hours"),
            F.sort_array(
                F.collect_list(F.struct("slot", "value", "usual", "total", "span"))
            ).alias("cells"),
        )
    )


def _explode_active_periods(
    periods: DataFrame, spec: MetricSpec, lookback_days: int
) -> DataFrame:
    """Explode each active period into one row per hour except the first, reading lagged values from its arrays."""
    age = F.col("age")

    def get_lagged(array_column: str, lag_hours: int) -> Column:
        return F.coalesce(F.get(array_column, age - lag_hours), F.lit(0))

    capped_cells = F.expr(
        "transform(cells, cell -> struct(cell.slot AS slot, cell.usual AS value))"
    )
    densified = periods.withColumn("usual", capped_cells).select(
        *spec.series,
        "life",
        densify_counts("cells", "n_hours").alias("values"),
        densify_counts("usual", "n_hours").alias("usual"),
        F.expr(
            "flatten(transform(cells, cell -> array_repeat(cell.total, int(cell.span)))) AS totals"
        ),
    )
    # posexplode_outer stops the optimizer from inferring a filter that would densify every period a second time.
    return (
        densified.select(
            *spec.series,
            "life",
            "usual",
            "totals",
            F.posexplode_outer("values").alias("age", "value"),
        )
        .filter(age > 0)
        .select(
            (F.col("life") + hours(age)).alias("hour"),
            *spec.series,
            "value",
            age.cast("bigint").alias("age"),
            (
                get_lagged("totals", 1) - get_lagged("totals", 24 * lookback_days + 1)
            ).alias("n_recent"),
            sum(
                (
                    get_lagged("usual", 24 * days)
                    for days in range(1, lookback_days + 1)
                ),
                F.lit(0),
            ).alias("n_same_hour"),
        )
        .withColumn(
            "level", (F.col("n_recent") + 0.5) / F.least(age, F.lit(24 * lookback_days))
        )
        .withColumn(
            "if_flat",
            F.col("level") * F.least(F.expr("age div 24"), F.lit(lookback_days)),
        )
    )
