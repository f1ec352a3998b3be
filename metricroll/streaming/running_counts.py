"""Hourly counts that accept arbitrarily late data.

Without a lateness bound, streaming state could never be evicted. These streams are therefore stateless: each
micro-batch is aggregated independently and merged into the ``counts`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricroll.cluster import repartition_if_small
from metricroll.functions.predicates import any_null
from metricroll.functions.times import epoch_day, hour_bucket, hours
from metricroll.operators.counts import hourly_counts, window_counts
from metricroll.operators.versions import UPDATED_COLUMN
from metricroll.plans.merges import reduce_by
from metricroll.sources.event_lines import BAD_STATUSES, parse_event_lines
from metricroll.spec import MetricSpec
from metricroll.streaming.runner import StreamContext
from metricroll.windows import DEFAULT_LAG_HOURS

COUNTS = "counts"
LATE_ROWS = "late_rows"
QUARANTINE = "quarantine"


def _merge_counts(
    context: StreamContext,
    counts: DataFrame,
    spec: MetricSpec,
    batch_id: int,
    **aggregations: Callable[[str], Column],
) -> None:
    reducer = reduce_by(["hour", *spec.series], value=F.sum, **aggregations)
    context.table(COUNTS).merge(
        counts, reducer, ordinal=epoch_day("hour"), is_reduced=True, load=batch_id
    )


def provisional_counts(
    events: DataFrame, spec: MetricSpec, context: StreamContext
) -> StreamingQuery:
    """Update an hour's count whenever events arrive for it. ``n_waves`` is the number of contributing micro-batches."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = window_counts(
            batch_df,
            spec,
            None,
            last_updated_ts=F.max(UPDATED_COLUMN),
            n_waves=F.lit(1),
        )
        _merge_counts(
            context,
            counts,
            spec,
            batch_id,
            last_updated_ts=F.max,
            n_waves=lambda column: F.sum(column).cast("int"),
        )

    return context.for_each_batch(events, merge_batch)


def line_counts(
    lines: DataFrame, spec: MetricSpec, context: StreamContext
) -> StreamingQuery:
    """Count the valid lines of text exports. Headers are skipped, and invalid lines go to the ``quarantine`` table."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = F.col("status").isin(*BAD_STATUSES)
        parsed_df = (
            parse_event_lines(repartition_if_small(batch_df))
            .withColumn("line", F.when(is_invalid, F.col("line")))
            .persist()
        )
        try:
            context.table(QUARANTINE).append(
                parsed_df.filter(is_invalid).select(*batch_df.columns, "status"),
                load=batch_id,
            )
            _merge_counts(context, window_counts(parsed_df, spec, None), spec, batch_id)
        finally:
            parsed_df.unpersist()

    return context.for_each_batch(lines, merge_batch)


def _deadline(hour: Column, lag_hours: int) -> Column:
    return hour + hours(lag_hours + 1)


def load_time_counts(
    events: DataFrame,
    spec: MetricSpec,
    context: StreamContext,
    lag_hours: int = DEFAULT_LAG_HOURS,
) -> StreamingQuery:
    """Count events per hour, treating a row as late if it was loaded more than ``lag_hours`` after its hour ended.

    Late rows are counted in ``late_value`` and copied to the ``late_rows`` table. Rows with a null event time or load
    time go to ``quarantine``. Each row carries both timestamps, so the result is independent of arrival order.
    """
    has_null_ts = any_null(spec.time_column, UPDATED_COLUMN)
    is_late = F.col(UPDATED_COLUMN) > _deadline(
        hour_bucket(F.col(spec.time_column)), lag_hours
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        context.table(QUARANTINE).append(batch_df.filter(has_null_ts), load=batch_id)
        context.table(LATE_ROWS).append(batch_df.filter(is_late), load=batch_id)
        late_value = F.count(
            F.when(is_late, F.col(spec.counted_column or spec.time_column))
        )
        counts = hourly_counts(
            batch_df.filter(~has_null_ts),
            spec,
            late_value=late_value,
            last_updated_ts=F.max(UPDATED_COLUMN),
        )
        on_time_counts = counts.withColumn(
            "value", F.col("value") - F.col("late_value")
        )
        _merge_counts(
            context,
            on_time_counts,
            spec,
            batch_id,
            late_value=F.sum,
            last_updated_ts=F.max,
        )

    return context.for_each_batch(events, merge_batch)


def closed_counts_by_load_time(
    context: StreamContext, lag_hours: int = DEFAULT_LAG_HOURS
) -> DataFrame:
    """Return the counts from ``load_time_counts`` whose deadline is earlier than the latest load time."""
    counts = context.table(COUNTS).read()
    latest_load_ts = counts.select(F.max("last_updated_ts")).scalar()
    return counts.filter(_deadline(F.col("hour"), lag_hours) < latest_load_ts).drop(
        "last_updated_ts"
    )
