"""Structured Streaming jobs over the source tables. Each processes all available input and returns its output table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import scratch_dir, create_small_df
from metricroll.operators.versions import split_into_loads
from metricroll.queries.common import (
    JANUARY,
    THREE_LOAD_CUTOFFS,
    TWO_LOAD_CUTOFFS,
    offers,
    parse_received_points,
)
from metricroll.queries.runs import create_job
from metricroll.schema import EVENT_SCHEMA, LINE_SCHEMA, POST_SCHEMA
from metricroll.sources.tables import read_folder_stream, read_table_stream
from metricroll.spec import STANDARD_METRIC
from metricroll.streaming import delivery, running_counts, series
from metricroll.streaming.closed_hours import closed_counts, closed_distinct_counts
from metricroll.streaming.delivery import DeliveryStream
from metricroll.streaming.runner import StreamContext
from metricroll.streaming.running_counts import COUNTS


def _create_stream_context(spark: SparkSession) -> StreamContext:
    return StreamContext(spark, scratch_dir(spark, "stream"))


def _read_offer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "offers_served", EVENT_SCHEMA)


def _replay_loads(
    spark: SparkSession, loads: Sequence[DataFrame]
) -> Iterator[DataFrame]:
    """Append the loads to a directory in arrival order, yielding a stream over that directory after each write."""
    input_dir = scratch_dir(spark, "inbox")
    for load in loads:
        load.write.parquet(input_dir, mode="append")
        yield read_folder_stream(spark, input_dir, EVENT_SCHEMA)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hourly count once, after the 96-hour event-time watermark passes the end of the hour."""
    ctx = _create_stream_context(spark)
    ctx.append_to(
        closed_counts(_read_offer_stream(spark, data_dir), STANDARD_METRIC), COUNTS
    ).awaitTermination()
    return ctx.appended(COUNTS)


def stream_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events per closed hour from an at-least-once stream."""
    ctx = _create_stream_context(spark)
    ctx.append_to(
        closed_distinct_counts(_read_offer_stream(spark, data_dir), STANDARD_METRIC),
        COUNTS,
    ).awaitTermination()
    return ctx.appended(COUNTS)


def stream_restart_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events across a restart, restoring state for open hours and dropping late rows for closed hours."""
    ctx = _create_stream_context(spark)
    loads = split_into_loads(
        offers(spark, data_dir), TWO_LOAD_CUTOFFS, undated_last=True
    )
    for load_no, events in enumerate(_replay_loads(spark, loads), start=1):
        counts = closed_counts(events, STANDARD_METRIC).withColumn(
            "wave", F.lit(load_no)
        )
        ctx.append_to(counts, COUNTS).awaitTermination()
    return ctx.appended(COUNTS)


def stream_dense_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline as a stream from January onward and return the delivered points."""
    job = create_job(spark)
    # The whole table is replayed at once, so no event should be treated as future-dated.
    stream = DeliveryStream(
        job, _create_stream_context(spark), JANUARY.start, clock=lambda: datetime.max
    )
    stream.follow(_read_offer_stream(spark, data_dir)).awaitTermination()
    return parse_received_points(job.state.receipts()).drop("tags")


def schedule_to_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the first load as a scheduled batch run, then stream two more loads with a restart between them.

    Returns one row per load with the delivered window, its totals, and the quarantined and late row counts.
    """
    job = create_job(spark)
    ctx = _create_stream_context(spark)
    job.state.pointer.advance(datetime(2024, 1, 2))
    initial_load, *incremental_loads = split_into_loads(
        offers(spark, data_dir), THREE_LOAD_CUTOFFS
    )
    load_streams = _replay_loads(spark, incremental_loads)
    reports = []
    for load_no, run_time in enumerate(
        (*THREE_LOAD_CUTOFFS, datetime(2024, 3, 1)), start=1
    ):
        stream = DeliveryStream(
            job, ctx, clock=lambda now=run_time: now, untimed_series=False
        )
        window_from, excluded_before = job.state.pointer.read(), stream.left_out()
        if load_no == 1:
            stream.take_in(initial_load, "history")
            job.run(stream.usable(initial_load), run_time)
        else:
            stream.follow(next(load_streams)).awaitTermination()
        excluded_counts = {
            name: total - getattr(excluded_before, name)
            for name, total in stream.left_out()._asdict().items()
        }
        window = {"window_from": window_from, "window_to": job.state.pointer.read()}
        reports.append({"load_no": load_no, **window, **excluded_counts})

    window_cols = ["window_from", "window_to"]
    total_cols = ["n_points", "value_total"]
    schema = "load_no int, window_from timestamp_ntz, window_to timestamp_ntz, n_quarantined bigint, n_late bigint"
    summary = (
        create_small_df(spark, reports, schema)
        .join(job.state.run_ledger(), window_cols, "left")
        .fillna(0, total_cols)
    )
    return summary.select(
        "load_no", *window_cols, *total_cols, "n_quarantined", "n_late"
    )


def stream_load_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for hours closed by load time, with late-arriving rows counted separately."""
    ctx = _create_stream_context(spark)
    running_counts.load_time_counts(
        _read_offer_stream(spark, data_dir), STANDARD_METRIC, ctx
    ).awaitTermination()
    return running_counts.closed_counts_by_load_time(ctx)


def stream_provisional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update provisional hourly counts over three loads, restarting the stream between loads."""
    ctx = _create_stream_context(spark)
    for events in _replay_loads(
        spark, split_into_loads(offers(spark, data_dir), THREE_LOAD_CUTOFFS)
    ):
        running_counts.provisional_counts(
            events, STANDARD_METRIC, ctx
        ).awaitTermination()
    return ctx.table(COUNTS).read()


def stream_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts from the valid lines in a stream of text exports."""
    ctx = _create_stream_context(spark)
    lines = read_table_stream(spark, data_dir, "served_lines", LINE_SCHEMA)
    running_counts.line_counts(lines, STANDARD_METRIC, ctx).awaitTermination()
    return ctx.table(COUNTS).read()


def stream_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three loads and register each series once, in the load where it first appears."""
    ctx = _create_stream_context(spark)
    for events in _replay_loads(
        spark, split_into_loads(offers(spark, data_dir), THREE_LOAD_CUTOFFS)
    ):
        series.register_new_series(events, STANDARD_METRIC, ctx).awaitTermination()
    return ctx.table(series.CATALOGUE).read()


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a series was inactive for more than a day, whether or not it resumed."""
    ctx = _create_stream_context(spark)
    series.track_inactivity_alerts(
        _read_offer_stream(spark, data_dir), STANDARD_METRIC, ctx
    ).awaitTermination()
    return ctx.table(series.ALERTS).read()


def stream_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each batch's delivery status from a request log with duplicate and out-of-order records."""
    ctx = _create_stream_context(spark)
    delivery.track_batches(
        read_table_stream(spark, data_dir, "post_log", POST_SCHEMA), ctx
    ).awaitTermination()
    return delivery.batch_status(ctx)
