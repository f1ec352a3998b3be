"""End-to-end metric job scenarios: initial runs, missed runs, dry runs, rejected batches and multi-metric runs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import scratch_dir, create_small_df
from metricroll.files import write_text_atomic
from metricroll.functions.predicates import loaded_by
from metricroll.functions.times import time_literal
from metricroll.operators.batching import batch_counts, explode_bodies
from metricroll.operators.counts import window_counts
from metricroll.operators.dense import build_event_grid
from metricroll.operators.encoding import run_totals
from metricroll.plans.configured import run_configured_jobs
from metricroll.plans.job import DeliveryError, MetricJob
from metricroll.plans.scheduled import run_from_settings
from metricroll.plans.state import JobState
from metricroll.queries.common import (
    JANUARY,
    STUB_SENDER,
    build_january_grid,
    offers,
    parse_received_points,
)
from metricroll.reports.shipments import find_stale_points
from metricroll.sinks.outbox import Outbox
from metricroll.sinks.sender import Sender
from metricroll.sinks.transports import EchoTransport, HttpTransport
from metricroll.sources.tables import read_table
from metricroll.spec import (
    COUNTER_TAGS,
    MEASURE,
    OFFER_METRIC,
    STANDARD_METRIC,
    WIDE_METRIC,
)
from metricroll.windows import TimeWindow, due_window

FIRST_CLOCK = datetime(2024, 1, 20, 11, 5, 7)
LATE_CLOCK = datetime(2024, 2, 5, 11, 5)

_SETTINGS = """
[job]
state_dir = {state_dir}
lag_hours = 96
shards = {shards}

[metric]
what = {what}
ver = 1
tags = {tags}

[receiver]
url = https://metrics.invalid/points

{source}
"""


def create_job(spark: SparkSession, **options: int) -> MetricJob:
    """Create a job for the standard metric with empty state and the stub sender."""
    return MetricJob(
        STANDARD_METRIC,
        JobState(spark, scratch_dir(spark, "job")),
        STUB_SENDER,
        **options,
    )


def create_settings(
    spark: SparkSession, source: str, shards: int | None = None
) -> tuple[str, JobState]:
    """Write a standard metric settings file with the given ``source`` section. Return its path and empty job state."""
    state = JobState(spark, scratch_dir(spark, "job"))
    path = f"{scratch_dir(spark, 'settings')}/job.ini"
    metric_settings = {"what": MEASURE, "tags": COUNTER_TAGS}
    text = _SETTINGS.format(
        state_dir=state.path, shards=shards or "", source=source, **metric_settings
    )
    write_text_atomic(spark, path, text)
    return path, state


def _table_section(data_dir: str) -> str:
    return f"[table]\npath = {data_dir}/offers_served.parquet"


def first_run_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job from a settings file and empty state, and return the delivered points."""
    settings_file, state = create_settings(spark, _table_section(data_dir))
    run_from_settings(spark, settings_file, FIRST_CLOCK, transport=EchoTransport())
    return parse_received_points(state.receipts())


def dry_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backlog with a 145-hour lag: build all request bodies without sending and return the manifest."""
    settings_file, state = create_settings(spark, _table_section(data_dir), shards=1)
    state.pointer.advance(JANUARY.start)
    (run,) = run_from_settings(
        spark, settings_file, LATE_CLOCK, lag_hours=145, dry_run=True
    )
    boundary_columns = ("first_timestamp", "first_name", "last_timestamp", "last_name")
    return (
        state.outbox(run.run_id)
        .manifest()
        .select("batch_no", "n_points", "value_total", *boundary_columns)
    )


def incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job five times with schedule gaps, each time on the data loaded so far. Return the run ledger."""
    events = offers(spark, data_dir)
    job = create_job(spark)
    for month, day in ((1, 10), (1, 11), (1, 12), (1, 22), (2, 4)):
        run_time = datetime(2024, month, day, 11, 5)
        job.run(events.filter(loaded_by(run_time)), run_time)
    return job.state.run_ledger().select(
        "run_id",
        "run_label",
        "window_from",
        "window_to",
        "window_seconds",
        "n_points",
        "value_total",
    )


def catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a month in chunks, resuming after a rejection in the first. Return delivered totals per series."""
    events = offers(spark, data_dir)
    job = create_job(spark, max_run_hours=16 * 24)
    job.state.pointer.advance(JANUARY.start)
    rejecting_transport = EchoTransport(
        refuses=lambda request: request.batch["batch_no"] >= request.batch["shard"]
    )
    with suppress(DeliveryError):
        replace(job, sender=replace(STUB_SENDER, transport=rejecting_transport)).run(
            events, LATE_CLOCK
        )

    replace(job, state=JobState(spark, job.state.path)).run(events, LATE_CLOCK)
    return (
        parse_received_points(job.state.receipts())
        .groupBy("name")
        .agg(
            *run_totals(),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def changed_lag_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoke the job six times with varying lags, including one dry run. Return each outcome and resulting pointer."""
    calls = [
        (datetime(2024, 1, 10, 11, 5), 96, False),
        (datetime(2024, 1, 21, 11, 5), 96, True),
        (datetime(2024, 1, 21, 11, 20), 96, False),
        (datetime(2024, 1, 21, 11, 30), 145, False),
        (datetime(2024, 1, 30, 10, 30), 0, False),
        (datetime(2024, 1, 30, 14, 0), 0, False),
    ]
    events = offers(spark, data_dir)
    job = create_job(spark)
    outcomes = []
    for call_no, (run_time, lag_hours, dry_run) in enumerate(calls, start=1):
        outcome = {"outcome": "skipped", "n_points": 0, "value_total": 0}
        for run in job.run(events, run_time, lag_hours, dry_run=dry_run):
            outcome = {"outcome": "dry" if run.dry_run else "sent", **asdict(run)}
        outcomes.append(
            {"call_no": call_no, **outcome, "pointer_after": job.state.pointer.read()}
        )
    return create_small_df(
        spark,
        outcomes,
        "call_no int, outcome string, window_from timestamp_ntz, window_to timestamp_ntz, "
        "n_points bigint, value_total bigint, pointer_after timestamp_ntz",
    )


def resume_failed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a run by rejecting its middle batch, then resume it the next day before starting that day's run.

    Return the batches of both runs and the invocation (1 or 2) in which each was accepted.
    """
    first_run_time = datetime(2024, 1, 20, 11, 5)
    second_run_time = datetime(2024, 1, 21, 11, 5)
    events = offers(spark, data_dir)
    job = create_job(spark, shards=1)

    window = due_window(None, first_run_time)
    run_id = job.stage(
        build_event_grid(events.filter(loaded_by(first_run_time)), job.spec, window),
        window,
    )
    middle_batch_no = job.state.outbox(run_id).notes["n_batches"] // 2
    rejecting_transport = EchoTransport(
        refuses=lambda request: request.batch["batch_no"] == middle_batch_no
    )
    with suppress(DeliveryError):
        replace(job, sender=replace(STUB_SENDER, transport=rejecting_transport)).finish(
            run_id, first_run_time
        )

    job.run(events.filter(loaded_by(second_run_time)), second_run_time)

    batches = reduce(
        DataFrame.union,
        (job.state.outbox(run_id).batch_status() for run_id in job.state.run_ids()),
    )
    accepted_at = F.col("accepted_at")
    invocation_no = F.when(accepted_at == time_literal(first_run_time), 1).when(
        accepted_at == time_literal(second_run_time), 2
    )
    return batches.select(
        "run_id",
        "batch_no",
        "n_points",
        "value_total",
        invocation_no.alias("accepted_in"),
    )


def refused_batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete three runs in which every seventh batch is permanently rejected and quarantined. Return the ledger."""
    rejecting_transport = EchoTransport(
        refuses=lambda request: request.batch["batch_no"] % 7 == 2, refusal=400
    )
    sender = Sender(rejecting_transport, quarantine_statuses=[400])
    events = offers(spark, data_dir)
    job = replace(create_job(spark, shards=1), sender=sender)
    for month, day in ((1, 20), (1, 21), (2, 3)):
        job.run(events, datetime(2024, month, day, 11, 5))

    def flatten_point(prefix: str) -> list[Column]:
        timestamp, name, value = (
            F.col(f"{prefix}_point.{field}") for field in ("timestamp", "name", "value")
        )
        hour = time_literal(datetime(1970, 1, 1)) + timestamp.cast("interval second")
        return [
            hour.alias(f"{prefix}_hour"),
            name.alias(f"{prefix}_name"),
            value.alias(f"{prefix}_point_value"),
        ]

    summary_columns = ("run_id", "n_points", "value_total", "lost_points", "lost_value")
    return job.state.run_ledger().select(
        *summary_columns, *flatten_point("first"), *flatten_point("last")
    )


def configured_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each metric in ``metric_specs`` with its own dimensions, lag and state, rejecting invalid specs."""
    specs = read_table(spark, data_dir, "metric_specs")
    state_dir = scratch_dir(spark, "jobs")
    return run_configured_jobs(
        specs, offers(spark, data_dir), state_dir, STUB_SENDER, FIRST_CLOCK
    ).drop("reason")


def sharded_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage January in 16 shards for parallel delivery. Return each point with its shard, batch and position."""
    job = create_job(spark, shards=16)
    outbox = job.state.outbox(job.stage(build_january_grid(spark, data_dir), JANUARY))
    return explode_bodies(outbox.batches(), keep=["shard", "batch_no"]).drop("tags")


def offer_points_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send per-offer counts, whose cardinality is too high for zero fill, and return the delivered points."""
    outbox = Outbox(spark, scratch_dir(spark, "outbox"))
    outbox.stage(
        batch_counts(
            window_counts(offers(spark, data_dir), OFFER_METRIC, None), OFFER_METRIC
        )
    )
    outbox.sweep(STUB_SENDER, LATE_CLOCK)
    return parse_received_points(outbox.receipts())


def wide_points_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send a month of wide counts without zero fill and return the delivered points."""
    job = replace(create_job(spark), spec=WIDE_METRIC)
    job.state.pointer.advance(JANUARY.start)
    job.run(offers(spark, data_dir), LATE_CLOCK)
    return parse_received_points(job.state.receipts())


def http_delivery(
    spark: SparkSession, data_dir: str, url: str, token: str, **options: Any
) -> DataFrame:
    """Send an initial run to ``url``, passing ``options`` to the HTTP transport. Return all stored responses."""
    job = replace(
        create_job(spark), sender=Sender(HttpTransport(url, token, **options))
    )
    job.run(offers(spark, data_dir), FIRST_CLOCK)
    return job.state.receipts()


def shipped_points_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send an initial run from the data loaded so far, then return the points made stale by late-arriving data."""
    events = offers(spark, data_dir)
    job = create_job(spark)
    (run,) = job.run(events.filter(loaded_by(FIRST_CLOCK)), FIRST_CLOCK)
    window = TimeWindow(run.window_from, run.window_to)
    return find_stale_points(
        job.state.outbox(run.run_id).batches(), events, job.spec, window
    )
