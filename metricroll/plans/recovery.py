"""Recover staged rows and queued points left by other installations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks
from metricroll.functions.predicates import is_accepted
from metricroll.operators.encoding import decode_points, with_name_parts
from metricroll.operators.queues import batch_queues, compact_queues
from metricroll.schema import QUEUE_KEY, QUEUE_BATCH_KEY
from metricroll.sinks.outbox import Outbox
from metricroll.sinks.quarantine import QuarantineResult, write_with_quarantine
from metricroll.sinks.sender import Sender
from metricroll.sinks.tables import Table
from metricroll.sinks.transports import EchoTransport
from metricroll.sources.staged_rows import build_staged_points


def store_staged_points(
    staged_rows: DataFrame, specs: DataFrame, path: str
) -> QuarantineResult:
    """Write positional rows as JSON points. Rows with a ``problem`` are quarantined with their raw cells."""
    points = build_staged_points(staged_rows, specs).withColumn(
        "cells", F.when(F.isnotnull("problem"), F.col("cells"))
    )
    return write_with_quarantine(points, F.isnull("problem"), path)


def store_decoded_points(queued: DataFrame, path: str) -> QuarantineResult:
    """Write queued payloads as typed points. Invalid payloads are quarantined with their raw text."""
    points = with_name_parts(decode_points(queued)).withColumn(
        "payload", F.when(~F.col("is_valid"), F.col("payload"))
    )
    with bounded_tasks(queued):
        return write_with_quarantine(points, F.col("is_valid"), path)


def store_compacted_queues(queued: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write one compacted queue per site, with payloads unchanged. Return the queues and the quarantined payloads."""
    queues = Table(queued.sparkSession, f"{path}/queues")
    with bounded_tasks(queued):
        decoded = write_with_quarantine(
            decode_points(queued), F.col("is_valid"), f"{path}/payloads"
        )
        queues.replace(compact_queues(decoded.good))
    return queues.read(), decoded.quarantine.select(*queued.columns)


def drain_outbox(
    outbox: Outbox, sender: Sender, clock: datetime, max_sweeps: int = 1
) -> bool:
    """Send pending batches in up to ``max_sweeps`` passes, and return whether the outbox was fully drained."""
    return any(outbox.sweep(sender, clock) for _ in range(max_sweeps))


def stage_queues(queued: DataFrame, path: str) -> Outbox:
    """Stage an outbox at ``path`` with one shard per queue. An already staged outbox keeps its bodies and receipts."""
    outbox = Outbox(queued.sparkSession, path, QUEUE_KEY)
    if not outbox.is_staged:
        with bounded_tasks(queued):
            outbox.stage(batch_queues(queued))
    return outbox


def simulate_drain(
    queued: DataFrame,
    request_log: DataFrame,
    path: str,
    clock: datetime,
    max_attempts: int = 3,
    max_sweeps: int = 5,
) -> Outbox:
    """Simulate a retry policy: drain queues into a stub that rejects each batch as often as the request log shows."""
    rejection_counts = (
        request_log.filter(~is_accepted())
        .distinct()
        .groupBy(*QUEUE_BATCH_KEY)
        .agg(F.count("*").alias("refusals"))
    )
    outbox = Outbox(queued.sparkSession, path, QUEUE_KEY)
    with bounded_tasks(queued):
        outbox.stage(
            batch_queues(queued)
            .join(rejection_counts, list(QUEUE_BATCH_KEY), "left")
            .fillna(0, ["refusals"])
        )
    flaky_transport = EchoTransport(
        refuses=lambda request: request.attempt <= request.batch["refusals"]
    )
    drain_outbox(
        outbox,
        Sender(flaky_transport, max_attempts, backoff_seconds=0),
        clock,
        max_sweeps,
    )
    return outbox
