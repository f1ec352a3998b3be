"""Queries over the queues, run ledgers and request logs collected from other sites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import scratch_dir, repartition_if_small
from metricroll.functions.predicates import is_accepted
from metricroll.operators import queues
from metricroll.operators.encoding import decode_points, summarize_points
from metricroll.plans import recovery
from metricroll.queries.common import STUB_SENDER
from metricroll.reports import delivery, ledgers
from metricroll.schema import QUEUE_KEY, QUEUE_BATCH_KEY
from metricroll.sources.tables import read_table

CLOCK = datetime(2024, 2, 1, 14, 40)


def _read_queued_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "queued_points"))


def drain_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain every queue in FIFO order and return the size and hash of each accepted request body."""
    outbox = recovery.stage_queues(
        read_table(spark, data_dir, "queued_points"), scratch_dir(spark, "outbox")
    )
    recovery.drain_outbox(outbox, STUB_SENDER, CLOCK)
    accepted_receipts = outbox.receipts().filter(is_accepted())
    return accepted_receipts.select(
        *QUEUE_BATCH_KEY,
        "n_points",
        "first_seq",
        "last_seq",
        F.octet_length("answer").cast("bigint").alias("body_bytes"),
        F.sha2("answer", 256).alias("body_sha256"),
    )


def drain_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate draining all queues by replaying logged failures, with up to five sweeps of three attempts each."""
    queued_points = read_table(spark, data_dir, "queued_points")
    posts = read_table(spark, data_dir, "post_log")
    status = recovery.simulate_drain(
        queued_points, posts, scratch_dir(spark, "outbox"), CLOCK
    ).batch_status()
    return status.select(
        *QUEUE_BATCH_KEY,
        "n_points",
        "attempts",
        F.col("accepted_sweep").alias("accepted_round"),
    )


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undelivered batches of interrupted runs, flagging the next batch to send in each queue."""
    return queues.pending_batches(
        read_table(spark, data_dir, "queued_points"),
        read_table(spark, data_dir, "post_log"),
    )


def queue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each queue: counts of payloads, valid points and zeros, total value, and first and last point."""
    return summarize_points(
        decode_points(_read_queued_points(spark, data_dir)),
        QUEUE_KEY,
        tie_break=["seq"],
    )


def decode_queued_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued JSON points and decode them, in any name layout, into typed rows with their dimensions."""
    return recovery.store_decoded_points(
        _read_queued_points(spark, data_dir), scratch_dir(spark, "decoded")
    ).all.drop("payload")


def compact_stranded_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each site's overlapping queues into one ordered queue, keeping the latest value of each point."""
    merged, _ = recovery.store_compacted_queues(
        _read_queued_points(spark, data_dir), scratch_dir(spark, "compacted")
    )
    return merged.drop("payload")


def closed_hour_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued points that a receiver would discard as duplicate or out of order."""
    return queues.find_late_points(_read_queued_points(spark, data_dir))


def run_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw run records into a typed history with labels, window lengths, throughput and missing run counts."""
    return ledgers.run_history(read_table(spark, data_dir, "run_log"))


def next_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's high-water mark and the window of closed hours that its next run must deliver."""
    runs = read_table(spark, data_dir, "run_log")
    specs = read_table(spark, data_dir, "metric_specs")
    return ledgers.next_run_windows(runs, specs, CLOCK)


def ledger_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that a site never delivered or delivered more than once."""
    return ledgers.gaps_and_overlaps(read_table(spark, data_dir, "run_log"))


def lost_batches_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile completed runs with the request log to find points recorded as sent but never accepted."""
    return delivery.reconcile_batches(
        read_table(spark, data_dir, "run_log"), read_table(spark, data_dir, "post_log")
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the receiver's responses per site and day."""
    return delivery.delivery_health(read_table(spark, data_dir, "post_log"))
