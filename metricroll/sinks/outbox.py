"""Outbox that persists request bodies before sending them and records a receipt for every request."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import bounded_tasks, clone_session
from metricroll.functions.predicates import is_accepted
from metricroll.functions.times import time_literal
from metricroll.sinks.sender import RECEIPT_COLUMNS, Sender, http_sink
from metricroll.sinks.tables import Table

log = logging.getLogger(__name__)

LEG_BATCHES = 1000
MAX_BROADCAST_KEYS = 200_000

# Bodies run to hundreds of kilobytes. Parquet and Arrow defaults assume small rows and would buffer thousands at once.
LARGE_ROWS = {
    "parquet.block.row.count.limit": "32",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_FILE_PER_TASK = {"maxRecordsPerFile": "0"}
# Disable file splitting while sending, so each file is read by a single task.
_SENDING = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def _is_terminal_receipt() -> Column:
    return is_accepted() | F.coalesce("given_up", F.lit(False))


class Outbox:
    """Persistent store for one run's batches and their delivery receipts.

    A *lane* is a sequence of batches that must be delivered in order: a shard of a run, or a queue. A *sweep* is one
    delivery pass over all lanes. It processes one *leg* at a time, a partition of ``leg_batches`` batches per lane, and
    commits receipts after each. This bounds both the data per task and the requests repeated after a task failure,
    regardless of lane length.

    A batch is *pending* until it reaches a *terminal* state: accepted, or permanently rejected (``given_up``).
    """

    def __init__(
        self, spark: SparkSession, path: str, lane: Sequence[str] = ("shard",)
    ) -> None:
        self.spark = spark
        self.path = path
        self.lane = list(lane)
        self._batches = Table(
            spark, f"{path}/batches", options=LARGE_ROWS | _FILE_PER_TASK
        )

    @property
    def is_staged(self) -> bool:
        """Whether all request bodies have been persisted."""
        return self._batches.exists

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded during staging, including ``n_batches`` and ``n_points``."""
        return self._batches.notes

    def stage(
        self, batches: DataFrame, leg_batches: int = LEG_BATCHES, **notes: Any
    ) -> None:
        """Persist batches, numbered from 0 in each lane. Restaging overwrites them and invalidates their receipts."""
        leg = F.expr(f"batch_no div {leg_batches}")
        totals = {
            "n_batches": F.count("*"),
            "n_points": F.coalesce(F.sum("n_points"), F.lit(0)),
            "n_legs": F.coalesce(F.max(leg) + 1, F.lit(0)),
        }
        # If each shard is written by its own task, it has one file per leg and can be sent without a shuffle.
        is_partitioned_by_shard = self.lane == ["shard"] and F.bool_and(
            F.spark_partition_id() == F.col("shard")
        )
        is_one_lane = F.min(F.struct(*self.lane)) == F.max(F.struct(*self.lane))
        layout = {
            "leg_batches": leg_batches,
            "lanes_are_files": is_partitioned_by_shard,
            "is_one_lane": is_one_lane,
        }
        self._batches.replace(
            batches, partition=leg, notes={**notes, **totals, **layout}
        )

    def batches(self) -> DataFrame:
        """Return the staged batches."""
        return self._batches.read()

    def manifest(self) -> DataFrame:
        """Return the request manifest: the staged batches with each body replaced by its size, ``body_bytes``."""
        return (
            self.batches()
            .withColumn("body_bytes", F.octet_length("body").cast("bigint"))
            .drop("body")
        )

    def receipts(self) -> DataFrame:
        """Return one row per request sent, with its batch metadata, ``RECEIPT_COLUMNS``, ``sweep`` and ``swept_at``."""
        table = self._receipts()
        if table.exists:
            return table.read()
        types = {**RECEIPT_COLUMNS, "sweep": "int", "swept_at": "timestamp_ntz"}
        return (
            self._batches.read([])
            .drop("body")
            .withColumns({n: F.lit(None).cast(t) for n, t in types.items()})
        )

    def receipt_folders(self) -> list[str]:
        """Return the Parquet directories of ``receipts``, so that multiple outboxes can be read in one scan."""
        return self._receipts().folders()

    def given_up(self) -> DataFrame:
        """Return the permanently rejected batches with their bodies and response ``status``."""
        join_keys = [*self.lane, "batch_no"]
        rejected = self.receipts().filter("given_up").select(*join_keys, "status")
        # Broadcast small key sets to avoid shuffling the request bodies.
        return self.batches().join(
            (
                F.broadcast(rejected)
                if self.n_given_up <= MAX_BROADCAST_KEYS
                else rejected
            ),
            join_keys,
        )

    @property
    def n_given_up(self) -> int:
        """Number of permanently rejected batches."""
        return self._receipts().notes.get("n_given_up", 0)

    def batch_status(self) -> DataFrame:
        """Return each batch's metadata with ``attempts`` and, if accepted, ``accepted_sweep`` and ``accepted_at``."""
        join_keys = [*self.lane, "batch_no"]
        delivery_stats = (
            self.receipts()
            .groupBy(*join_keys)
            .agg(
                F.max("attempt").alias("attempts"),
                F.min(F.when(is_accepted(), F.col("sweep"))).alias("accepted_sweep"),
                F.min(F.when(is_accepted(), F.col("swept_at"))).alias("accepted_at"),
            )
        )
        return (
            self.batches()
            .drop("body")
            .join(delivery_stats, join_keys, "left")
            .fillna(0, ["attempts"])
        )

    def sweep(self, sender: Sender, clock: datetime) -> bool:
        """Send the pending batches and return whether all batches have reached a terminal state."""
        if self.spark.conf.get("spark.speculation", "false").lower() == "true":
            log.warning(
                "spark.speculation is on: a second copy of a slow task will repeat its requests"
            )
        return Outbox(clone_session(self.spark, _SENDING), self.path, self.lane)._sweep(
            sender, clock
        )

    def _sweep(self, sender: Sender, clock: datetime) -> bool:
        receipts = self._receipts()
        sweep_no = receipts.notes.get("sweep", 0) + 1
        if self.notes.get("is_one_lane"):
            sender = replace(sender, connections=1)
        prior_legs_succeeded = True
        for leg in self._open_legs(receipts):
            # The directory name is unique to this write, so different bodies never share an idempotency key.
            (scope,) = self._batches.folders([leg])
            pending = self._due(leg, receipts, prior_legs_succeeded)
            responses = http_sink(
                pending, self.lane, sender, scope, lanes_are_whole=self._sends_in_place
            )
            new_receipts = responses.withColumns(
                {"sweep": F.lit(sweep_no), "swept_at": time_literal(clock)}
            )
            metadata = {
                "sweep": sweep_no,
                "n_accepted": F.count_if(is_accepted())
                + receipts.notes.get("n_accepted", 0),
                "n_given_up": F.count_if("given_up")
                + receipts.notes.get("n_given_up", 0),
                "n_leg_refusals": F.count_if(~_is_terminal_receipt()),
                "farthest_batch": F.greatest(
                    F.max("batch_no"), F.lit(receipts.notes.get("farthest_batch", 0))
                ),
            }
            with bounded_tasks(pending, split_files=False):
                receipts.append(new_receipts, partition=leg, notes=metadata)
            prior_legs_succeeded = (
                prior_legs_succeeded and receipts.notes["n_leg_refusals"] == 0
            )
            if (
                receipts.notes["farthest_batch"] + 1
                < (leg + 1) * self.notes["leg_batches"]
            ):
                # No lane reached the end of this leg, so later legs have no batches ready to send.
                break
        return self._is_settled(receipts)

    @property
    def _sends_in_place(self) -> bool:
        """Whether batches can be sent without a shuffle: each lane is one file, or there is only one lane."""
        return bool(self.notes.get("lanes_are_files") or self.notes.get("is_one_lane"))

    def _receipts(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}/receipts-{self._batches.version}",
            options=LARGE_ROWS,
        )

    def _is_settled(self, receipts: Table) -> bool:
        return (
            receipts.notes.get("n_accepted", 0) + receipts.notes.get("n_given_up", 0)
            == self.notes["n_batches"]
        )

    def _open_legs(self, receipts: Table) -> range:
        """Return the remaining legs, starting at the first one with a pending batch."""
        if self._is_settled(receipts):
            return range(0)
        first_pending_batch = 0
        if receipts.exists and self.notes["n_legs"] > 1:
            pending = self.batches().join(
                receipts.read().filter(_is_terminal_receipt()),
                [*self.lane, "batch_no"],
                "left_anti",
            )
            first_pending_batch = pending.agg(F.min("batch_no")).first()[0]
        return range(
            first_pending_batch // self.notes["leg_batches"], self.notes["n_legs"]
        )

    def _due(self, leg: int, receipts: Table, prior_legs_succeeded: bool) -> DataFrame:
        """Return a leg's pending batches for lanes that have reached it, with prior attempt counts in ``tried``.

        Skips reading receipts if ``prior_legs_succeeded`` is true and no lane has started this leg.
        """
        batches = self._batches.read([leg])
        if prior_legs_succeeded and not receipts.folders([leg]):
            return batches.withColumn("tried", F.lit(0))

        # Batches are sent in order, so a lane's latest receipt fully determines its progress.
        latest_receipt_agg = F.max(
            F.struct("batch_no", "attempt", _is_terminal_receipt().alias("settles"))
        )
        progress = (
            receipts.read([leg - 1, leg])
            .groupBy(*self.lane)
            .agg(latest_receipt_agg.alias("_last"))
        )
        if self._sends_in_place:
            # The bodies must not be shuffled. Broadcasting is safe because there is at most one lane per staging task.
            progress = F.broadcast(progress)
        latest = F.col("_last")
        next_batch = F.coalesce(
            latest["batch_no"] + latest["settles"].cast("int"), F.lit(0)
        )
        return (
            batches.join(progress, self.lane, "left")
            .filter(
                (next_batch >= leg * self.notes["leg_batches"])
                & (F.col("batch_no") >= next_batch)
            )
            .select(
                *batches.columns,
                F.when(F.col("batch_no") == latest["batch_no"], latest["attempt"])
                .otherwise(0)
                .alias("tried"),
            )
        )
