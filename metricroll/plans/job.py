"""Incremental metric job: aggregate the closed hours since the watermark, zero-fill, stage, send and record."""

from __future__ import annotations

import json
import logging
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.functions.times import time_literal
from metricroll.operators.batching import BATCH_SIZE, batch_counts, batch_grid
from metricroll.operators.dense import MAX_SPINE_HOURS, DenseGrid, Spine
from metricroll.plans.state import JobState, RunRecord
from metricroll.sinks.sender import Sender
from metricroll.sources.events import EventSource, as_event_source
from metricroll.spec import MetricSpec
from metricroll.windows import DEFAULT_LAG_HOURS, TimeWindow, due_window

log = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """Raised when a batch exhausts its retries. The run stays in its outbox and resumes the next time the job runs."""

    def __init__(self, run_id: int) -> None:
        super().__init__(
            f"run {run_id} has batches that were not accepted; see its receipts"
        )
        self.run_id = run_id


@dataclass(frozen=True)
class MetricJob:
    """Delivers a metric incrementally. All information about previous runs is kept in ``state``.

    A run has three steps, each persisted before the next begins: stage the request bodies, send them, and record the
    run. An interruption at any point loses no data, and a staged run resumes with identical request bodies.

    Attributes:
        shards: Number of ordered shards per run. Defaults to one per task. With 1, all points are totally ordered.
        max_run_hours: Maximum hours per run. A longer backlog is split up, so completed runs survive an interruption.
    """

    spec: MetricSpec
    state: JobState
    sender: Sender
    shards: int | None = None
    batch_size: int = BATCH_SIZE
    max_run_hours: int | None = None

    def run(
        self,
        events: DataFrame | EventSource,
        clock: datetime,
        lag_hours: int = DEFAULT_LAG_HOURS,
        *,
        dry_run: bool = False,
    ) -> list[RunRecord]:
        """Resume any interrupted runs, deliver the hours due at ``clock``, and return the new ledger entries.

        Events are scanned once regardless of backlog size. Only the first run needs the full history; later runs read
        the known series from state. A dry run builds and records everything, but sends nothing and does not update the
        watermark or the series catalogue.
        """
        source = as_event_source(events)
        source.check(self.spec)
        records = [] if dry_run else self.resume(clock)
        window = self.due_window(clock, lag_hours)
        if window is None:
            log.info("no closed hour lies beyond the pointer")
            return records
        started = time.monotonic()
        catalogue = self.state.catalogue(self.spec)
        counts = checkpoint_df(source.tally(self.spec, window, catalogue.progress))
        if dry_run or not self.spec.zero_fill:
            known_series = catalogue.including(counts.filter("is_known"))
        else:
            catalogue.extend(counts.filter("is_known"), source.progress(window))
            known_series = catalogue.read()
        return records + self.ship(
            counts, known_series, window, clock, dry_run=dry_run, started=started
        )

    def ship(
        self,
        counts: DataFrame,
        known_series: DataFrame,
        window: TimeWindow,
        clock: datetime,
        *,
        dry_run: bool = False,
        started: float | None = None,
    ) -> list[RunRecord]:
        """Stage, send and record a window of materialized hourly ``counts``, splitting it into several runs if needed.

        ``known_series`` has one row per series to zero-fill. All runs are staged before the first is sent, so a restart
        after a delivery failure finds the whole window in the outboxes and does not need to recompute it.
        """
        staging_seconds = {}
        for run_window in window.split(
            min(self.max_run_hours or MAX_SPINE_HOURS, MAX_SPINE_HOURS)
        ):
            started = (
                time.monotonic() if staging_seconds or started is None else started
            )
            grid = DenseGrid(
                Spine.observed(counts, run_window),
                known_series,
                counts,
                self.spec.series,
            )
            run_id = self.stage(grid, run_window, dry_run=dry_run)
            staging_seconds[run_id] = time.monotonic() - started
        return [
            self.finish(run_id, clock, time.monotonic() - elapsed)
            for run_id, elapsed in staging_seconds.items()
        ]

    def due_window(self, clock: datetime, lag_hours: int) -> TimeWindow | None:
        """Return the window of closed hours not yet covered by a completed or interrupted run."""
        return due_window(self.state.taken_until(), clock, lag_hours)

    def resume(self, clock: datetime) -> list[RunRecord]:
        """Recover from an interruption: sync the watermark with the ledger and finish staged but unrecorded runs."""
        self.state.repair_pointer()
        return [self.finish(run_id, clock) for run_id in self.state.stopped_run_ids()]

    def stage(
        self,
        grid: DenseGrid,
        window: TimeWindow,
        *,
        dry_run: bool = False,
        run_id: int | None = None,
    ) -> int:
        """Stage a grid's request bodies as a new run, or overwrite run ``run_id`` if given. Return the run id."""
        run_id = run_id or self.state.next_run_id()
        run_columns = {
            "run_id": F.lit(run_id).cast("bigint"),
            "window_from": time_literal(window.start),
            "window_to": time_literal(window.end),
        }
        self.state.outbox(run_id).stage(
            self._batches(grid).withColumns(run_columns),
            window_from=window.start.isoformat(),
            window_to=window.end.isoformat(),
            n_hours=grid.spine.size,
            value_total=F.coalesce(F.sum("value_total"), F.lit(0)),
            first_point=F.to_json(F.min(_boundary_point("first"))),
            last_point=F.to_json(F.max(_boundary_point("last"))),
            dry_run=dry_run,
        )
        return run_id

    def finish(
        self, run_id: int, clock: datetime, started: float | None = None
    ) -> RunRecord:
        """Send a staged run's pending batches and record the run. Raise ``DeliveryError`` if any remain pending."""
        started = started or time.monotonic()
        outbox = self.state.outbox(run_id)
        metadata = outbox.notes
        if not metadata["dry_run"] and not outbox.sweep(self.sender, clock):
            raise DeliveryError(run_id)
        lost_points, lost_value = (
            self._quarantine(run_id) if outbox.n_given_up else (0, 0)
        )
        record = RunRecord(
            run_id=run_id,
            window_from=datetime.fromisoformat(metadata["window_from"]),
            window_to=datetime.fromisoformat(metadata["window_to"]),
            n_hours=metadata["n_hours"],
            n_points=metadata["n_points"],
            n_batches=metadata["n_batches"],
            value_total=metadata["value_total"],
            dry_run=metadata["dry_run"],
            runtime_seconds=time.monotonic() - started,
            lost_points=lost_points,
            lost_value=lost_value,
            first_point=json.loads(metadata.get("first_point") or "null"),
            last_point=json.loads(metadata.get("last_point") or "null"),
        )
        self.state.record(record)
        log.info("finished %s", record)
        return record

    def _quarantine(self, run_id: int) -> tuple[int, int]:
        """Quarantine a run's permanently rejected batches and return their point count and total value."""
        rejected_batches = self.state.outbox(run_id).given_up()
        quarantine = self.state.quarantine()
        quarantine.append(rejected_batches, partition=run_id, load=run_id)
        n_points, value_total = (
            quarantine.read([run_id])
            .agg(F.sum("n_points"), F.sum("value_total"))
            .first()
        )
        log.warning(
            "run %s has lost %s points in batches that were refused for good",
            run_id,
            n_points,
        )
        return n_points, value_total

    def _batches(self, grid: DenseGrid) -> DataFrame:
        if self.spec.zero_fill:
            return batch_grid(
                grid, self.spec, shards=self.shards, batch_size=self.batch_size
            )
        counts = grid.spine.attach_to(grid.counts, "hour")
        return batch_counts(
            counts, self.spec, shards=self.shards, batch_size=self.batch_size
        )


def _boundary_point(end: str) -> Column:
    return F.struct(
        *(
            F.col(f"{end}_{field}").alias(field)
            for field in ("timestamp", "name", "value")
        )
    )
