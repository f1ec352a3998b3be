"""Persistent state of a metric job: per-run outboxes, the series catalogue, the run ledger and the watermark."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.files import Journal, list_dir
from metricroll.functions.times import interval_seconds
from metricroll.operators.joins import join_null_safe
from metricroll.sinks.outbox import LARGE_ROWS, Outbox
from metricroll.sinks.tables import Table
from metricroll.spec import MetricSpec

_LEDGER_SCHEMA = (
    "run_id bigint, window_from timestamp_ntz, window_to timestamp_ntz, n_hours bigint, n_points bigint, "
    "n_batches bigint, value_total bigint, dry_run boolean, runtime_seconds double, lost_points bigint, "
    "lost_value bigint, first_point struct<timestamp bigint, name string, value bigint>, "
    "last_point struct<timestamp bigint, name string, value bigint>"
)
_RECEIPT_SCHEMA = (
    "run_id bigint, shard int, batch_no bigint, attempt int, status int, answer string"
)


def run_label(run_id: Column) -> Column:
    """Format a run id as a label, such as ``run-0000042``."""
    return F.format_string("run-%07d", run_id)


@dataclass(frozen=True)
class RunRecord:
    """A run ledger entry. ``n_hours`` counts the hours that have points, and ``n_points`` includes zero-filled points.

    ``lost_points`` and ``lost_value`` are the permanently rejected portion of the totals. ``first_point`` and
    ``last_point`` contain ``timestamp``, ``name`` and ``value``, and are ``None`` if the run has no points.
    """

    run_id: int
    window_from: datetime
    window_to: datetime
    n_hours: int
    n_points: int
    n_batches: int
    value_total: int
    dry_run: bool
    runtime_seconds: float
    lost_points: int
    lost_value: int
    first_point: dict[str, Any] | None
    last_point: dict[str, Any] | None


class Watermark:
    """A persisted timestamp up to which processing is complete. It only moves forward."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._moves = Journal(spark, path)

    def read(self) -> datetime | None:
        """Return the current watermark, or ``None`` if it has never been set."""
        _, entry = self._moves.latest()
        return datetime.fromisoformat(entry["at"]) if entry else None

    def advance(self, timestamp: datetime) -> None:
        """Advance the watermark to ``timestamp``, unless it is already at or past that time."""
        entry_no, entry = self._moves.latest()
        if not entry or timestamp > datetime.fromisoformat(entry["at"]):
            self._moves.write(entry_no + 1, {"at": timestamp})


class SeriesCatalogue:
    """A metric's known series, persisted so history is scanned only once. Resets if the series definition changes."""

    def __init__(self, spark: SparkSession, path: str, spec: MetricSpec) -> None:
        self._table = Table(spark, path)
        self._series = spec.series
        self._definition = [*spec.series, spec.date_column, str(spec.known_since)]

    @property
    def exists(self) -> bool:
        """Whether a catalogue is stored for the current series definition."""
        return self._table.notes.get("definition") == self._definition

    @property
    def progress(self) -> dict[str, Any]:
        """The series scan progress reported by the source; empty if a full scan is still needed."""
        return self._table.notes["progress"] if self.exists else {}

    def read(self) -> DataFrame:
        """Return one row per stored series."""
        return self._table.read()

    def including(self, df: DataFrame) -> DataFrame:
        """Return the distinct union of the stored series and those in ``df``."""
        series = df.select(*self._series)
        return (series.union(self.read()) if self.exists else series).distinct()

    def extend(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Add the series in ``df``. An existing catalogue is rewritten only if there are new series or ``progress``."""
        if (
            self.exists
            and progress is None
            and join_null_safe(df, self.read(), self._series, "left_anti").isEmpty()
        ):
            return
        metadata = {
            "definition": self._definition,
            "progress": self.progress if progress is None else progress,
        }
        self._table.replace(self.including(df), notes=metadata)


class JobState:
    """A job's state directory. It must not be shared between jobs and supports only one writer process at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.pointer = Watermark(spark, f"{path}/pointer")
        self._ledger = Journal(spark, f"{path}/ledger")

    def run_ids(self) -> list[int]:
        """Return the ids of all started runs, whether or not they completed."""
        return sorted(
            int(name)
            for name in list_dir(self.spark, f"{self.path}/runs")
            if name.isdecimal()
        )

    def recorded_run_ids(self) -> list[int]:
        """Return the ids of runs that have a ledger entry."""
        return self._ledger.numbers()

    def stopped_run_ids(self) -> list[int]:
        """Return the ids of interrupted runs (staged but not in the ledger), excluding dry runs."""
        unrecorded = {
            run_id: self.outbox(run_id)
            for run_id in set(self.run_ids()) - set(self.recorded_run_ids())
        }
        return sorted(
            run_id
            for run_id, outbox in unrecorded.items()
            if outbox.is_staged and not outbox.notes["dry_run"]
        )

    def taken_until(self) -> datetime | None:
        """Return the value the watermark will have once all interrupted runs complete."""
        window_ends = [
            self.outbox(run_id).notes["window_to"] for run_id in self.stopped_run_ids()
        ]
        candidates = [
            self.pointer.read(),
            self._recorded_until(),
            *map(datetime.fromisoformat, window_ends),
        ]
        return max(filter(None, candidates), default=None)

    def next_run_id(self) -> int:
        """Return the next unused run id, even if the outboxes of old runs have been deleted."""
        return max([*self.run_ids(), *self.recorded_run_ids()], default=0) + 1

    def outbox(self, run_id: int) -> Outbox:
        """Return the outbox for the given run."""
        return Outbox(self.spark, f"{self.path}/runs/{run_id:07d}")

    def catalogue(self, spec: MetricSpec) -> SeriesCatalogue:
        """Return the catalogue of series that the job zero-fills."""
        return SeriesCatalogue(self.spark, f"{self.path}/catalogue", spec)

    def quarantine(self) -> Table:
        """Return the table of permanently rejected batches from all runs, with their bodies and response ``status``."""
        return Table(self.spark, f"{self.path}/quarantine", options=LARGE_ROWS)

    def record(self, run: RunRecord) -> None:
        """Write a completed run to the ledger, then advance the watermark to its window end unless it was a dry run."""
        self._ledger.write(run.run_id, asdict(run))
        if not run.dry_run:
            self.pointer.advance(run.window_to)

    def repair_pointer(self) -> None:
        """Advance the watermark to match the ledger, in case the job was interrupted between the two writes."""
        if recorded_until := self._recorded_until():
            self.pointer.advance(recorded_until)

    def run_ledger(self) -> DataFrame:
        """Return the ledger as a DataFrame with the ``RunRecord`` fields, ``run_label`` and ``window_seconds``."""
        if self._ledger.numbers():
            entries = self.spark.read.json(
                self._ledger.folder, _LEDGER_SCHEMA, mode="FAILFAST"
            )
        else:
            entries = create_small_df(self.spark, [], _LEDGER_SCHEMA)
        window_seconds = interval_seconds(
            F.col("window_from"), F.col("window_to")
        ).cast("double")
        return entries.withColumns(
            {"run_label": run_label(F.col("run_id")), "window_seconds": window_seconds}
        )

    def receipts(self) -> DataFrame:
        """Return ``run_id``, ``shard``, ``batch_no``, ``attempt``, ``status`` and ``answer`` for all runs' requests."""
        if folders := [
            folder
            for run_id in self.run_ids()
            for folder in self.outbox(run_id).receipt_folders()
        ]:
            return self.spark.read.load(folders, "parquet", _RECEIPT_SCHEMA)
        return create_small_df(self.spark, [], _RECEIPT_SCHEMA)

    def _recorded_until(self) -> datetime | None:
        entries = map(self._ledger.read, reversed(self._ledger.numbers()))
        return next(
            (
                datetime.fromisoformat(entry["window_to"])
                for entry in entries
                if not entry["dry_run"]
            ),
            None,
        )
