"""Run each metric in a config table as a separate job with its own state."""

from __future__ import annotations

import logging
import re
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from metricroll.cluster import run_concurrently, create_small_df
from metricroll.functions.parsing import LAG_PATTERN
from metricroll.operators.counts import series_catalogue
from metricroll.plans.job import DeliveryError, MetricJob
from metricroll.plans.state import JobState
from metricroll.sinks.sender import Sender
from metricroll.sources.events import SharedCounts
from metricroll.spec import Dimension, MetricSpec, is_json_object
from metricroll.windows import DEFAULT_LAG_HOURS

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "spec_id bigint, status string, window_from timestamp_ntz, window_to timestamp_ntz, "
    "n_series bigint, n_points bigint, value_total bigint, reason string"
)


class _ConfiguredJob(NamedTuple):
    spec_id: int
    job: MetricJob
    lag_hours: int


def get_spec_errors(row: Row, events: DataFrame) -> list[str]:
    """Validate a config row against the schema of ``events`` and return the errors, or an empty list if it is valid."""
    id_columns = {name for name, type_name in events.dtypes if type_name == "bigint"}
    errors = [
        f"{setting} is missing"
        for setting in ("what", "ver", "timestamp_format")
        if row[setting] is None
    ]
    if not is_json_object(row.tags):
        errors.append("tags is not a JSON object")
    if not row.dims:
        errors.append("there are no dimensions")
    for position, dimension in enumerate(row.dims or [], start=1):
        if dimension is None or dimension.label is None:
            errors.append(f"dimension {position} has no label")
        elif dimension.column_name not in id_columns:
            errors.append(
                f"dimension {position} names {dimension.column_name}, which is not a bigint column"
            )
    return errors


def run_configured_jobs(
    specs: DataFrame, events: DataFrame, state_dir: str, sender: Sender, clock: datetime
) -> DataFrame:
    """Run one job per row of ``specs`` concurrently and return a report row for each. All jobs share one event scan.

    ``status`` is ``sent``, ``skipped`` if no hour was due, ``refused`` if the config is invalid, or ``stopped`` if
    the receiver rejected a batch. The last two include a ``reason`` and do not block the other jobs.
    """
    spark = events.sparkSession
    reports, valid_jobs = [], []
    # Iterating on the driver is fine here: these are config rows, and each one launches its own Spark jobs.
    for row in specs.toLocalIterator():
        if reason := "; ".join(get_spec_errors(row, events)):
            log.warning("spec %s is refused: %s", row.spec_id, reason)
            reports.append(
                {"spec_id": row.spec_id, "status": "refused", "reason": reason}
            )
        else:
            valid_jobs.append(
                _configure_job(
                    row, JobState(spark, f"{state_dir}/spec-{row.spec_id}"), sender
                )
            )

    if valid_jobs:
        windows = [entry.job.due_window(clock, entry.lag_hours) for entry in valid_jobs]
        counts = SharedCounts.of(
            events,
            [entry.job.spec for entry in valid_jobs],
            [window for window in windows if window],
        )
        reports += run_concurrently(
            spark,
            lambda entry: {"spec_id": entry.spec_id, **_run_job(entry, counts, clock)},
            valid_jobs,
        )
    return create_small_df(spark, reports, _REPORT_SCHEMA)


def _configure_job(row: Row, state: JobState, sender: Sender) -> _ConfiguredJob:
    dimensions = tuple(
        Dimension(dimension.label, dimension.column_name) for dimension in row.dims
    )
    lag_hours = (
        int(row.lag_hours)
        if re.fullmatch(LAG_PATTERN, row.lag_hours or "")
        else DEFAULT_LAG_HOURS
    )
    job = MetricJob(MetricSpec(dimensions, row.what, row.ver, row.tags), state, sender)
    return _ConfiguredJob(row.spec_id, job, lag_hours)


def _run_job(
    entry: _ConfiguredJob, counts: SharedCounts, clock: datetime
) -> dict[str, Any]:
    """Run one job and return its report, which covers both resumed and new runs."""
    try:
        runs = entry.job.run(counts, clock, entry.lag_hours)
    except DeliveryError as error:
        return {"status": "stopped", "reason": str(error)}
    if not runs:
        return {"status": "skipped"}
    last_run = runs[-1]
    known_series = series_catalogue(counts.rows(entry.job.spec), entry.job.spec)
    n_series = (
        last_run.n_points // last_run.n_hours
        if last_run.n_hours
        else known_series.count()
    )
    return {
        "status": "sent",
        "window_from": runs[0].window_from,
        "window_to": last_run.window_to,
        "n_series": n_series,
        "n_points": sum(run.n_points for run in runs),
        "value_total": sum(run.value_total for run in runs),
    }
