from contextlib import nullcontext
from dataclasses import replace

import pytest

from metricroll.cluster import create_small_df
from metricroll.operators.dense import build_event_grid
from metricroll.plans import job as job_module
from metricroll.plans.configured import run_configured_jobs
from metricroll.plans.job import DeliveryError, MetricJob
from metricroll.plans.state import JobState, Watermark
from metricroll.reports.shipments import find_stale_points
from metricroll.schema import SchemaError
from metricroll.sinks.outbox import Outbox
from metricroll.sources.tables import read_table
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import HOUR, TimeWindow
from tests.helpers import (
    RecordingReceiver,
    assert_series_hours_increase,
    ts,
    event,
    make_events_df,
    collect_sorted,
)

RUN_TIME = ts("2024-01-20 11:05")
NEXT_DAY = ts("2024-01-21 11:05")


@pytest.fixture(scope="module")
def events(spark):
    """Return one event every three hours, assigned round-robin to three series."""
    return make_events_df(
        spark, [event(ts("2024-01-10") + 3 * n * HOUR, n % 3) for n in range(100)]
    )


@pytest.fixture
def receiver(tmp_path):
    return RecordingReceiver(tmp_path / "got")


@pytest.fixture
def job(spark, tmp_path, receiver):
    return MetricJob(
        STANDARD_METRIC,
        JobState(spark, str(tmp_path / "state")),
        receiver.sender(),
        batch_size=10,
    )


def test_dry_run_delivery_failure_retry_and_longer_lag_in_sequence(
    events, job, receiver
):
    job = replace(job, shards=1)
    (first_run,) = job.run(events, RUN_TIME)
    assert (
        first_run.n_hours,
        first_run.n_points,
        first_run.n_batches,
        first_run.value_total,
    ) == (40, 120, 12, 40)

    (dry_run,) = job.run(events, NEXT_DAY, dry_run=True)
    assert (dry_run.n_points, len(receiver.requests())) == (24, 12)

    receiver.status_of = lambda request: 500 if request.batch["batch_no"] == 1 else 200
    with pytest.raises(DeliveryError):
        job.run(events, NEXT_DAY)
    assert job.state.pointer.read() == ts("2024-01-16 11:00")
    assert job.state.recorded_run_ids() == [1, 2]

    # The failed run resumes from its outbox, so duplicating the source events does not change its output.
    receiver.status_of = lambda request: 200
    (resumed_run,) = job.run(events.union(events), NEXT_DAY)
    assert (resumed_run.run_id, resumed_run.value_total) == (3, 8)
    assert [request["batch_no"] for request in receiver.requests()[12:]] == [
        0,
        1,
        1,
        1,
        1,
        2,
    ]

    assert job.run(events, NEXT_DAY, lag_hours=145) == []
    assert job.state.pointer.read() == ts("2024-01-17 11:00")
    assert_series_hours_increase(receiver.points())
    assert collect_sorted(
        job.state.run_ledger().filter("runtime_seconds > 0"),
        "run_label",
        "dry_run",
        "window_seconds",
    ) == [
        ("run-0000001", False, 432000.0),
        ("run-0000002", True, 86400.0),
        ("run-0000003", False, 86400.0),
    ]


def test_partial_hour_is_deferred_until_complete_and_sent_once(spark, job, receiver):
    times = ["2024-01-01 09:10", "2024-01-01 10:10", "2024-01-01 10:50"]
    job.state.pointer.advance(ts("2024-01-01 08:00"))
    job.run(
        make_events_df(spark, [event(time) for time in times[:2]]),
        ts("2024-01-01 10:30"),
        lag_hours=0,
    )
    job.run(
        make_events_df(spark, [event(time) for time in times]),
        ts("2024-01-01 14:00"),
        lag_hours=0,
    )
    assert [
        (point["timestamp"] % 86400 // 3600, point["value"])
        for point in receiver.points()
    ] == [(9, 1), (10, 2)]


def test_chunked_backlog_resumed_after_failure_matches_single_run(
    spark, tmp_path, events, job, receiver
):
    single_run_receiver = RecordingReceiver(tmp_path / "whole")
    MetricJob(
        STANDARD_METRIC,
        JobState(spark, str(tmp_path / "other")),
        single_run_receiver.sender(),
    ).run(events, RUN_TIME)

    job = replace(job, max_run_hours=50)
    receiver.status_of = lambda request: (
        503 if (request.batch["run_id"], request.batch["batch_no"]) == (2, 1) else 200
    )
    with pytest.raises(DeliveryError):
        job.run(events, RUN_TIME)
    receiver.status_of = lambda request: 200
    assert [record.run_id for record in job.run(events, RUN_TIME)] == [2, 3]
    assert_series_hours_increase(receiver.points())
    assert sorted(map(str, receiver.points())) == sorted(
        map(str, single_run_receiver.points())
    )


@pytest.mark.parametrize("ids", [[1, 1, None], [None], []])
def test_failed_backlog_resumes_without_rereading_events(spark, job, receiver, ids):
    times = [None, "2024-01-11 12:00", "2024-01-16 10:59"]
    rows = [
        event(time, series, served_id=n)
        for time in times
        for series in (1, None)
        for n in ids
    ]
    events_df = make_events_df(spark, rows)
    job = replace(job, max_run_hours=50)
    receiver.status_of = lambda request: 503
    with pytest.raises(DeliveryError) if rows else nullcontext():
        job.run(events_df, RUN_TIME)
    receiver.status_of = lambda request: 200
    job.run(
        events_df.filter("raise_error('the events were read again') IS NULL"), RUN_TIME
    )

    n_points = 2 * bool(rows)
    expected_value = ids.count(1)
    assert [point["value"] for point in receiver.points()] == [
        expected_value
    ] * 2 * n_points
    assert_series_hours_increase(receiver.points())
    assert collect_sorted(
        job.state.run_ledger(), "run_id", "window_from", "window_to", "n_points"
    ) == [
        (1, ts("2024-01-11 11:00"), ts("2024-01-13 13:00"), n_points),
        (2, ts("2024-01-13 13:00"), ts("2024-01-15 15:00"), 0),
        (3, ts("2024-01-15 15:00"), ts("2024-01-16 11:00"), n_points),
    ]
    assert job.state.pointer.read() == ts("2024-01-16 11:00")


def test_interrupt_while_staging_backlog_causes_no_data_loss_or_duplicates(
    events, job, receiver
):
    job, original_stage = replace(job, max_run_hours=50), Outbox.stage

    def interrupt_second_run(outbox, *args, **kwargs):
        if job.state.run_ids():
            raise KeyboardInterrupt
        original_stage(outbox, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Outbox, "stage", interrupt_second_run)
        job.run(events, RUN_TIME)
    job.run(events, RUN_TIME)
    assert_series_hours_increase(receiver.points())
    assert len(receiver.points()) == 120 and job.state.recorded_run_ids() == [1, 2, 3]


@pytest.mark.parametrize(
    "step",
    [
        (Outbox, "stage"),
        (Outbox, "sweep"),
        (JobState, "record"),
        (Watermark, "advance"),
    ],
)
def test_interrupt_before_any_step_causes_no_data_loss_or_duplicates(
    events, job, receiver, step
):
    def interrupt(*_args, **_kwargs):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, interrupt)
        job.run(events, RUN_TIME)
    job.run(events, RUN_TIME)
    assert len(receiver.points()) == 120
    assert collect_sorted(job.state.run_ledger(), "n_points") == [(120,)]
    assert job.state.pointer.read() == ts("2024-01-16 11:00")


def test_dry_run_does_not_send_pending_run(events, job, receiver):
    window = TimeWindow(ts("2024-01-11 11:00"), ts("2024-01-16 11:00"))
    job.stage(build_event_grid(events, job.spec, window), window)
    (dry_run,) = job.run(events, NEXT_DAY, dry_run=True)
    assert dry_run.window_from == window.end
    assert receiver.requests() == [] and job.state.pointer.read() is None
    assert [record.run_id for record in job.run(events, RUN_TIME)] == [1]


def test_restaging_overwrites_only_target_run(events, job):
    first_window, second_window = TimeWindow(ts("2024-01-11"), ts("2024-01-13")).split(
        24
    )
    for window in (first_window, second_window):
        job.stage(build_event_grid(events, job.spec, window), window)
    job.stage(
        build_event_grid(events.union(events), job.spec, first_window),
        first_window,
        run_id=1,
    )
    assert [
        sum(row.value_total for row in job.state.outbox(n).batches().collect())
        for n in (1, 2)
    ] == [16, 8]


def test_empty_window_is_recorded_without_sending_requests(events, job, receiver):
    (run,) = job.run(events, ts("2023-06-10"))
    assert (run.n_points, run.value_total, receiver.requests()) == (0, 0, [])
    assert job.state.pointer.read() == ts("2023-06-06")


def test_invalid_source_schema_is_rejected_before_writing_state(events, job, tmp_path):
    with pytest.raises(SchemaError):
        job.run(events.drop("served_date"), RUN_TIME)
    assert not (tmp_path / "state").exists()


def test_permanently_rejected_batches_are_quarantined_once_and_job_continues(
    events, job, receiver
):
    job = replace(job, shards=1, sender=receiver.sender(quarantine_statuses=[400]))
    receiver.status_of = lambda request: {1: 400, 11: 400, 5: 503}.get(
        request.batch["batch_no"], 200
    )
    with pytest.raises(DeliveryError):
        job.run(events, RUN_TIME)
    receiver.status_of = lambda request: 400 if request.batch["batch_no"] == 11 else 200
    first_run, second_run = job.run(events, NEXT_DAY)
    assert [request["batch_no"] for request in receiver.requests()] == [
        *range(6),
        5,
        5,
        *range(5, 12),
        0,
        1,
        2,
    ]
    assert (first_run.n_points, first_run.lost_points, second_run.lost_points) == (
        120,
        20,
        0,
    )
    assert first_run.value_total + second_run.value_total - first_run.lost_value == sum(
        p["value"] for p in receiver.points()
    )
    rejected_batches = [
        (1, request["batch_no"], 400, request["body"])
        for request in receiver.requests()
        if request["status"] == 400
    ]
    assert (
        collect_sorted(
            job.state.quarantine().read(), "run_id", "batch_no", "status", "body"
        )
        == rejected_batches
    )


def test_ledger_records_first_and_last_point_across_shards(events, job, receiver):
    job.run(events, RUN_TIME)
    points = sorted(
        (point["timestamp"], point["name"], point["value"])
        for point in receiver.points()
    )
    assert collect_sorted(job.state.run_ledger(), "first_point", "last_point") == [
        (points[0], points[-1])
    ]


def test_catalogue_retains_series_and_adds_new_ones_from_window_and_new_loads(
    spark, job
):
    old_load = {"updated_ts": ts("2024-01-02")}
    history = [event("2016-01-01", 1, **old_load), event("2024-01-15", 2, **old_load)]
    job.run(make_events_df(spark, history), ts("2024-03-01"), dry_run=True)
    job.run(make_events_df(spark, history), RUN_TIME)
    # The source no longer contains the history. Only series 6 is both from an old load and outside the window.
    new_rows = [
        event("2024-01-17", 3, **old_load),
        event("2017-01-01", 4, updated_ts=RUN_TIME),
        event("2018-01-01", 5),
    ]
    (run,) = job.run(
        make_events_df(spark, [*new_rows, event("2016-01-01", 6, **old_load)]), NEXT_DAY
    )
    assert collect_sorted(job.state.catalogue(job.spec).read(), "institution_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert (run.n_points, run.value_total) == (5, 1)
    assert not job.state.catalogue(
        replace(job.spec, dimensions=job.spec.dimensions[:1])
    ).exists


def test_window_exceeding_max_spine_hours_is_split(events, job, monkeypatch):
    monkeypatch.setattr(job_module, "MAX_SPINE_HOURS", 100)
    assert [run.n_hours for run in job.run(events, RUN_TIME)] == [33, 7]


@pytest.mark.parametrize("zero_fill", [True, False])
def test_event_in_dst_gap_is_counted_in_next_hour_across_runs(
    spark, job, receiver, zero_fill
):
    job = replace(
        job,
        spec=replace(
            STANDARD_METRIC, time_zone="America/New_York", zero_fill=zero_fill
        ),
        shards=1,
    )
    events_df = make_events_df(
        spark,
        [
            event("2023-03-12 02:30"),
            event("2023-03-12 03:10"),
            event("2023-03-12 03:10", 2),
        ],
    )
    for run_time in ("2023-03-12 03:00", "2023-03-12 09:00"):
        job.run(events_df, ts(run_time), lag_hours=0)
    assert [(point["timestamp"], point["value"]) for point in receiver.points()] == [
        (1678604400, 2),
        (1678604400, 1),
    ]


def test_no_stale_points_without_late_arriving_data(spark, job):
    events_df = make_events_df(
        spark, [event("2024-01-15", 1), event("2024-01-15", 2, served_date=None)]
    )
    (run,) = job.run(events_df, RUN_TIME)
    batches_df = job.state.outbox(run.run_id).batches()
    window = TimeWindow(run.window_from, run.window_to)
    assert (
        collect_sorted(find_stale_points(batches_df, events_df, job.spec, window)) == []
    )
    assert collect_sorted(
        find_stale_points(batches_df, events_df.union(events_df), job.spec, window),
        "current_value",
    ) == [(2,)]


def test_configured_jobs_are_isolated_and_report_failure_reasons(
    spark, small_dir, tmp_path, events, receiver
):
    def make_spec_row(spec_id, what, column="institution_id", tags='{"a": [1]}'):
        dims = [{"label": "Bank", "column_name": column}]
        metadata = {"what": what, "ver": "2.1", "tags": tags}
        return {"spec_id": spec_id, "dims": dims, "timestamp_format": "", **metadata}

    def run_jobs():
        rows = [
            make_spec_row(1, "good"),
            make_spec_row(2, "blocked"),
            make_spec_row(3, "odd", "branch_id"),
            make_spec_row(4, "deep", tags="[" * 200_000),
        ]
        specs_df = create_small_df(
            spark, rows, read_table(spark, small_dir, "metric_specs").schema
        )
        report_df = run_configured_jobs(
            specs_df, events, str(tmp_path), receiver.sender(), RUN_TIME
        )
        return collect_sorted(report_df, "spec_id", "status", "reason")

    receiver.status_of = lambda request: 500 if b"blocked" in request.body else 200
    assert run_jobs() == [
        (1, "sent", None),
        (2, "stopped", "run 1 has batches that were not accepted; see its receipts"),
        (3, "refused", "dimension 1 names branch_id, which is not a bigint column"),
        (4, "refused", "tags is not a JSON object"),
    ]
    assert {point["name"] for point in receiver.points()} == {
        f"ver=2%2E1.Bank={n}.what=good" for n in range(3)
    }
    assert receiver.points()[0]["tags"] == {"a": [1]}

    receiver.status_of = lambda request: 200
    assert [status for _, status, _ in run_jobs()] == [
        "skipped",
        "sent",
        "refused",
        "refused",
    ]
    assert len(receiver.points()) == 240
    assert [
        JobState(spark, f"{tmp_path}/spec-{n}").recorded_run_ids() for n in (1, 2, 3)
    ] == [[1], [1], []]
