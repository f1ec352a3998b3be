from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from metricroll.plans.job import MetricJob
from metricroll.plans.state import JobState
from metricroll.queries import storage_sql, streams_sql
from metricroll.sinks.tables import Table
from metricroll.sources.tables import read_folder_stream, read_table
from metricroll.spec import STANDARD_METRIC
from metricroll.streaming import delivery, runner, running_counts, series
from metricroll.streaming.closed_hours import closed_counts, closed_distinct_counts
from metricroll.streaming.delivery import DeliveryStream
from metricroll.streaming.runner import StreamContext
from tests.helpers import (
    RecordingReceiver,
    assert_series_hours_increase,
    assert_matches_sql,
    ts,
    event,
    make_events_df,
    collect_sorted,
)


@pytest.fixture
def home(spark, tmp_path):
    return StreamContext(spark, str(tmp_path / "home"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to the source directory and returns a streaming DataFrame over it."""

    def append_rows(rows):
        rows = make_events_df(spark, rows) if isinstance(rows, list) else rows
        rows.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
        return read_folder_stream(spark, str(tmp_path / "inbox"), rows.schema)

    return append_rows


def run_with_a_failure_after_every_write(start_query):
    """Restart a streaming query until it completes, injecting a failure after every table commit."""
    original_write = Table._write

    def write_and_fail(table, *args, **kwargs):
        previous_version = table.version
        original_write(table, *args, **kwargs)
        if table.version != previous_version:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_fail)
        for _ in range(12):
            try:
                return start_query().awaitTermination()
            except StreamingQueryException as exc:
                assert "stopped by the test" in str(exc)
    pytest.fail("the stream never ended")


def delete_last_checkpoint_commit(context):
    """Delete the latest checkpoint commit to simulate a crash just after the last micro-batch was written."""
    commits_dir = Path(context.path, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdecimal()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("count", "first", "second"),
    [(closed_counts, 2, 3), (closed_distinct_counts, 1, 2)],
)
def test_open_windows_survive_restarts_and_closed_windows_are_final(
    home, arrive, count, first, second
):
    def run(*rows):
        stream = arrive(list(rows))
        home.append_to(count(stream, STANDARD_METRIC, 2), "counts").awaitTermination()
        delete_last_checkpoint_commit(home)
        home.append_to(count(stream, STANDARD_METRIC, 2), "counts").awaitTermination()
        return collect_sorted(home.appended("counts"), F.hour("hour"), "value")

    initial_events = [
        event("2024-01-01 00:00"),
        event("2024-01-01 00:59"),
        event("2024-01-01 01:00"),
    ]
    assert run(*initial_events, event("2024-01-01 03:59:59.999999")) == [(0, first)]
    late_event = event("2024-01-01 00:30", served_id=8)
    open_window_event = event("2024-01-01 01:00", served_id=9)
    assert run(
        late_event, open_window_event, initial_events[2], event("2024-01-01 04:00")
    ) == [(0, first), (1, second)]
    assert run() == [(0, first), (1, second)]


def test_deduplication_state_is_evicted_for_closed_windows(home, arrive):
    stream = arrive(
        [*(event("2024-01-01", served_id=n) for n in range(50)), event("2024-01-09")]
    )
    query = home.append_to(closed_distinct_counts(stream, STANDARD_METRIC), "counts")
    query.awaitTermination()
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )


def test_cluster_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, home, arrive, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    stream = arrive([event("2024-01-01"), event("2024-01-09")])
    original_conf = spark.conf.getAll
    query = home.append_to(closed_counts(stream, STANDARD_METRIC), "counts")
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert home.appended("counts").count() == 1 and spark.conf.getAll == original_conf


def test_cluster_does_one_state_lookup_per_update_and_handles_nulls_and_duplicates(
    home, arrive, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)

    def run(*rows):
        query = home.append_to(
            closed_distinct_counts(arrive(list(rows)), STANDARD_METRIC), "counts"
        )
        query.awaitTermination()
        return [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]

    events = [
        event("2024-01-01", institution_id, served_id=n)
        for institution_id in (1, None)
        for n in (1, 1, 2, None)
    ]
    operators = (
        run(*events, event(None), event("2024-01-01", 2, served_id=None)) + run()
    )
    operators += run(
        *events, event("2024-01-01", None, served_id=3), event("2024-01-09")
    )
    assert collect_sorted(home.appended("counts"), "institution_id", "value") == [
        (None, 3),
        (1, 2),
    ]
    assert sum(operator.numRowsRemoved for operator in operators) == 5 + 2
    n_lookups = sum(operator.customMetrics["rocksdbGetCount"] for operator in operators)
    assert n_lookups == sum(operator.numRowsUpdated for operator in operators)


def test_running_stream_processes_new_files(spark, tmp_path, arrive):
    context = StreamContext(spark, str(tmp_path / "home"), every="1 second")
    query = running_counts.provisional_counts(
        arrive([event("2024-01-01")]), STANDARD_METRIC, context
    )
    try:
        query.processAllAvailable()
        arrive([event("2024-01-01")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        context.table(running_counts.COUNTS).read(), "value", "n_waves"
    ) == [(2, 2)]


def test_delivery_resumes_after_http_error_without_duplicate_points_or_runs(
    spark, tmp_path, home, arrive
):
    receiver = RecordingReceiver(
        tmp_path / "got", lambda request: 500 if request.batch["batch_no"] == 1 else 200
    )
    state = JobState(spark, str(tmp_path / "state"))
    job = MetricJob(STANDARD_METRIC, state, receiver.sender(), shards=1, batch_size=2)

    def run(stream):
        DeliveryStream(job, home, ts("2024-01-01"), lag_hours=1).follow(
            stream
        ).awaitTermination()

    closed_window_events = [
        event("2023-12-31"),
        event("2024-01-01 00:10"),
        event("2024-01-01 02:10", 2),
    ]
    stream = arrive([*closed_window_events, event("2024-01-01 04:00")])
    with pytest.raises(StreamingQueryException, match="not accepted"):
        run(stream)
    assert job.state.pointer.read() is None

    receiver.status_of = lambda request: 200
    run(stream)
    run(arrive([event("2024-01-01 04:30"), event("2024-01-01 09:00")]))
    assert_series_hours_increase(receiver.points())
    assert [point["value"] for point in receiver.points()] == [1, 0, 0, 1, 2, 0]
    assert collect_sorted(
        state.run_ledger(), "run_id", F.hour("window_from"), F.hour("window_to")
    ) == [(1, 0, 3), (2, 3, 8)]


def test_delivery_stream_accounts_for_every_row_regardless_of_start_time_or_failures(
    spark, tmp_path, home, arrive
):
    receiver = RecordingReceiver(tmp_path / "got")
    job = MetricJob(
        STANDARD_METRIC,
        JobState(spark, str(tmp_path / "state")),
        receiver.sender(),
        max_run_hours=24,
    )
    job.state.pointer.advance(ts("2024-01-01"))
    job.state.catalogue(job.spec).extend(make_events_df(spark, [event(None, 9)]))
    stream = DeliveryStream(
        job, home, start=ts("2024-01-02"), lag_hours=1, clock=lambda: ts("2024-02-01")
    )

    def run(*rows):
        events = arrive(list(rows))
        run_with_a_failure_after_every_write(lambda: stream.follow(events))

    run(
        event("2024-01-01 05:00", 1),
        event("2024-01-01 05:00", 2),
        event("2024-01-02 03:00"),
        event("2099-01-01"),
    )
    run(
        event("2024-01-01 05:30", 3),
        event("2024-01-01 05:30", 3),
        event(None),
        event("2024-01-02 09:00"),
    )
    assert stream.left_out() == (2, 2)
    assert collect_sorted(
        home.table(running_counts.QUARANTINE).read(), "served_ts"
    ) == [(None,), (ts("2099-01-01"),)]
    assert collect_sorted(
        job.state.run_ledger(), "window_from", "window_to", "n_points", "value_total"
    ) == [
        (ts("2024-01-01"), ts("2024-01-02"), 3, 2),
        (ts("2024-01-02"), ts("2024-01-02 02:00"), 0, 0),
        (ts("2024-01-02 02:00"), ts("2024-01-02 08:00"), 4, 1),
    ]
    assert len(receiver.points()) == 7


def test_delivery_stream_requires_pointer_or_start_time(spark, tmp_path, home, arrive):
    job = MetricJob(
        STANDARD_METRIC,
        JobState(spark, str(tmp_path / "state")),
        RecordingReceiver(tmp_path).sender(),
    )
    with pytest.raises(ValueError, match="needs a start"):
        DeliveryStream(job, home).follow(arrive([]))


def test_inactivity_alert_fires_once_and_resolves_when_series_resumes(home, arrive):
    def run(*rows):
        stream = arrive(list(rows))
        run_with_a_failure_after_every_write(
            lambda: series.track_inactivity_alerts(stream, STANDARD_METRIC, home, 24, 2)
        )
        return collect_sorted(
            home.table(series.ALERTS).read().filter("institution_id = 1"),
            "silent_since",
            "resumed_ts",
        )

    inactive_since = ts("2024-01-01 10:00")
    assert run(event(inactive_since), event("2024-01-02 12:59", 2)) == []
    assert run(event("2024-01-02 13:00", 2)) == [(inactive_since, None)]
    assert run(event("2024-01-02 20:00", 2)) == [(inactive_since, None)]
    assert run(event("2024-01-02 19:30"), event("2024-01-03", 2)) == [
        (inactive_since, ts("2024-01-02 19:30"))
    ]


def test_new_series_is_registered_once_and_never_updated(home, arrive):
    first_batch = [event("2024-01-05", None), event("2014-01-01", 2)]
    for rows in (first_batch, [event("2024-01-01", None), event("2024-01-02", 2)]):
        stream = arrive(rows)
        run_with_a_failure_after_every_write(
            lambda: series.register_new_series(stream, STANDARD_METRIC, home)
        )
    registered_series = collect_sorted(
        home.table(series.CATALOGUE).read(), "institution_id", "wave", "first_served_ts"
    )
    assert registered_series == [(None, 1, ts("2024-01-05")), (2, 2, ts("2024-01-02"))]


def run_in_two_loads(df, append_rows, start_query):
    for load_df in df.randomSplit([1.0, 1.0], seed=1):
        stream = append_rows(load_df)
        run_with_a_failure_after_every_write(lambda: start_query(stream))


def test_batch_status_is_independent_of_micro_batch_boundaries_and_failures(
    spark, odd_dir, home, arrive
):
    run_in_two_loads(
        read_table(spark, odd_dir, "post_log"),
        arrive,
        lambda posts: delivery.track_batches(posts, home),
    )
    assert_matches_sql(
        delivery.batch_status(home), streams_sql.STREAM_BATCH_STATUS, odd_dir
    )


def test_line_counts_and_quarantine_are_independent_of_micro_batch_boundaries_and_failures(
    spark, odd_dir, home, arrive
):
    lines = read_table(spark, odd_dir, "served_lines")
    run_in_two_loads(
        lines,
        arrive,
        lambda stream: running_counts.line_counts(stream, STANDARD_METRIC, home),
    )
    assert_matches_sql(
        home.table(running_counts.COUNTS).read(),
        streams_sql.STREAM_LINE_COUNTS,
        odd_dir,
    )
    invalid_lines_sql = f"""
        SELECT file_name, line_no, line, status FROM ({storage_sql.INGEST_SERVED_LINES})
        JOIN served_lines USING (file_name, line_no) WHERE status LIKE 'bad%'
    """
    assert_matches_sql(
        home.table(running_counts.QUARANTINE).read(), invalid_lines_sql, odd_dir
    )


def test_load_time_counts_and_side_outputs_are_independent_of_micro_batch_boundaries_and_failures(
    spark, odd_dir, home, arrive
):
    events = read_table(spark, odd_dir, "offers_served")
    run_in_two_loads(
        events,
        arrive,
        lambda stream: running_counts.load_time_counts(stream, STANDARD_METRIC, home),
    )
    assert_matches_sql(
        running_counts.closed_counts_by_load_time(home),
        streams_sql.STREAM_LOAD_CLOCK_COUNTS,
        odd_dir,
    )
    side_output_filters = {
        running_counts.LATE_ROWS: "updated_ts > date_trunc('hour', served_ts) + INTERVAL 97 HOUR",
        running_counts.QUARANTINE: "served_ts IS NULL OR updated_ts IS NULL",
    }
    for table_name, condition in side_output_filters.items():
        assert_matches_sql(
            home.table(table_name).read(),
            f"FROM offers_served WHERE {condition}",
            odd_dir,
        )
