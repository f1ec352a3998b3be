"""Tests for physical plan properties that the jobs depend on at scale."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from metricroll.operators.batching import batch_grid
from metricroll.operators.counts import window_counts
from metricroll.operators.dense import build_event_grid
from metricroll.operators.encoding import decode_points
from metricroll.plans.job import DeliveryError
from metricroll.queries import audits, rollups, runs, sites, storage
from metricroll.queries.common import JANUARY, build_january_grid, offers
from metricroll.sinks import outbox
from metricroll.sources.event_lines import parse_event_lines
from metricroll.sources.events import TableEvents
from metricroll.sources.tables import read_table
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import TimeWindow
from tests.helpers import (
    RecordingReceiver,
    assert_series_hours_increase,
    ts,
    event,
    make_events_df,
    final_plan,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.debug.maxToStringFields", "200")


def plan_after_explode(df):
    """Return the part of the plan downstream of posexplode, which processes individual points."""
    downstream_plan, generator, _ = final_plan(df).partition("Generate posexplode")
    assert generator
    return downstream_plan


@pytest.mark.parametrize(
    "query",
    [
        rollups.dense_rollup,
        rollups.dense_rollup_calendar,
        rollups.dense_rollup_live_series,
        rollups.newest_first_batches,
        audits.outage_spans,
        audits.lag_tradeoff,
        sites.lost_batches_audit,
        sites.queue_totals,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas",
        final_plan(query(spark, small_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    source = TableEvents(offers(spark, small_dir))
    plan = final_plan(source.tally(STANDARD_METRIC, JANUARY, source.progress(JANUARY)))
    assert (
        "GreaterThanOrEqual(served_ts,2024-01-01T00:00),LessThan(served_ts,2024-01-31T00:00)"
        in plan
    )
    assert "GreaterThanOrEqual(updated_ts,2024-01-31T00:00)" in plan
    assert "offer_id" not in plan


@pytest.mark.parametrize(
    ("module", "query", "most_passes"),
    [
        (rollups, "dense_rollup", 1),
        (rollups, "dense_rollup_calendar", 1),
        (rollups, "dense_rollup_live_series", 1),
        (storage, "staged_rollup_by_date", 1),
        (runs, "wide_points_delivery", 1),
        (runs, "catch_up_run", 1),
        (runs, "incremental_runs", 5),
    ],
)
def test_events_are_scanned_once_per_run(
    spark, small_dir, monkeypatch, module, query, most_passes
):
    events = offers(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(module, "offers", lambda *_: events.where(count_row()))
    getattr(module, query)(spark, small_dir).collect()
    assert rows_read.value == most_passes * events.count()


def test_counts_prune_partitions_outside_window_regardless_of_served_date(
    spark, tmp_path
):
    served_dates = [None, date(2019, 1, 9), date(2024, 1, 10)]
    source_df = make_events_df(
        spark,
        [
            *(event("2024-01-10", served_date=day) for day in served_dates),
            event("2024-01-11"),
        ],
    )
    source_df.withColumn("day", F.to_date("served_ts")).write.partitionBy(
        "day"
    ).parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    # Corrupt the next day's partition so the read fails unless it is pruned.
    for path in tmp_path.glob("events/day=2024-01-11/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    spec = replace(STANDARD_METRIC, day_column="day")
    window = TimeWindow(ts("2024-01-10"), ts("2024-01-11"))
    assert window_counts(events, spec, window).first().value == 3
    assert collect_sorted(
        build_event_grid(events, spec, window, catalogue=source_df).points(), "value"
    ) == [(3,)]


def test_export_has_no_shuffle_or_sort_after_explode(spark, small_dir):
    downstream_plan, generator, _ = final_plan(
        build_january_grid(spark, small_dir).points_in_order()
    ).partition("Generate inline")
    assert generator and not re.search("Exchange|Sort", downstream_plan)


def test_run_totals_does_not_explode_points(spark, small_dir):
    assert "Generate" not in final_plan(rollups.run_totals(spark, small_dir))


def test_batches_are_sent_without_shuffle_on_first_run_and_resume(
    spark, small_dir, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "2k")
    plans, original_http_sink = [], outbox.http_sink

    def capture_sink_plan(*args, **kwargs):
        result_df = original_http_sink(*args, **kwargs)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr(outbox, "http_sink", capture_sink_plan)
    receiver = RecordingReceiver(
        tmp_path, lambda request: 503 if request.batch["batch_no"] == 40 else 200
    )
    job = replace(
        runs.create_job(spark, batch_size=50), sender=receiver.sender(connections=3)
    )
    with pytest.raises(DeliveryError):
        job.run(offers(spark, small_dir), runs.FIRST_CLOCK)
    receiver.status_of = lambda request: 200
    (run,) = job.resume(runs.FIRST_CLOCK)
    assert_series_hours_increase(receiver.points())
    assert len(receiver.points()) == run.n_points
    assert len(plans) == 2 and not any(
        "Exchange" in plan.partition("FileScan")[0] for plan in plans
    )


@pytest.mark.parametrize("query", [rollups.dense_rollup, rollups.metric_points_json])
def test_plan_has_no_shuffle_sort_or_name_encoding_after_explode(
    spark, small_dir, query
):
    assert not re.search(
        "Exchange|Sort|to_json|InstitutionID",
        plan_after_explode(query(spark, small_dir)),
    )


def test_request_bodies_are_serialized_once_after_last_shuffle(spark, small_dir):
    plan = final_plan(batch_grid(build_january_grid(spark, small_dir), STANDARD_METRIC))
    assert plan.count('"tags":') == 1
    assert not re.search("Exchange|Sort", plan.partition('"tags":')[0])


def test_daily_ranking_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(audits.largest_weekly_drops(spark, small_dir)),
    )


def test_preview_takes_top_n_per_partition(spark, small_dir):
    assert "TakeOrderedAndProject(limit=1000" in final_plan(
        rollups.wide_counts_preview(spark, small_dir)
    )


def test_text_is_parsed_once_even_when_filtered(spark, small_dir):
    points = decode_points(read_table(spark, small_dir, "queued_points"))
    assert final_plan(points.where("is_valid")).count("from_json") == 1
    lines = parse_event_lines(read_table(spark, small_dir, "served_lines"))
    assert final_plan(lines.where("status = 'ok'")).count("split(") == 1
