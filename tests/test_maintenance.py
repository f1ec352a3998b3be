"""Tests for table maintenance jobs: merges, extracts, replays and exports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.operators.versions import split_into_loads
from metricroll.plans.extracts import ChangeExtracts
from metricroll.plans.merges import (
    merge_catalogue,
    merge_hourly_counts,
    merge_mirror,
    classify_restatements,
)
from metricroll.plans.replay import replay
from metricroll.queries import storage_sql
from metricroll.queries.common import THREE_LOAD_CUTOFFS, TWO_LOAD_CUTOFFS, offers
from metricroll.queries.runs import create_job
from metricroll.sinks.csv_export import write_csv_export, read_csv_export
from metricroll.sinks.tables import Table
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import HOUR
from tests.helpers import assert_matches_sql, ts, event, make_events_df, collect_sorted


def test_mirror_and_catalogue_merges_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    events = offers(spark, odd_dir)
    loads = split_into_loads(events, THREE_LOAD_CUTOFFS)
    for load_no in (3, 1, 3, 2, 1):
        mirror, null_id_table, catalogue = (
            Table(spark, f"{tmp_path}/{name}") for name in "abc"
        )
        merge_mirror(mirror, null_id_table, loads[load_no - 1], load_no)
        merge_catalogue(catalogue, loads[load_no - 1], STANDARD_METRIC, load_no)
    assert_matches_sql(mirror.read(), storage_sql.SERVED_MIRROR_UPSERT, odd_dir)
    assert_matches_sql(
        null_id_table.read(), "FROM offers_served WHERE served_id IS NULL", odd_dir
    )
    assert_matches_sql(catalogue.read(), storage_sql.SERIES_CATALOGUE_UPSERT, odd_dir)


def test_small_load_rewrites_at_most_two_mirror_partitions(spark, medium_dir, tmp_path):
    events = offers(spark, medium_dir)
    mirror = Table(spark, f"{tmp_path}/a")
    null_id_table = Table(spark, f"{tmp_path}/b")
    merge_mirror(mirror, null_id_table, events, 1)
    folders_before = set(mirror.folders())
    merge_mirror(
        mirror, null_id_table, events.orderBy(F.desc("served_id")).limit(300), 2
    )
    assert (
        len(folders_before) == mirror.ring_size
        and len(folders_before - set(mirror.folders())) <= 2
    )


def test_merging_late_events_is_idempotent(spark, odd_dir, tmp_path):
    loads = split_into_loads(offers(spark, odd_dir), TWO_LOAD_CUTOFFS)
    for load_no in (0, 0, 1, 1):
        merge_hourly_counts(
            Table(spark, str(tmp_path)), loads[load_no], STANDARD_METRIC, load_no
        )
    assert_matches_sql(
        classify_restatements(Table(spark, str(tmp_path))),
        storage_sql.RESTATE_LATE_HOURS,
        odd_dir,
    )


def test_extracts_resume_from_high_water_mark_and_can_be_rerun(spark, tmp_path):
    def make_events_updated_on(*days):
        return make_events_df(
            spark, [event(None, day, updated_ts=ts(f"2024-01-0{day}")) for day in days]
        )

    def open_extracts():
        return ChangeExtracts(spark, str(tmp_path), ts("2024-01-02"))

    end_dates = ["2024-01-04", "2024-01-04", "2024-01-06"]
    assert [
        open_extracts().extract_until(make_events_updated_on(1, 2, 4, 6), ts(end))
        for end in end_dates
    ] == [1, None, 2]
    assert collect_sorted(open_extracts().read(), "extract_no", "institution_id") == [
        (1, 2),
        (2, 4),
    ]
    open_extracts().repeat(make_events_updated_on(3, 3, 5), 1)
    assert collect_sorted(open_extracts().read(), "extract_no", "institution_id") == [
        (1, 3),
        (1, 3),
        (2, 4),
    ]


def test_replay_overwrites_only_its_window_including_empty_hours(spark, tmp_path):
    points = Table(spark, str(tmp_path))
    as_of = ts("2024-02-01")
    times = [
        "2024-01-01 05:00",
        "2024-01-01 20:00",
        "2024-01-02 05:00",
        "2024-01-03 05:00",
        "2024-01-04 05:00",
    ]
    replay(
        points,
        make_events_df(spark, map(event, times)),
        STANDARD_METRIC,
        ts("2024-01-01"),
        ts("2024-01-05"),
        as_of,
    )

    excluded_events = [event(times[1], updated_ts=as_of + HOUR), event(times[4], 2)]
    corrected_df = make_events_df(
        spark, [event(times[1]), event(times[1], updated_ts=as_of), *excluded_events]
    )
    replay(
        points,
        corrected_df,
        STANDARD_METRIC,
        ts("2024-01-01 12:00"),
        ts("2024-01-03 05:00"),
        as_of,
    )
    assert collect_sorted(points.read(), "hour", "value") == [
        (ts(times[n]), 2 if n == 1 else 1) for n in (0, 1, 3, 4)
    ]

    with pytest.raises(ValueError):
        replay(
            points,
            corrected_df,
            STANDARD_METRIC,
            ts("2024-01-01 12:30"),
            ts("2024-01-03"),
            as_of,
        )


@pytest.mark.parametrize("n_rows", [0, 1, 600])
def test_csv_export_overwrites_previous_export_and_reads_back_in_order(
    spark, tmp_path, set_conf, n_rows
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.maxPartitionBytes", "1024")
    kinds = [None, "", " a", 'b,"c"', "é"]
    records = [
        {"hour": ts("2024-01-01") + n // 5 * HOUR, "kind": kinds[n % 5], "value": n}
        for n in range(n_rows)
    ]
    df = create_small_df(
        spark, records[::-1], "hour timestamp_ntz, kind string, value bigint"
    )
    write_csv_export(df.withColumn("value", F.lit(-1)), ["kind"], str(tmp_path))

    export_dir = Path(write_csv_export(df, ["kind"], str(tmp_path)))
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(export_dir.glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_per_file} == {"hour,kind,value"}
    assert lines_per_file[0][1:2] == ["2024-01-01 00:00:00,,0"][:n_rows]
    assert collect_sorted(read_csv_export(spark, str(tmp_path))) == [
        (n, *row.values()) for n, row in enumerate(records, start=1)
    ]
