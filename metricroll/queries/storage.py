"""Jobs that load, export or maintain stored tables, then read back and return their output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import scratch_dir, repartition_if_small
from metricroll.operators.dense import date_filtered_rollup
from metricroll.operators.versions import split_into_loads
from metricroll.plans.extracts import ChangeExtracts
from metricroll.plans.ingest import LineIngest
from metricroll.plans.merges import (
    merge_catalogue,
    merge_hourly_counts,
    merge_mirror,
    classify_restatements,
)
from metricroll.plans.recovery import store_staged_points
from metricroll.plans.replay import plan_backfill, replay
from metricroll.queries.common import (
    JANUARY,
    THREE_LOAD_CUTOFFS,
    TWO_LOAD_CUTOFFS,
    build_january_grid,
    offers,
)
from metricroll.sinks.csv_export import write_grid_csv_export, read_csv_export
from metricroll.sinks.tables import Table
from metricroll.sources.archive import EventArchive
from metricroll.sources.tables import read_table
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import TimeWindow


def _create_scratch_table(spark: SparkSession, purpose: str) -> Table:
    return Table(spark, scratch_dir(spark, purpose))


def staged_rollup_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table as a warehouse script would: filter by date and join counts on a string key."""
    staging = _create_scratch_table(spark, "staging")
    rollup = date_filtered_rollup(
        offers(spark, data_dir), STANDARD_METRIC, date(2024, 1, 1), date(2024, 1, 30)
    )
    staging.replace(rollup.withColumnRenamed("value", "srv_count"))
    return staging.read()


def dense_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export January's zero-filled counts to CSV, sorted by hour and series, and read them back with line numbers."""
    path = scratch_dir(spark, "export")
    write_grid_csv_export(build_january_grid(spark, data_dir), path)
    return read_csv_export(spark, path)


def ingest_served_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text exports into a typed table, quarantine malformed lines, and return the status of every line."""
    ingest = LineIngest(spark, scratch_dir(spark, "ingest"))
    ingest.load(repartition_if_small(read_table(spark, data_dir, "served_lines")))
    return ingest.outcomes()


def staged_rows_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert positional rows to points using each row's metric spec, quarantining invalid rows."""
    rows = read_table(spark, data_dir, "staged_rows")
    specs = read_table(spark, data_dir, "metric_specs")
    stored = store_staged_points(
        repartition_if_small(rows), specs, scratch_dir(spark, "points")
    )
    return stored.all.select("row_id", "problem", "name", "timestamp", "value", "tags")


def changed_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental extracts, each capturing the rows inserted or updated since the previous one."""
    events = offers(spark, data_dir)
    extracts = ChangeExtracts(spark, scratch_dir(spark, "extracts"), JANUARY.start)
    for end in (*THREE_LOAD_CUTOFFS, datetime(2024, 3, 1)):
        extracts.extract_until(events, end)
    return extracts.read()


def served_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three loads into a mirror of the event table, keeping the latest version of each event."""
    mirror = _create_scratch_table(spark, "mirror")
    null_id_table = _create_scratch_table(spark, "without-id")
    for load_no, load in enumerate(
        split_into_loads(offers(spark, data_dir), THREE_LOAD_CUTOFFS), start=1
    ):
        merge_mirror(mirror, null_id_table, load, load_no)
    return mirror.read()


def partitioned_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive three loads partitioned by event time. Return daily stats and counts from a pruned five-day read."""
    archive = EventArchive(spark, scratch_dir(spark, "archive"))
    for load_no, load in enumerate(
        split_into_loads(offers(spark, data_dir), THREE_LOAD_CUTOFFS), start=1
    ):
        archive.add(load, load_no)
    archived_events = archive.table.read()
    day = archive.event_day
    daily_stats = archived_events.groupBy(day).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("load_no").cast("int").alias("n_loads"),
        F.count_if(F.col("served_date") != day).alias("n_misdated"),
    )
    window_events = archive.window(
        TimeWindow(datetime(2024, 1, 11, 11), datetime(2024, 1, 16, 11))
    )
    window_counts = window_events.groupBy(day).agg(
        F.count("served_id").alias("window_value")
    )
    return daily_stats.join(window_counts, "event_day", "left").fillna(
        0, ["window_value"]
    )


def series_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three loads into the series catalogue without rescanning historical events."""
    catalogue = _create_scratch_table(spark, "catalogue")
    for load_no, load in enumerate(
        split_into_loads(offers(spark, data_dir), THREE_LOAD_CUTOFFS), start=1
    ):
        merge_catalogue(catalogue, load, STANDARD_METRIC, load_no)
    return catalogue.read()


def restate_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly counts, merge in late-arriving events, and report which counts changed."""
    counts = _create_scratch_table(spark, "counts")
    for load_no, load in enumerate(
        split_into_loads(offers(spark, data_dir), TWO_LOAD_CUTOFFS), start=1
    ):
        merge_hourly_counts(counts, load, STANDARD_METRIC, load_no)
    return classify_restatements(counts)


def replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored points up to 25 January from the data available as of 29 January."""
    points = _create_scratch_table(spark, "points")
    end = datetime(2024, 1, 25, 11)
    as_of = datetime(2024, 1, 29, 11, 5)
    replay(points, offers(spark, data_dir), STANDARD_METRIC, JANUARY.start, end, as_of)
    return points.read()


def backfill_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split history since 2015 into backfill windows, each capped at 5% of the rows and 120 non-empty hours."""
    return plan_backfill(
        offers(spark, data_dir),
        STANDARD_METRIC,
        TimeWindow(datetime(2015, 1, 1), JANUARY.end),
    )
