"""Tests that larger inputs increase the task count, keep tasks and broadcasts bounded, and preserve results."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricroll import cluster
from metricroll.operators import ordering
from metricroll.plans.merges import merge_hourly_counts
from metricroll.queries import (
    estimates,
    rollups,
    rollups_sql,
    sites,
    sites_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from metricroll.queries.common import offers
from metricroll.sinks import outbox
from metricroll.sinks.quarantine import write_with_quarantine
from metricroll.sinks.tables import Table
from metricroll.sources.text_times import counts_by_source, ingest_text_timestamps
from metricroll.spec import STANDARD_METRIC
from tests.helpers import (
    RecordingReceiver,
    assert_matches_sql,
    ts,
    event,
    make_events_df,
    collect_sorted,
)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def widest_stage(spark, small_dir, monkeypatch, set_conf):
    """Provide a function that runs a query with tiny tasks, checks its result and returns the max tasks per stage."""
    monkeypatch.setattr(cluster, "TASK_BYTES", 4096)
    monkeypatch.setattr(cluster, "TASK_ROWS", 300)
    monkeypatch.setattr(cluster, "STORED_BYTES_PER_PARTITION", 1024)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    sc = spark.sparkContext

    def run(query, sql):
        first_stage_id = sc._jsc.sc().dagScheduler().nextStageId()
        assert_matches_sql(query(spark, small_dir), sql, small_dir)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = map(
            sc.statusTracker().getStageInfo,
            range(first_stage_id, sc._jsc.sc().dagScheduler().nextStageId()),
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    return run


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (300_000, False)])
def test_checkpoint_of_exploded_rows_is_broadcast_only_if_small(
    spark, n_rows, is_broadcast
):
    exploded_df = (
        spark.range(1)
        .selectExpr(f"explode(sequence(1L, {n_rows})) AS id")
        .selectExpr("*", "sha2(string(id), 256)")
    )
    assert (
        "Broadcast"
        in physical_plan(
            spark.range(10**9).join(cluster.checkpoint_df(exploded_df), "id")
        )
    ) == is_broadcast


def test_bounded_tasks_keeps_smaller_sizes_and_restores_overridden_conf(
    spark, set_conf
):
    split_size_key, partition_size_key = cluster.TASK_SIZES
    set_conf(split_size_key, "1k")
    set_conf(partition_size_key, "1g")
    with cluster.bounded_tasks(spark.range(10**8).select(F.col("id"))):
        assert (spark.conf.get(split_size_key), spark.conf.get(partition_size_key)) == (
            "1k",
            str(cluster.TASK_BYTES),
        )
        assert int(spark.conf.get(cluster.INITIAL_PARTITIONS)) > 300
    assert (
        spark.conf.get(partition_size_key),
        spark.conf.get(cluster.INITIAL_PARTITIONS, None),
    ) == ("1g", None)


def test_closed_hour_discards_bounds_task_size(widest_stage):
    assert widest_stage(sites.closed_hour_discards, sites_sql.CLOSED_HOUR_DISCARDS) > 12


def test_alerts_do_not_materialize_or_shuffle_zero_filled_hours(spark, small_dir):
    downstream_plan, generate_node, _ = physical_plan(
        estimates.series_anomaly_alerts(spark, small_dir)
    ).partition("Generate posexplode")
    assert generate_node and "Exchange" not in downstream_plan


def test_compact_stranded_queues_bounds_task_size(widest_stage):
    assert (
        widest_stage(sites.compact_stranded_queues, sites_sql.COMPACT_STRANDED_QUEUES)
        > 12
    )


def test_skewed_group_is_split_into_bounded_slices(spark, small_slices, monkeypatch):
    monkeypatch.setattr(cluster, "TASK_ROWS", 1000)
    sliced_df = ordering._split_skewed_groups(
        spark.range(50_000).withColumn("g", F.lit(1)), ["g"], ["id"]
    )
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 1000


def test_write_with_quarantine_starts_writing_before_input_is_exhausted(
    spark, tmp_path
):
    def generate_batches(_):
        for _ in range(5):
            yield pa.record_batch({"id": range(50_000), "saw_files": [False] * 50_000})
        deadline = time.monotonic() + 10
        while (
            not (saw_files := any(tmp_path.rglob("*.parquet")))
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch({"id": [0], "saw_files": [saw_files]})

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "id bigint, saw_files boolean"
    )
    result = write_with_quarantine(df, F.col("id") % 2 == 0, str(tmp_path))
    assert (result.good.count(), result.quarantine.count()) == (125_001, 125_000)
    assert result.good.filter("saw_files").count() == 1


def test_drain_with_retries_bounds_task_size(widest_stage):
    assert widest_stage(sites.drain_with_retries, sites_sql.DRAIN_WITH_RETRIES) > 12


def test_decode_queued_points_bounds_task_size(widest_stage, monkeypatch):
    monkeypatch.setattr(cluster, "TASK_BYTES", 512)
    assert widest_stage(sites.decode_queued_points, sites_sql.DECODE_QUEUED_POINTS) > 12


def test_stream_provisional_counts_bounds_task_size(widest_stage):
    assert (
        widest_stage(
            streams.stream_provisional_counts, streams_sql.STREAM_PROVISIONAL_COUNTS
        )
        > 12
    )


def test_restate_late_hours_bounds_task_size(widest_stage):
    assert widest_stage(storage.restate_late_hours, storage_sql.RESTATE_LATE_HOURS) > 12


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_merge_bounds_task_size_without_aqe_coalescing(
    spark, tmp_path, monkeypatch, set_conf, switch
):
    def sum_by_key(df):
        return (
            df.groupBy("key")
            .agg(F.sum("n").alias("n"))
            .withColumn("task", F.spark_partition_id())
        )

    monkeypatch.setattr(cluster, "TASK_BYTES", 512)
    monkeypatch.setattr(cluster, "STORED_BYTES_PER_PARTITION", 2048)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    set_conf(switch, "false")
    table = Table(spark, str(tmp_path))
    original_partitions = spark.conf.get(cluster.SHUFFLE_PARTITIONS)
    for load in (1, 2):
        table.merge(
            spark.range(4000).selectExpr("id % 1000 AS key", "1L AS n", "0 AS task"),
            sum_by_key,
            load=load,
        )
        assert collect_sorted(table.read(), "key", "n") == [
            (key, 4 * load) for key in range(1000)
        ]
        assert (
            table.read().groupBy("task").count().agg(F.max("count")).first()[0] <= 100
        )
        assert (spark.conf.get(switch), spark.conf.get(cluster.SHUFFLE_PARTITIONS)) == (
            "false",
            original_partitions,
        )


def test_initial_load_of_counts_is_aggregated_only_once(spark, tmp_path, monkeypatch):
    plans, original_replace = [], Table.replace

    def replace_spy(table, rows, *args, **kwargs):
        plans.append(physical_plan(rows))
        original_replace(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    counts_table = Table(spark, str(tmp_path))
    events = [
        event("2024-01-01 05:10"),
        event("2024-01-01 05:20"),
        event("2024-01-01 05:30", None, served_id=None),
    ]
    merge_hourly_counts(counts_table, make_events_df(spark, events), STANDARD_METRIC, 1)
    assert counts_table.read().columns == [
        "hour",
        *STANDARD_METRIC.series,
        "value_before",
        "value",
    ]
    assert collect_sorted(
        counts_table.read(), "institution_id", "value_before", "value"
    ) == [(None, 0, 0), (1, 2, 2)]
    # A single aggregation produces two HashAggregate nodes: partial and final.
    assert [plan.count("HashAggregate") for plan in plans] == [2]


def test_hourly_subtotals_bounds_task_size(widest_stage, monkeypatch):
    monkeypatch.setattr(cluster, "TASK_BYTES", 1 << 20)
    assert widest_stage(rollups.hourly_subtotals, rollups_sql.HOURLY_SUBTOTALS) > 12


def test_counting_text_timestamps_bounds_task_size(widest_stage, tmp_path):
    def count_events(spark, data_dir):
        source_columns = {
            "source_no": F.lit(1),
            "served_ts": F.date_format("served_ts", "yyyy-MM-dd"),
        }
        ingested = ingest_text_timestamps(
            offers(spark, data_dir).withColumns(source_columns),
            STANDARD_METRIC,
            {1: "%F"},
            str(tmp_path),
        )
        counts_df = counts_by_source(ingested, STANDARD_METRIC)
        assert counts_df.rdd.getNumPartitions() > 4
        return counts_df.agg(F.sum("value").alias("value"))

    assert (
        widest_stage(
            count_events, "SELECT count(served_id) AS value FROM offers_served"
        )
        > 12
    )


def test_single_shard_is_sent_without_shuffles_and_reads_receipts_only_after_interruption(
    spark, tmp_path, monkeypatch
):
    plans, original_http_sink = [], outbox.http_sink

    def http_sink_spy(*args, **kwargs):
        sent_df = original_http_sink(*args, **kwargs)
        plans.append(physical_plan(sent_df))
        return sent_df

    def get_response_status(request):
        return {(1, 1): 400, (5, 1): 503}.get(
            (request.batch["batch_no"], request.attempt), 200
        )

    monkeypatch.setattr(outbox, "http_sink", http_sink_spy)
    batch_outbox = outbox.Outbox(spark, str(tmp_path / "outbox"))
    receiver = RecordingReceiver(tmp_path / "got", get_response_status)
    batches_df = spark.range(9).selectExpr(
        "0 AS shard", "id AS batch_no", "1L AS n_points", "string(id) AS body"
    )
    batch_outbox.stage(batches_df.repartition(4), leg_batches=2)
    sender = receiver.sender(attempts=1, quarantine_statuses=[400])
    assert [batch_outbox.sweep(sender, ts("2024-01-20")) for _ in range(2)] == [
        False,
        True,
    ]
    assert [request["batch_no"] for request in receiver.requests()] == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        8,
    ]
    assert [row.body for row in batch_outbox.given_up().collect()] == ["1"]
    assert ["Join" in plan for plan in plans] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert not any("Exchange" in plan.partition("FileScan")[0] for plan in plans)
