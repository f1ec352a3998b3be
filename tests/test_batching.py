import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metricroll.operators.batching import (
    batch_counts,
    batch_grid,
    shard_for_name,
    explode_bodies,
)
from metricroll.operators.dense import build_event_grid
from metricroll.queries import common_sql, runs
from metricroll.spec import STANDARD_METRIC
from metricroll.windows import HOUR
from tests.helpers import assert_matches_sql, ts, event, make_events_df, collect_sorted


def make_grid(spark, n_series, n_hours):
    rows = [
        event(ts("2024-01-01") + n % n_hours * HOUR, n % n_series)
        for n in range(max(n_series, n_hours))
    ]
    return build_event_grid(make_events_df(spark, rows), STANDARD_METRIC, None)


@pytest.mark.parametrize(
    ("n_series", "n_hours", "sizes"),
    [(0, 0, []), (1, 1, [1]), (100, 10, [1000]), (143, 7, [1000, 1])],
)
def test_batches_are_non_empty_and_full_except_last(spark, n_series, n_hours, sizes):
    batches_df = batch_grid(
        make_grid(spark, n_series, n_hours), STANDARD_METRIC, shards=1
    )
    assert collect_sorted(batches_df, "batch_no", "n_points") == list(enumerate(sizes))


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("shards", [None, 1, 3])
def test_shards_are_time_ordered_and_batch_metadata_matches_body(
    spark, small_slices, shards, newest_first
):
    grid = make_grid(spark, 150, 5)
    batches_df = batch_grid(
        grid, STANDARD_METRIC, shards=shards, batch_size=70, newest_first=newest_first
    )
    keys_by_shard = {}
    for batch in batches_df.orderBy("batch_no").collect():
        points = json.loads(batch.body)
        keys = [(point["timestamp"], point["name"]) for point in points]
        assert (batch.n_points, batch.value_total) == (
            len(points),
            sum(point["value"] for point in points),
        )
        assert keys[0] == (batch.first_timestamp, batch.first_name)
        assert keys[-1] == (batch.last_timestamp, batch.last_name)
        assert len(keys_by_shard.setdefault(batch.shard, [])) == 70 * batch.batch_no
        keys_by_shard[batch.shard] += keys
    assert all(
        keys == sorted(set(keys), reverse=newest_first)
        for keys in keys_by_shard.values()
    )
    assert (
        sum(len({name for _, name in keys}) for keys in keys_by_shard.values()) == 150
    )
    assert sum(map(len, keys_by_shard.values())) == 750


@pytest.mark.parametrize(
    ("n_series", "n_hours", "shards", "batch_size"),
    [
        (60, 4, None, 25),
        (60, 4, 2, 25),
        (21, 40, 1, 10),
        (20, 16, 1, 10),
        (11, 17, 1, 10),
        (3, 50, 1, 10),
        (5, 3, 1, 1),
    ],
)
def test_batch_grid_matches_batch_counts(
    spark, small_slices, n_series, n_hours, shards, batch_size
):
    grid = make_grid(spark, n_series, n_hours)
    options = {"shards": shards, "batch_size": batch_size}
    batches_df = batch_grid(grid, STANDARD_METRIC, **options)
    assert collect_sorted(batches_df) == collect_sorted(
        batch_counts(grid.points(), STANDARD_METRIC, **options)
    )
    assert explode_bodies(batches_df).count() == n_series * n_hours


def test_names_are_evenly_distributed_across_shards(spark):
    shards_df = spark.range(1000).select(
        shard_for_name(F.concat(F.lit("InstitutionID="), "id"), 16)
    )
    assert max(Counter(collect_sorted(shards_df)).values()) <= 1000 / 8


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_sharded_outbox_assigns_every_point_to_expected_batch_and_slot(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    staged_df = runs.sharded_outbox(spark, data_dir)
    expected_sql = f"""
        SELECT name, timestamp, value, shard, (row_number() OVER lane - 1) // 1000 AS batch_no,
               ((row_number() OVER lane - 1) % 1000)::INT AS slot
        FROM ({common_sql.points()})
        LEFT JOIN (SELECT name, min(shard) AS shard FROM actual WHERE shard BETWEEN 0 AND 15 GROUP BY name) USING (name)
        WINDOW lane AS (PARTITION BY shard ORDER BY timestamp, name)
    """
    assert_matches_sql(staged_df, expected_sql, data_dir)
