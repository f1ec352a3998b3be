"""Order metric points and batch them into request bodies.

Points are hash-partitioned into shards by name, so shards can be sent in parallel while each series stays in order.
Within a shard, points are ordered by timestamp, then name, and split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df, parallelism
from metricroll.functions.points import (
    POINT_TYPE,
    batch_body_json,
    build_point_json,
    metric_point_json,
)
from metricroll.operators.dense import DenseGrid, densify_counts
from metricroll.operators.encoding import counts_to_points, encode_grid
from metricroll.operators.joins import join_null_safe
from metricroll.operators.ordering import number_rows
from metricroll.spec import MetricSpec

# Maximum number of points a receiver accepts per request.
BATCH_SIZE = 1000

# With a fixed shard count, each tile (block of consecutive names) is replicated per stripe (range of this many hours),
# to preserve parallelism for long windows with few series.
TILE_HOURS = 16

_TILE_KEYS = ("shard", "tile", "stripe")
_BATCH_COLUMNS = ("shard", "batch_no", "n_points", "value_total")


def shard_for_name(name: Column, shards: int) -> Column:
    """Return the zero-based shard for a metric name."""
    return F.pmod(F.xxhash64(name), F.lit(shards)).cast("int")


def batch_for_position(position_col: str, batch_size: int) -> Column:
    """Return the zero-based batch number for a zero-based position."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, got {batch_size}")
    return F.expr(f"{position_col} div {batch_size}")


def collect_ordered_texts(position: Column | str, text: Column) -> Column:
    """Aggregate a group's ``text`` values into an array ordered by ``position``."""
    return F.sort_array(F.collect_list(F.struct(position, text.alias("text"))))["text"]


def rank_series(grid: DenseGrid, shards: int | None) -> DenseGrid:
    """Add each series' ``shard``, zero-based ``rank`` by name within it, and shard's ``n_series`` to an encoded grid.

    Every hour has the same series, so a point's position in its shard is ``slot * n_series + rank``, and the points
    themselves never need sorting. With ``shards=None`` there is one shard per task. With a fixed shard count, which
    may be as low as one, shards can be arbitrarily large, so ranking is distributed across tasks.
    """
    num_partitions = parallelism(grid.catalogue.sparkSession)
    series_df = grid.catalogue.withColumn(
        "shard", shard_for_name(F.col("name"), shards or num_partitions)
    )
    if shards is None:
        shard_window = Window.partitionBy("shard")
        rank = F.row_number().over(shard_window.orderBy("name")).cast("bigint") - 1
        columns = {"rank": rank, "n_series": F.count("*").over(shard_window)}
        ranked = series_df.repartitionById(num_partitions, "shard").withColumns(columns)
    else:
        series_df = checkpoint_df(series_df)
        shard_sizes = series_df.groupBy("shard").agg(F.count("*").alias("n_series"))
        ranked = number_rows(series_df, ["shard"], ["name"], "rank").join(
            F.broadcast(shard_sizes), "shard"
        )
    return replace(grid, catalogue=ranked)


def sort_by_time(grid: DenseGrid) -> DataFrame:
    """Return an encoded grid's points with their zero-based ``position`` by timestamp, then name."""
    return (
        rank_series(grid, 1)
        .points()
        .withColumn("position", F.expr("slot * n_series + rank"))
    )


def batch_grid(
    grid: DenseGrid,
    spec: MetricSpec,
    *,
    shards: int | None = None,
    batch_size: int = BATCH_SIZE,
    newest_first: bool = False,
) -> DataFrame:
    """Build request bodies for all points in a grid, oldest first unless ``newest_first`` is set.

    Each row has ``shard``, ``batch_no``, ``n_points``, ``value_total``, the timestamp, name and value of the first and
    last point, and ``body``. Only the last batch of a shard may be partial, and no batch is empty.

    Points are never materialized as rows. The batch number determines which series and hours a batch covers, so its
    body is built directly from its sparse counts and a *tile* (a block of consecutive names). Only counts and tiles
    are shuffled. By default one task builds all bodies of a shard, so the outbox can send them without another shuffle.
    """
    grid = rank_series(encode_grid(grid, spec), shards)
    n_hours = grid.spine.size
    ranked = grid.catalogue.drop("name")
    cells = grid.cells()
    if newest_first:
        ranked = ranked.withColumn("rank", F.expr("n_series - 1 - rank"))
        cells = cells.withColumn("slot", F.expr(f"{n_hours} - 1 - slot"))
    ranked = checkpoint_df(ranked)

    tile_hours = TILE_HOURS if shards else n_hours + 1
    inputs = _cells_by_batch(
        ranked, cells, grid.series, n_hours, batch_size, tile_hours
    ).unionByName(
        _build_name_tiles(ranked, n_hours, batch_size, tile_hours),
        allowMissingColumns=True,
    )
    num_partitions = parallelism(ranked.sparkSession)
    inputs = (
        inputs.repartition(num_partitions, *_TILE_KEYS)
        if shards
        else inputs.repartitionById(num_partitions, "shard")
    )
    time_fields = grid.spine.as_array("time_field", reverse=newest_first)

    def encode_point(value: Column, index: Column) -> Column:
        slot = F.call_function(
            "div", F.col("position") + index, F.col("n_series")
        ).cast("int")
        return build_point_json(
            F.get("names", F.col("offset") + index),
            F.get(time_fields, slot),
            value,
            spec.tags,
        )

    payloads = F.transform(densify_counts("cells", "n_points"), encode_point)
    return _with_body(
        _aggregate_batches(inputs, n_hours, batch_size).select(
            *_BATCH_COLUMNS, payloads.alias("texts")
        )
    )


def _cells_by_batch(
    ranked: DataFrame,
    cells: DataFrame,
    series: Sequence[str],
    n_hours: int,
    batch_size: int,
    tile_hours: int,
) -> DataFrame:
    """Return one ``cell`` row per count and one placeholder row per batch, each with the batch's starting tile."""
    position = "(slot * n_series + rank)"
    batch_cells = join_null_safe(cells, ranked, series).select(
        "shard",
        "n_series",
        batch_for_position(position, batch_size).alias("batch_no"),
        F.expr(f"struct({position} % {batch_size} AS slot, value) AS cell"),
    )
    # All-zero batches need a row too. Generate the batch numbers round-robin across the shard's series.
    last_batch = f"(n_series * {n_hours} + {batch_size - 1}) div {batch_size} - 1"
    placeholders = ranked.filter(f"rank <= {last_batch}").selectExpr(
        "shard",
        "n_series",
        f"explode(sequence(rank, {last_batch}, n_series)) AS batch_no",
        "NULL AS cell",
    )
    batch_start = f"(batch_no * {batch_size})"
    return (
        batch_cells.union(placeholders)
        .withColumn("tile", F.expr(f"{batch_start} % n_series div {batch_size}"))
        .withColumn("stripe", F.expr(f"{batch_start} div n_series div {tile_hours}"))
    )


def _aggregate_batches(inputs: DataFrame, n_hours: int, batch_size: int) -> DataFrame:
    """Return one row per batch with its shard ``position``, totals, ``cells`` and ``offset`` into the tile ``names``."""
    batch_start = f"(batch_no * {batch_size})"
    return (
        inputs.groupBy(*_TILE_KEYS, "batch_no", "n_series")
        .agg(
            F.expr(f"{batch_start} AS position"),
            F.expr(f"int({batch_start} % n_series % {batch_size}) AS offset"),
            F.expr(
                f"least({batch_size}, n_series * {n_hours} - {batch_start}) AS n_points"
            ),
            F.expr("coalesce(sum(cell.value), 0) AS value_total"),
            F.expr("sort_array(collect_list(cell)) AS cells"),
            F.expr("first(names) AS names"),
        )
        .withColumn(
            "names",
            F.first("names", ignorenulls=True).over(Window.partitionBy(*_TILE_KEYS)),
        )
        .filter("batch_no IS NOT NULL")
    )


def _build_name_tiles(
    ranked: DataFrame, n_hours: int, batch_size: int, tile_hours: int
) -> DataFrame:
    """Build the ``names`` lookup for batches starting in each block of ``batch_size`` series, replicated per stripe.

    A batch may extend up to ``batch_size`` series past its block, and past the last series into the next hour. Each
    tile therefore lists its own series followed by that overlap, wrapping around at the end of the shard.

    For example, with series a to g and a batch size of three, tile 0 starts abcdef, tile 1 defgab and tile 2 gabc. The
    fifth batch starts at position 12, which is series f, so it reads f, g and the next hour's a from offset 2 of tile 1.
    """
    own_tile = f"rank div {batch_size}"
    prev_tile = f"pmod(rank - {batch_size}, n_series) div {batch_size}"
    wrap_tile = f"if(rank < {batch_size}, (n_series - 1) div {batch_size}, {own_tile})"
    tile_offset = f"pmod(rank - tile * {batch_size}, n_series)"
    return (
        ranked.withColumn(
            "tile",
            F.expr(
                f"explode(array_distinct(array({own_tile}, {prev_tile}, {wrap_tile})))"
            ),
        )
        .groupBy("shard", "tile")
        .agg(
            collect_ordered_texts(F.expr(tile_offset), F.col("name_field")).alias(
                "names"
            )
        )
        .withColumn(
            "names",
            F.expr(
                f"flatten(array_repeat(names, int(ceil({2 * batch_size} / size(names)))))"
            ),
        )
        .withColumn(
            "stripe", F.expr(f"explode(sequence(0L, {n_hours // tile_hours}L))")
        )
    )


def batch_counts(
    counts: DataFrame,
    spec: MetricSpec,
    *,
    shards: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build request bodies like ``batch_grid``, but from hourly counts without zero fill."""
    num_partitions = parallelism(counts.sparkSession)
    points = counts_to_points(counts, spec).withColumn(
        "shard", shard_for_name(F.col("name"), shards or num_partitions)
    )
    if shards is None:
        # Each name has at most one point per hour, so hashing by name keeps the shards balanced.
        shard_window = Window.partitionBy("shard").orderBy("timestamp", "name")
        points = points.repartitionById(num_partitions, "shard").withColumn(
            "position", F.row_number().over(shard_window) - 1
        )
    else:
        points = number_rows(
            checkpoint_df(points), ["shard"], ["timestamp", "name"], "position"
        )
    return _with_body(
        points.groupBy(
            "shard", batch_for_position("position", batch_size).alias("batch_no")
        ).agg(
            F.count("*").alias("n_points"),
            F.sum("value").alias("value_total"),
            collect_ordered_texts("position", metric_point_json(spec.tags)).alias(
                "texts"
            ),
        )
    )


def _with_body(batches: DataFrame) -> DataFrame:
    boundary_cols = [
        F.expr(
            f"from_json(element_at(texts, {index}), '{POINT_TYPE}').{field} AS {prefix}_{field}"
        )
        for prefix, index in (("first", 1), ("last", -1))
        for field in ("timestamp", "name", "value")
    ]
    return batches.select(
        *_BATCH_COLUMNS, *boundary_cols, batch_body_json(F.col("texts")).alias("body")
    )


def explode_bodies(
    batches: DataFrame, body: str = "body", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode request bodies into one row per point.

    Each row has ``name``, ``timestamp``, ``value``, ``tags``, the ``keep`` columns and a zero-based ``slot``.
    """
    points = F.posexplode(F.from_json(body, f"array<{POINT_TYPE}>")).alias(
        "slot", "point"
    )
    return batches.select(*keep, points).select("point.*", *keep, "slot")
