"""Encode hourly counts as named metric points, and decode JSON points into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.functions.parsing import parse_json_object
from metricroll.functions.points import (
    build_point_json,
    metric_name,
    name_field,
    name_labels,
    name_values,
    time_field,
)
from metricroll.functions.times import epoch_seconds
from metricroll.operators.dense import DenseGrid
from metricroll.spec import MetricSpec


def encode_grid(grid: DenseGrid, spec: MetricSpec) -> DenseGrid:
    """Add a ``name`` to each series and a ``timestamp`` to each hour, along with their JSON fragments."""
    name = metric_name(spec, grid.catalogue.schema)
    timestamp = epoch_seconds(F.col("hour"), spec.time_zone)
    named_grid = grid.with_series_columns(name=name, name_field=name_field(name))
    return named_grid.with_hour_columns(
        timestamp=timestamp, time_field=time_field(timestamp)
    )


def counts_to_points(counts: DataFrame, spec: MetricSpec) -> DataFrame:
    """Convert hourly counts to points with ``name``, ``timestamp`` and ``value``."""
    timestamp = epoch_seconds(F.col("hour"), spec.time_zone)
    return counts.select(
        metric_name(spec, counts.schema).alias("name"),
        timestamp.alias("timestamp"),
        "value",
    )


def grid_point_json(spec: MetricSpec) -> Column:
    """Serialize a point of an encoded grid to JSON."""
    return build_point_json("name_field", "time_field", F.col("value"), spec.tags)


def decode_points(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Parse JSON points, adding ``is_valid`` plus ``name``, ``timestamp`` and ``value``, which are null if invalid.

    A valid point is one strict JSON object whose name is a string and whose timestamp and value are 64-bit integers.
    """
    # A string field would accept any JSON value, so the name is read as a variant and its type is checked.
    parsed = parse_json_object(
        F.col(payload), "name variant, timestamp bigint, value bigint"
    )
    name, timestamp, value = (
        F.col("_point")[field] for field in ("name", "timestamp", "value")
    )
    is_valid = (
        F.schema_of_variant(name).eqNullSafe("STRING")
        & timestamp.isNotNull()
        & value.isNotNull()
    )
    fields = {"name": name.cast("string"), "timestamp": timestamp, "value": value}
    return (
        # The generator blocks predicate pushdown, which would otherwise re-parse the payload for each filter.
        df.withColumn("_point", F.explode(F.array(parsed)))
        .withColumn("is_valid", is_valid)
        .withColumns(
            {
                field: F.when(F.col("is_valid"), column)
                for field, column in fields.items()
            }
        )
        .drop("_point")
    )


def with_name_parts(points: DataFrame) -> DataFrame:
    """Add ``labels`` and ``label_values``, parsed in order from each metric name regardless of its layout."""
    return points.withColumns(
        {
            "labels": name_labels(F.col("name")),
            "label_values": name_values(F.col("name")),
        }
    )


def run_totals() -> list[Column]:
    """Return the ``n_points``, ``n_zero`` and ``value_total`` aggregates. All are 0 when there are no points.

    The sum is exact even if intermediate results exceed 64 bits, and null if the final result does.
    """
    total = F.coalesce(F.sum(F.col("value").cast("decimal(20,0)")), F.lit(0))
    return [
        F.count("value").alias("n_points"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        total.try_cast("bigint").alias("value_total"),
    ]


def first_last_point(tie_break: Sequence[str] = ()) -> list[Column]:
    """Return aggregates for the ``first`` and ``last`` point, ordered by timestamp, name and ``tie_break``."""
    point = F.when(
        F.isnotnull("value"), F.struct("timestamp", "name", *tie_break, "value")
    )
    return [F.min(point).alias("first"), F.max(point).alias("last")]


def summarize_grid(grid: DenseGrid) -> DataFrame:
    """Compute the totals and the first and last point of an encoded grid without materializing its zeros."""
    n_hours = grid.spine.size
    first_time, last_time = grid.spine.hours.agg(
        F.min("timestamp"), F.max("timestamp")
    ).first()

    def build_boundary_point(
        timestamp: int | None, cell_index: int, slot: int
    ) -> Column:
        cell = F.try_element_at("cells", F.lit(cell_index))
        value = F.when(cell["slot"] == slot, cell["value"]).otherwise(0)
        fields = F.struct(
            "name",
            F.lit(timestamp).cast("bigint").alias("timestamp"),
            value.alias("value"),
        )
        return F.when(F.lit(n_hours > 0), fields)

    n_points = F.count("*") * n_hours
    summary = grid.timelines().agg(
        n_points.alias("n_points"),
        (n_points - F.coalesce(F.sum(F.size("cells")), F.lit(0))).alias("n_zero"),
        F.expr(
            "coalesce(sum(aggregate(cells.value, 0L, (total, value) -> total + value)), 0) AS value_total"
        ),
        F.min(build_boundary_point(first_time, 1, 0)).alias("first"),
        F.max(build_boundary_point(last_time, -1, n_hours - 1)).alias("last"),
    )
    return _flatten_first_last(summary)


def summarize_points(
    points: DataFrame, by: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_payloads``, the totals, and the first and last point's name, timestamp and value for each group.

    Rows with a null value, such as payloads that failed to decode, count only toward ``n_payloads``.
    """
    summary = points.groupBy(*by).agg(
        F.count("*").alias("n_payloads"), *run_totals(), *first_last_point(tie_break)
    )
    return _flatten_first_last(summary)


def _flatten_first_last(summary: DataFrame) -> DataFrame:
    boundary_cols = {
        f"{prefix}_{suffix}": F.col(prefix)[field]
        for prefix in ("first", "last")
        for suffix, field in (
            ("name", "name"),
            ("timestamp", "timestamp"),
            ("point_value", "value"),
        )
    }
    return summary.withColumns(boundary_cols).drop("first", "last")
