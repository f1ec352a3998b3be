"""Hourly rows staged by other deployments: positional string arrays that need their job's settings to be parsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.functions.parsing import (
    matches,
    parse_json_object,
    parse_strictly,
    time_zone_pattern,
)
from metricroll.functions.points import escaped, metric_point_json, name_from_pairs
from metricroll.functions.times import epoch_seconds
from metricroll.spec import STANDARD_METRIC

STANDARD_LABELS = tuple(dimension.label for dimension in STANDARD_METRIC.dimensions)


def valid_point_specs(specs_df: DataFrame) -> DataFrame:
    """Return the specs valid for building point names and timestamps, with derived ``zone`` and ``has_fraction``."""
    zone = F.coalesce("time_zone", F.lit("UTC"))
    has_fraction = F.coalesce(F.col("timestamp_format").endswith("%f"), F.lit(False))
    return (
        specs_df.dropna(subset=["what", "ver"])
        .filter(
            parse_json_object(F.col("tags"), "").isNotNull()
            & matches(zone, time_zone_pattern(specs_df.sparkSession))
        )
        .select(
            "spec_id",
            "what",
            "ver",
            "tags",
            zone.alias("zone"),
            has_fraction.alias("has_fraction"),
        )
    )


def parse_time_and_count(df: DataFrame, n_dimensions: int) -> DataFrame:
    """Parse the first cell as ``time`` and the cell after the dimensions as ``count``. Invalid values become null."""
    time_text = F.get("cells", 0)
    count_text = F.trim(F.get("cells", n_dimensions + 1))
    parsed_time = F.when(
        time_text.contains(".") == F.col("has_fraction"),
        parse_strictly(time_text, "timestamp_ntz"),
    )
    return df.withColumns(
        {"time": parsed_time, "count": parse_strictly(count_text, "bigint")}
    )


def build_staged_points(
    df: DataFrame, specs_df: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Convert rows of ``spec_id`` and ``cells`` (time, one value per label, count) to metric points.

    Adds ``problem``, the first failed check among ``spec``, ``shape``, ``time`` and ``count``. Valid rows also get
    ``name``, ``timestamp``, ``value``, ``tags`` and the serialized ``point_json``.
    """
    error_reason = (
        F.when(F.isnull("zone"), "spec")
        .when(~F.size("cells").eqNullSafe(len(labels) + 2), "shape")
        .when(F.isnull("time"), "time")
        .when(F.isnull("count"), "count")
    )
    label_values = [
        F.col("ver"),
        *(F.get("cells", index + 1) for index in range(len(labels))),
        F.col("what"),
    ]
    point_cols = {
        "name": name_from_pairs(
            zip(["ver", *labels, "what"], map(escaped, label_values))
        ),
        "timestamp": epoch_seconds(F.col("time"), F.col("zone")),
        "value": F.col("count"),
        "tags": F.col("tags"),
    }
    return (
        parse_time_and_count(
            df.join(valid_point_specs(specs_df), "spec_id", "left"), len(labels)
        )
        .withColumn("problem", error_reason)
        .select(
            *df.columns,
            "problem",
            *(F.when(F.isnull("problem"), v).alias(k) for k, v in point_cols.items()),
        )
        .withColumn("point_json", metric_point_json(F.col("tags")))
    )
