"""Sorting, limits and skew-resistant ordered window functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import num_partitions_for_rows
from metricroll.operators.joins import join_null_safe

# A group is split into slices once it exceeds both MIN_SLICE_ROWS and the target slice size (rows / slice count).
MIN_SLICE_ROWS = 50_000
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
PROBES_PER_SLICE = 32


def sort_by_keys(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Sort hourly rows by hour, then by each series column, ascending with nulls first."""
    return df.orderBy("hour", *series)


def limit_rows(
    df: DataFrame, order_by: Sequence[str], limit: int | str | None
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a one-based ``row_no``.

    A limit of ``None`` or ``"ALL"`` keeps every row.
    """
    if limit is None or str(limit).upper() == "ALL":
        numbered = number_rows(df, [], order_by, "row_no", start=1)
    elif int(limit) > MIN_SLICE_ROWS:
        numbered = number_rows(df, [], order_by, "row_no", start=1).filter(
            F.col("row_no") <= int(limit)
        )
    else:
        top_rows = df.orderBy(*order_by).limit(int(limit))
        numbered = top_rows.withColumn(
            "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        )
    return numbered.select("row_no", *df.columns)


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group as column ``name``. See ``cumulative_sum_exclusive``."""
    numbered = cumulative_sum_exclusive(df, by, order_by, **{name: F.lit(1)})
    return numbered.withColumn(name, F.col(name) + start) if start else numbered


def cumulative_sum_exclusive(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running sum over the group's preceding rows for each column in ``values``; 0 for the first row.

    This window function stays parallel even when a group is heavily skewed or ``by`` is empty. ``order_by`` must be
    unique within a group. The keys of ``df`` are scanned several times, so materialize an expensive input first.
    """

    def add_null_safe(slice_sum: Column, carry: Column) -> Column:
        return F.coalesce(slice_sum, F.lit(0)) + F.coalesce(carry, F.lit(0))

    return _aggregate_preceding_rows(df, by, order_by, values, F.sum, add_null_safe)


def cumulative_max_exclusive(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Like ``cumulative_sum_exclusive``, but add the maximum over preceding rows; null for the first row."""
    return _aggregate_preceding_rows(df, by, order_by, values, F.max, F.greatest)


def _aggregate_preceding_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per slice, then combine it with the aggregate of the group's preceding slices."""

    def agg_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(value).over(window)

    if not by:
        return _aggregate_preceding_rows(
            df.withColumn("_all", F.lit(0)),
            ["_all"],
            order_by,
            values,
            aggregate,
            combine,
        ).drop("_all")

    sliced = _split_skewed_groups(df, by, order_by)
    if sliced is None:
        no_carry = F.lit(None)
        return df.withColumns(
            {
                name: combine(agg_preceding(value, by, order_by), no_carry)
                for name, value in values.items()
            }
        )

    slice_key = [*by, "_slice"]
    carry_df = (
        sliced.filter("_is_large")
        .groupBy(*slice_key)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *slice_key,
            F.struct(
                *(agg_preceding(F.col(n), by, ["_slice"]).alias(n) for n in values)
            ).alias("_carried"),
        )
    )
    cumulative_cols = {
        name: combine(
            agg_preceding(value, slice_key, order_by), F.col("_carried")[name]
        )
        for name, value in values.items()
    }
    # Safe to broadcast: there is one row per slice, so at most twice as many rows as split points.
    joined = join_null_safe(sliced, F.broadcast(carry_df), slice_key, "left")
    return joined.withColumns(cumulative_cols).drop("_slice", "_is_large", "_carried")


def _split_skewed_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split large groups into ordered slices, adding ``_is_large`` and ``_slice``. Return ``None`` if none is large.

    As in range partitioning, split points come from a sample of the keys. They affect only load balancing, not the
    result. They are materialized as constants, so a retried task assigns each row to the same slice.
    """
    spark = df.sparkSession
    n_rows = df.count()
    n_slices = min(MAX_SLICES, SLICES_PER_TASK * num_partitions_for_rows(spark, n_rows))
    rows_per_slice = max(MIN_SLICE_ROWS, n_rows // n_slices)
    if n_rows <= rows_per_slice:
        return None

    sort_key = F.struct(*order_by)
    sampled_keys = df.select(*by, sort_key.alias("_key")).sample(
        min(1.0, PROBES_PER_SLICE / rows_per_slice), seed=0
    )
    split_points = F.filter(
        F.sort_array(F.collect_list("_key")),
        lambda _, index: (index + 1) % PROBES_PER_SLICE == 0,
    )
    # At most about n_slices split points are collected in total, regardless of table size.
    large_groups = (
        sampled_keys.groupBy(*by)
        .agg(split_points.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
    splits_table = large_groups.toArrow()
    if splits_table.num_rows == 0:
        return None

    sliced = join_null_safe(
        df,
        F.broadcast(spark.createDataFrame(splits_table, large_groups.schema)),
        by,
        "left",
    )
    sliced = sliced.withColumns(
        {"_key": sort_key, "_slice": F.lit(0), "_is_large": F.isnotnull("_cuts")}
    )
    # Binary search for the number of split points <= the key. One projection per step keeps it eligible for codegen.
    for bit in reversed(range(max(map(len, splits_table["_cuts"])).bit_length())):
        step = f"if(get(_cuts, _slice + {2**bit - 1}) <= _key, {2**bit}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {step}"))
    return sliced.drop("_key", "_cuts")
