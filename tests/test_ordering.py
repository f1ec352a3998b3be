import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.operators.ordering import (
    limit_rows,
    cumulative_max_exclusive,
    number_rows,
    cumulative_sum_exclusive,
)
from tests.helpers import collect_sorted


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with wide-ranging sort keys: two large groups (one with a null key) and many small ones."""
    rng = random.Random(3)
    groups = [None] * 700 + [0] * 1000 + [rng.randrange(1, 200) for _ in range(1300)]
    keys = rng.sample(range(-(2**61), 2**61), len(groups))
    records = [
        {
            "g": group,
            "a": rng.choice([None, "x", "é"]),
            "b": key,
            "v": rng.choice([None, *range(-5, 500)]),
        }
        for group, key in zip(groups, keys)
    ]
    return create_small_df(
        spark, rng.sample(records, len(records)), "g int, a string, b bigint, v bigint"
    )


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("by", [["g"], []])
def test_cumulative_operators_match_python_reference(request, rows, by, sliced):
    if sliced:
        request.getfixturevalue("small_slices")
    groups = {}
    for *group, _, key, value in collect_sorted(rows, *by, "a", "b", "v"):
        groups.setdefault(tuple(group), {})[key] = value

    def compute_expected(reducer, initial):
        return sorted(
            pair
            for values_by_key in groups.values()
            for pair in zip(
                values_by_key,
                accumulate(values_by_key.values(), reducer, initial=initial),
            )
        )

    order_cols = ["a", "b"]
    assert collect_sorted(
        number_rows(rows, by, order_cols, "n", start=1), "b", "n"
    ) == compute_expected(lambda acc, _: acc + 1, 1)
    assert collect_sorted(
        cumulative_sum_exclusive(rows, by, order_cols, n=F.col("v")), "b", "n"
    ) == compute_expected(lambda acc, v: acc + (v or 0), 0)
    cumulative_max_df = cumulative_max_exclusive(
        rows, by, order_cols, n=F.col("v")
    ).fillna(-99, ["n"])
    assert collect_sorted(cumulative_max_df, "b", "n") == compute_expected(
        lambda acc, v: acc if v is None else max(acc, v), -99
    )


def test_skewed_group_is_distributed_across_partitions(spark, small_slices, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        spark.range(20_000).withColumn("g", F.lit(1)), ["g"], ["id"], "n"
    )
    partition_counts = (
        numbered_df.filter("n = id").groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 20_000
    assert max(row["count"] for row in partition_counts) < 12_000


@pytest.mark.parametrize(
    ("limit", "kept"), [(3, 3), ("3", 3), (0, 0), (99, 5), ("ALL", 5), (None, 5)]
)
def test_limit_rows_returns_first_rows_in_sort_order(spark, limit, kept):
    assert collect_sorted(limit_rows(spark.range(5, 0, -1), ["id"], limit)) == [
        (n, n) for n in range(1, kept + 1)
    ]
