"""Small histograms represented as fixed-length arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def histogram(bin_column: str, n_bins: int, weight_column: str) -> Column:
    """Aggregate rows into an array of total weights, one per bin from 0 to ``n_bins - 1``."""
    sum_exprs = (
        f"sum(if({bin_column} = {i}, {weight_column}, 0))" for i in range(n_bins)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def sum_arrays(column: str, size: int) -> Column:
    """Aggregate arrays of length ``size`` into their element-wise sum."""
    return F.expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(size))})")


def array_sum(column: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


def normalize_array(column: Column | str) -> Column:
    """Divide each element of an array by the array's sum."""
    return F.aggregate(
        column,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(column, lambda x: x / total),
    )
