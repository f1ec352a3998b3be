"""Export hourly rows as CSV files, globally sorted by hour and series when read in filename order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metricroll.functions.times import TIME_PATTERN
from metricroll.operators.dense import DenseGrid
from metricroll.operators.ordering import sort_by_keys
from metricroll.sinks.tables import Table
from metricroll.sources.text_files import add_line_numbers

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": TIME_PATTERN}
# With the default nullValue (an empty string), quoted empty fields would also be read as null.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\0null"}


def write_csv_export(df: DataFrame, series_columns: Sequence[str], path: str) -> str:
    """Overwrite the export at ``path`` and return its data directory.

    Each file has a header, and nulls are written as empty fields.
    """
    return _overwrite_export(sort_by_keys(df, series_columns), path)


def write_grid_csv_export(grid: DenseGrid, path: str) -> str:
    """Export all grid points in the same format as ``write_csv_export``, without shuffling or sorting them."""
    return _overwrite_export(grid.points_in_order(), path)


def _overwrite_export(sorted_df: DataFrame, path: str) -> str:
    table = Table(sorted_df.sparkSession, path, "csv", _WRITE_OPTIONS)
    table.replace(sorted_df)
    return table.folders()[0]


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export with its original types. ``line_no`` numbers data lines from 1 across all files."""
    df = Table(spark, path, "csv", _READ_OPTIONS).read()
    return add_line_numbers(df, per_file=False).select("line_no", *df.columns)
