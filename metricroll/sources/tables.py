"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_folder_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    return spark.readStream.schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table as a stream. Uses a glob because the streaming file source rejects a path to a single file."""
    return read_folder_stream(spark, f"{data_dir}/{{{name}.parquet}}", schema)
