"""Line numbers for files that Spark reads in splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.operators.ordering import cumulative_sum_exclusive

# Broadcast the line offsets for up to this many splits. Above that, Spark chooses the join strategy.
MAX_BROADCAST_SPLITS = 100_000


def _decode_uri(uri_text: Column | str) -> Column:
    """Decode a URI-encoded file name from Spark, preserving plus signs that form decoding would turn into spaces."""
    return F.url_decode(F.replace(uri_text, F.lit("+"), F.lit("%2B")))


def add_line_numbers(df: DataFrame, *, per_file: bool) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_no`` to a scan of one folder, per file or across files in name order.

    Each task numbers the lines of a split as it reads them. Only the per-split line counts are sorted, so a large
    file is still read in parallel.
    """
    split_keys = ["file_name", "file_block_start"]
    lines_df = checkpoint_df(
        df.select(
            "*",
            *(f"_metadata.{name}" for name in split_keys),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    splits_df = checkpoint_df(
        lines_df.groupBy(*split_keys).agg(
            F.min("_id").alias("_first"), F.count("*").alias("_size")
        )
    )
    offsets_df = cumulative_sum_exclusive(
        splits_df,
        ["file_name"] if per_file else [],
        split_keys,
        _earlier=F.col("_size"),
    )
    offsets_df = offsets_df.withColumn("_name", _decode_uri("file_name"))
    if splits_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    line_no = F.col("_earlier") + F.col("_id") - F.col("_first") + 1
    return lines_df.join(offsets_df, split_keys).select(
        F.col("_name").alias("file_name"), line_no.alias("line_no"), *df.columns
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``path`` of each file in a folder without opening it."""
    files_df = spark.read.load(folder, "binaryFile").select(
        "_metadata.file_name", "_metadata.file_path"
    )
    return files_df.select(
        _decode_uri("file_name").alias("file_name"),
        _decode_uri("file_path").alias("path"),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all or selected text files in a folder as ``file_name``, ``line_no`` and ``line``."""
    return add_line_numbers(spark.read.schema("line string").text(paths), per_file=True)
