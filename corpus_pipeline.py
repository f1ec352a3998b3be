"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to the shared directory and read back by
the next stage, so losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns. Null texts are treated as empty, rows with a null id are processed like any other, duplicate rows are
removed as exact duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import scratch_dir, repartition_if_small
from metricroll.llm.bpe import BytePairCodec, tokenizer_path
from metricroll.llm.exact_copies import drop_exact_duplicates
from metricroll.llm.near_copies import drop_near_duplicates
from metricroll.llm.packing import pack_documents
from metricroll.llm.passages import drop_repeated_passages
from metricroll.llm.quality_rules import drop_low_quality
from metricroll.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or rejected by rules learned from the ``labels`` table."""
    return drop_low_quality(
        repartition_if_small(docs), read_table(spark, sf_dir, "labels")
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, drop documents this empties, and update ``n_chars``."""
    cleaned = drop_repeated_passages(docs, window=50)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(
        repartition_if_small(docs), BytePairCodec(tokenizer_path()), capacity=2048
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
