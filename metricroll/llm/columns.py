"""Column expressions and DataFrame helpers shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. By default, words are delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator, since Spark would inline a plain expression into every downstream filter.
    """
    name = unique_column_name(df, "record")
    df = df.withColumn(name, F.explode_outer(F.array(struct_col)))
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def document_key() -> Column:
    """Return a struct of ``doc_id`` and ``text_hash`` that identifies a document even if ids are null or reused."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def compute_weight_stats(docs: DataFrame, weight: Column) -> tuple[int, int]:
    """Return the total ``weight`` and the largest extra weight added by duplicates (same id and text) of one row."""
    grouped_df = docs.groupBy(F.xxhash64("doc_id", "text")).agg(
        F.sum(weight).alias("together"), F.max(weight).alias("one")
    )
    total, max_duplicate_weight = grouped_df.agg(
        F.sum("together"), F.max(F.col("together") - F.col("one"))
    ).first()
    return total or 0, max_duplicate_weight or 0


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``keys_df``, deduplicated on that key."""
    join_key = unique_column_name(docs, "document")
    # Struct join keys would be cast to a common type, which would shuffle the texts a second time.
    json_keys_df = keys_df.select(
        F.to_json(F.struct("doc_id", "text_hash")).alias(join_key)
    )
    keyed_df = docs.withColumn(join_key, F.to_json(document_key()))
    # Deduplicate before the join so that duplicates are already dropped map-side.
    return (
        keyed_df.dropDuplicates([join_key])
        .join(json_keys_df, join_key, "left_semi")
        .drop(join_key)
    )
