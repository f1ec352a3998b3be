"""Predefined queries that apply each text operator to a whole table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricroll.cluster import repartition_if_small
from metricroll.llm.bpe import BytePairCodec, encode_texts, tokenizer_path
from metricroll.llm.columns import text_or_empty, extract_words
from metricroll.llm.exact_copies import find_exact_duplicates
from metricroll.llm.grading import grade_documents, train_grader
from metricroll.llm.language import identify_language, fit_language_profiles
from metricroll.llm.license_signatures import COMMON_NAME
from metricroll.llm.licenses import scan_licenses
from metricroll.llm.near_copies import find_near_duplicates
from metricroll.llm.packing import pack_documents
from metricroll.llm.passages import remove_repeated_passages
from metricroll.llm.quality_rules import evaluate_quality
from metricroll.llm.urls import apply_url_rules
from metricroll.sources.tables import read_table

JUNK, OFFENSIVE, CLEAN = range(3)

URL_RULES = """
SELECT * FROM (VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
) AS rules(host, path, verdict)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_language(repartition_if_small(docs), profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 offensive, 2 clean), flagging likely clean ones as ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    is_readable = F.col("quality") != 0
    is_toxic = F.col("toxic") != 0
    grade = (
        F.when(~is_readable, JUNK)
        .when(is_readable & is_toxic, OFFENSIVE)
        .when(is_readable & ~is_toxic, CLEAN)
    )
    model = train_grader(
        docs,
        read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")),
    )
    return grade_documents(repartition_if_small(docs), model, CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and edge count, at Jaccard >= 0.9 on three-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed rules and those learned from the labels."""
    verdicts = evaluate_quality(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "labels"),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The ``base`` columns, ``first_word`` and ``last_word`` cover every mention of the four most common license names,
    even those suppressed by a more specific signature. ``labels`` combines these with the resolved licenses, while
    ``resolved_labels`` excludes suppressed matches.
    """
    scanned = scan_licenses(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["priority"] == COMMON_NAME
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        _join_distinct_labels(base_detections["label"]).alias("base_labels"),
        _join_distinct_labels(F.concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
        _join_distinct_labels(F.col("licenses")).alias("resolved_labels"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed training sequences of 2,048 tokens."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return pack_documents(docs, BytePairCodec(tokenizer_path()), with_ids=False)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return encode_texts(docs, BytePairCodec(tokenizer_path()), and_decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return each document's word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_words = F.array_join(extract_words(text_or_empty()), " ")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
