"""A quality filter of readable rules: two fixed ones, then a decision list learned from labelled documents.

Everything runs as built-in functions, and judging shuffles only counts, never text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.llm.columns import document_key, text_or_empty, with_struct_fields
from metricroll.llm.decision_list import Rule, first_matching_rule, learn_rules
from metricroll.llm.text_statistics import text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# What rules may test, as a count per another count. Length is left out, so that no document goes for being long.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def compute_quality_features(docs: DataFrame) -> DataFrame:
    """Add the counts of ``text_statistics``, the ``RATIOS``, and ``base_failed`` for too few or too repetitive words.

    A null or empty text has zero of everything, and fails.
    """
    counted = with_struct_fields(docs, text_statistics(text_or_empty()))
    ratios = {
        name: F.col(count) / F.greatest(whole, F.lit(1))
        for name, (count, whole) in RATIOS.items()
    }
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counted.withColumns({**ratios, "base_failed": failed})


def learn_quality_rules(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for the documents that pass the fixed rules but whose ``quality`` in ``labels`` is 0.

    Labels with a null are ignored, and a document with several takes the best. Without bad examples there are no rules.
    """
    # Stored, so that adaptive execution can split the rows of a very common id in the join.
    verdicts = checkpoint_df(
        labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_bad"))
    )
    examples = (
        measured.filter("NOT base_failed")
        .select("doc_id", *RATIOS)
        .join(verdicts, "doc_id")
    )
    return learn_rules(examples, list(RATIOS), "is_bad")


def apply_quality_rules(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``kept``, and ``rejected_by``: ``base``, the text of the first learned rule that holds, or null."""
    reason = F.when(F.col("base_failed"), "base").otherwise(first_matching_rule(rules))
    return measured.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def evaluate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure, learn and apply, reading each text once.

    Returns one row per input row, also for null and repeated ids: ``doc_id``, ``text_hash``, the measures and the
    verdict.
    """
    keyed = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    measured = checkpoint_df(compute_quality_features(keyed).drop("text"))
    return apply_quality_rules(measured, learn_quality_rules(measured, labels))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged. Once the rules are learned, this is a plain filter."""
    labelled = docs.select("doc_id", "text").join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )
    rules = learn_quality_rules(compute_quality_features(labelled), labels)
    measured = compute_quality_features(docs.select(F.struct("*").alias("row"), "text"))
    return apply_quality_rules(measured, rules).filter("kept").select("row.*")
