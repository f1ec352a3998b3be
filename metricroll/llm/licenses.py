"""Detect license notices with ordered signature rules, using only Spark built-in functions and no shuffle.

Each text is tokenized into lowercase words. A rule's regex runs only if the text contains all of its keywords, so most
texts skip regex matching entirely. When detections overlap, the higher priority wins. At equal priority, a detection
contained in another is suppressed, and ties between identical spans go to the earlier rule.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.llm.columns import (
    ascii_lower,
    bind_once,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from metricroll.llm.license_signatures import CONFIDENCE, SIGNATURES, Signature

# Matches runs of digits, letters and non-ASCII characters. Assumes A-Z has already been lowercased.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = "array<struct<rule: int, label: string, priority: int, keywords: array<string>, pattern: string>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, ``detections``, and the sorted ``licenses`` and maximum ``score`` of unsuppressed detections.

    Each detection has zero-based ``first_word`` and ``last_word`` indices, a ``label``, a ``priority``, a ``rule``
    index and a ``suppressed`` flag. Null or empty text yields no words, no detections and a score of 0. Each row is
    processed independently.
    """
    rules = [
        {
            "rule": rule_index,
            "label": signature.label,
            "priority": signature.priority,
            "keywords": signature.keywords(),
            "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
        }
        for rule_index, signature in enumerate(signatures)
    ]
    keywords = {keyword for rule in rules for keyword in rule["keywords"]}

    def prefilter_rules(matched_keywords: Column) -> Column:
        def has_all_keywords(rule: Column) -> Column:
            return F.forall(
                rule["keywords"],
                lambda keyword: F.array_contains(matched_keywords, keyword),
            )

        return F.filter(_array_literal(rules, _RULES_SCHEMA), has_all_keywords)

    def scan_words(words: Column) -> Column:
        candidates = bind_once(
            F.array_intersect(words, _array_literal(sorted(keywords), "array<string>")),
            prefilter_rules,
        )
        matches = F.flatten(
            F.transform(candidates, lambda rule: _find_rule_matches(words, rule))
        )
        detections = bind_once(F.sort_array(matches), _resolve_overlaps)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    scanned_df = with_struct_fields(
        docs,
        bind_once(
            extract_words(ascii_lower(text_or_empty()), LICENSE_WORD_PATTERN),
            scan_words,
        ),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    score = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))[
        F.array_max(unsuppressed["priority"])
    ]
    return scanned_df.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(score, F.lit(0.0)),
        }
    )


def _array_literal(values: Collection, schema: str) -> Column:
    """Encode a large array as a single JSON literal, which Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(values)), schema)


def _find_rule_matches(words: Column, rule: Column) -> Column:
    """Return all matches of a rule. Word indices are found by wrapping each match in markers that no word contains."""

    def extract_detections(marked_words: Column) -> Column:
        def find_marker_indices(marker: str) -> Column:
            return F.array_compact(
                F.transform(
                    marked_words,
                    lambda word, index: F.when(word.contains(marker), index),
                )
            )

        def build_detection(first: Column, last: Column) -> Column:
            rule_fields = (
                rule[name].alias(name) for name in ("label", "priority", "rule")
            )
            return F.struct(
                first.alias("first_word"), last.alias("last_word"), *rule_fields
            )

        return F.zip_with(
            find_marker_indices("<"), find_marker_indices(">"), build_detection
        )

    return bind_once(
        F.split(
            F.regexp_replace(F.array_join(words, " "), rule["pattern"], F.lit("<$0>")),
            " ",
        ),
        extract_detections,
    )


def _resolve_overlaps(found: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. ``found`` must be sorted by ``first_word``.

    A rule starts at most one match per word, so a detection can only overlap those within (rule count x longest match)
    array positions of it. This keeps the cost linear in the number of detections, even for texts with many notices.
    """
    max_length = F.array_max(
        F.transform(
            found,
            lambda detection: detection["last_word"] - detection["first_word"] + 1,
        )
    )

    def suppress_overlaps(radius: Column) -> Column:
        def add_suppressed_flag(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                found, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return F.transform(found, add_suppressed_flag)

    return bind_once(
        max_length * F.size(F.array_distinct(found["rule"])), suppress_overlaps
    )


def _suppresses(left: Column, right: Column) -> Column:
    overlaps = (left["first_word"] <= right["last_word"]) & (
        right["first_word"] <= left["last_word"]
    )
    contains = (left["first_word"] <= right["first_word"]) & (
        right["last_word"] <= left["last_word"]
    )
    is_longer = (
        left["last_word"] - left["first_word"]
        > right["last_word"] - right["first_word"]
    )
    wins_tie = (
        (left["priority"] == right["priority"])
        & contains
        & (is_longer | (left["rule"] < right["rule"]))
    )
    return overlaps & ((left["priority"] > right["priority"]) | wins_tie)
