import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.llm import queries
from metricroll.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from metricroll.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    compute_quality_features,
)
from metricroll.sources.tables import read_table
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    random_text,
    read_sample_rows,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs],
        "doc_id long, quality int",
    )


def test_query_counts_match_python_reference(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    expected = sort_rows(
        reference_quality_counts(*row)
        for row in read_sample_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted(verdicts_df, *COUNT_COLUMNS) == expected
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_learned_rules_classify_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    verdicts_df = evaluate_quality(
        read_table(spark, medium_dir, "documents"), labels_df.filter("doc_id % 2 = 0")
    )
    held_out = collect_sorted(
        verdicts_df.filter("NOT base_failed AND doc_id % 2 = 1").join(
            labels_df, "doc_id"
        ),
        "quality",
        "kept",
    )
    assert set(held_out) == {(0, False), (1, True)}


def test_edge_case_rows_and_base_rule_thresholds(spark):
    rng = random.Random(0)
    repeated_text = random_text("twice", 15)
    rows = [
        *edge_case_rows(),
        (20, random_text(1, 49)),
        (21, random_text(1, 50)),
        (22, "a\r\na\n\n \na\n \n<b> & *\n<b> & *"),
    ]
    rows += [
        (23 + extra, f"{repeated_text} {random_text(2, 29 + extra)} {repeated_text}")
        for extra in (0, 1)
    ]
    rows += [
        (100 + n, "".join(rng.choices(["a ", "b ", "c\n"], k=n % 20)))
        for n in range(100)
    ]
    features_df = compute_quality_features(
        make_documents_df(spark, rows, clashing=True)
    )
    assert collect_sorted(features_df, *COUNT_COLUMNS) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )


def test_plan_tokenizes_once_without_shuffle_or_python_udfs(spark, small_dir):
    features_df = compute_quality_features(read_table(spark, small_dir, "documents"))
    plan = final_plan(features_df.filter("NOT base_failed"))
    assert plan.count("regexp_extract_all(") == final_plan(features_df).count(
        "regexp_extract_all("
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_learns_ground_truth_conjunctions_despite_noise_and_nulls(spark):
    rng = np.random.default_rng(0)
    rows = []
    for x, y, z, other, noise in rng.uniform(-1, 1, (4_000, 5)).tolist():
        true_label = (x > 0.3 and y <= -0.2) or z > 0.8
        features = {"x": x, "y": y, "z": z, "other": other if other > 0 else None}
        rows.append(
            {**features, "truth": true_label, "bad": true_label != (noise > 0.98)}
        )
    train_df = create_small_df(
        spark,
        rows,
        "x double, y double, z double, other double, truth boolean, bad boolean",
    )
    rules = learn_rules(train_df, ["x", "y", "z", "other"], "bad")
    assert 2 <= len(rules) <= 4 and all(len(rule.conditions) <= 4 for rule in rules)
    assert (
        train_df.filter(
            first_matching_rule(rules).isNotNull() != F.col("truth")
        ).count()
        < 80
    )
    assert learn_rules(train_df.limit(300), ["other"], "bad") == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 2), Condition("x", False, 3))),
        Rule((Condition("x", True, 1),)),
    ]
    df = create_small_df(spark, [{"x": x} for x in (None, 1, 3, 4)], "x double")
    assert collect_sorted(df, "x", first_matching_rule(rules)) == [
        (None, None),
        (1, None),
        (3, "x > 2 AND x <= 3"),
        (4, "x > 1"),
    ]


def test_drop_handles_edge_case_labels_and_empty_inputs(spark):
    # Inject symbols into documents with ID >= 20 to make them low quality.
    rows = [
        (n, random_text(n, 60).replace(" ", " " if n < 20 else "### "))
        for n in range(30)
    ]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (None, random_text("x", 60)), (40, None)], clashing=True
    )
    label_rows = [
        *((n, int(n < 20)) for n in range(5, 28)),
        (5, 0),
        (6, None),
        (None, 0),
    ]
    filtered_df = drop_low_quality(docs_df, labels(spark, label_rows))
    assert filtered_df.columns == docs_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(n,) for n in (None, 0, *range(20))]
    assert drop_low_quality(docs_df, labels(spark, [])).count() == 32
    assert (
        drop_low_quality(make_documents_df(spark, []), labels(spark, [(1, 0)])).count()
        == 0
    )
