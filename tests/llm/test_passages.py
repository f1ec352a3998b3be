import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from metricroll.llm import letters, passages, queries, sketch
from metricroll.llm.passages import drop_repeated_passages, remove_repeated_passages
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_sample_rows,
    split_words,
)


def reference_passage_dedup(rows, window):
    """Return the ID, word count, removed word count and remaining text of each document."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(" ".join(words[start : start + window]), rank)
    result = []
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank_by_ngram[" ".join(words[i : i + window])] < rank
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                " ".join(w for i, w in enumerate(words) if i not in removed_positions),
            )
        )
    return sort_rows(result)


def collect_dedup_results(cleaned_df):
    rows = collect_sorted(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*fields, " ".join(split_words(text))) for *fields, text in rows)


def small_vocabulary_rows():
    rng = random.Random(1)
    return [
        (
            n,
            " ".join(
                rng.choices(["a", "A", "b", "c", "é", "long" * 5], k=rng.randint(0, 40))
            ),
        )
        for n in range(300)
    ]


def test_query_matches_exact_ngram_index(spark, medium_dir):
    expected = reference_passage_dedup(
        read_sample_rows(medium_dir, "documents", "doc_id", "text"), 50
    )
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert (
        collect_sorted(queries.repeated_passages(spark, medium_dir)) == expected_hashed
    )


@pytest.mark.parametrize("window", [1, 50])
def test_edge_case_rows(spark, window):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, edge_case_rows(), clashing=True), window
    )
    assert collect_dedup_results(cleaned_df) == reference_passage_dedup(
        edge_case_rows(), window
    )


@pytest.mark.parametrize("counters_per_key", [sketch.COUNTERS_PER_KEY, 0.01])
def test_small_blocks_and_saturated_sketch_do_not_change_result(
    spark, monkeypatch, counters_per_key
):
    monkeypatch.setattr(sketch, "COUNTERS_PER_KEY", counters_per_key)
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, small_vocabulary_rows()), 6, block_bytes=2_000
    )
    assert collect_dedup_results(cleaned_df) == reference_passage_dedup(
        small_vocabulary_rows(), 6
    )


def test_multi_hop_shuffle_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(letters, "MOST_ADDRESSES", 2)
    rows = small_vocabulary_rows() + edge_case_rows()[:14]
    assert collect_dedup_results(
        remove_repeated_passages(make_documents_df(spark, rows), 6, block_bytes=1_000)
    ) == reference_passage_dedup(rows, 6)


def test_heavily_duplicated_row_is_processed_once(spark, watch_deals):
    partitionings = watch_deals(passages)
    rows = (
        small_vocabulary_rows()
        + edge_case_rows()[:14]
        + [
            small_vocabulary_rows()[200],
            (None, small_vocabulary_rows()[3][1]),
            (None, None),
        ]
        * 200
    )
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows, clashing=True), 6, block_bytes=4_000
    )
    assert collect_dedup_results(cleaned_df) == reference_passage_dedup(
        rows, 6
    ) and set(collect_sorted(cleaned_df, "key")) == {("mine",)}
    assert partitionings[-1].rows.count() == len(set(rows))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c x d e f"),
        (2, " p\n\na  b\tc q\nd e f\n"),
        (3, None),
        (4, "a b c d e f"),
    ]
    assert collect_sorted(
        remove_repeated_passages(make_documents_df(spark, rows), 3),
        "doc_id",
        "text",
        "removed",
    ) == [
        (1, "a b c x d e f", []),
        (2, " p\n\nq\n", [(1, 4), (5, 8)]),
        (3, None, []),
        (4, "", [(0, 6)]),
    ]


def test_drop_preserves_columns_and_removes_fully_duplicated_documents(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (2, "a b"), (3, "a b c"), (4, None)], clashing=True
    )
    deduped_df = drop_repeated_passages(docs_df, 2)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text", "n_words") == [
        (1, "a b", "mine"),
        (3, "c", "mine"),
        (4, None, "mine"),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_plan_has_single_file_scan_and_no_broadcast(spark, small_dir):
    plan = final_plan(queries.repeated_passages(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan


def test_count_min_sketch_never_underestimates_and_identifies_most_singletons():
    rng = np.random.default_rng(0)
    keys = np.concatenate(
        [rng.integers(0, 2**32, 50_000), rng.integers(0, 500, 5_000)]
    ).astype(np.uint32)
    counts = Counter(keys.tolist())
    exact = np.array([counts[key] for key in keys.tolist()])
    estimates = sketch.count_min(keys, np.ones(len(keys)))
    assert (estimates >= exact).all() and (estimates[exact == 1] == 1).mean() > 0.98
