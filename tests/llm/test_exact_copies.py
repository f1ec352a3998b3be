import hashlib
from collections import defaultdict

import pytest

from metricroll.llm import queries
from metricroll.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_sample_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in reversed(sort_rows(rows)):
        groups[ascii_lower(text)].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_query_matches_reference_dedup(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted(
        queries.exact_copy_groups(spark, medium_dir)
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("salts", [1, 3, 256])
def test_handles_edge_cases_duplicate_rows_and_skew(spark, salts):
    rows = (
        2 * edge_case_rows()
        + [(100 + n, "Hot" if n % 2 else "hOT") for n in range(300)]
        + [(999, "hot")] * 9
    )
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows, partitions=7, clashing=True), salts
    )
    assert collect_sorted(result_df, *COLUMNS, "digest") == reference_exact_dedup(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"text {n % 7}") for n in range(100)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, rows, partitions=5),
        salts=2,
        digest=lambda content: "same",
    )
    assert collect_sorted(result_df, *COLUMNS) == [
        row[:4] for row in reference_exact_dedup(rows)
    ]


def test_dedup_preserves_full_rows(spark):
    docs = make_documents_df(
        spark,
        [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (3, None), (0, "")],
        clashing=True,
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (2, "A"),
        (2, "b"),
        (3, None),
    ]


def test_dedup_partially_aggregates_before_single_text_shuffle(
    spark, small_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = final_plan(
        drop_exact_duplicates(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    _, text_exchange, _survivor_exchange = plan.split("Exchange hashpartitioning")
    assert "partial_first(text" in text_exchange


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
