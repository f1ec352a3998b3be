import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from metricroll.cluster import create_small_df
from metricroll.llm import letters, near_copies, queries, signature_tree
from metricroll.llm.components import connected_components, find_local_roots
from metricroll.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    sort_rows,
    random_text,
    read_sample_rows,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def reference_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def reference_near_duplicates(rows, shingle_size, threshold_percent):
    tokenized = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))))
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    components = reference_connected_components(len(rows), edges)
    degree = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (doc_id, len(shingle_sets[i]), degree[i], component_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def near_duplicate_rows():
    """Return a large near-duplicate cluster, a similarity chain, templated pages, and texts sharing only a passage."""
    base = random_text("base", 150)
    passage = random_text("passage", 90)
    chain = random_text("chain", 400).split()
    texts = [replace_random_words(base, seed, seed % 5) for seed in range(160)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 4)]
    texts += [f"{passage} {random_text(seed, seed % 14)}" for seed in range(70)]
    texts += [f"{random_text(f'before {seed}', 60)} {passage}" for seed in range(20)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_all_pairs_reference(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    assert collect_sorted(
        queries.near_copy_groups(spark, medium_dir), *COLUMNS
    ) == reference_near_duplicates(rows, 3, 90)


@pytest.mark.parametrize(
    ("width", "percent", "most_addresses"), [(3, 90, 4096), (5, 80, 4096), (5, 80, 2)]
)
def test_finds_all_edges_across_small_blocks_and_tiles(
    spark, monkeypatch, width, percent, most_addresses
):
    monkeypatch.setattr(letters, "MOST_ADDRESSES", most_addresses)
    rows = near_duplicate_rows()
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        width,
        percent / 100,
        block_bytes=8_000,
        tile_shingles=2_000,
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_near_duplicates(
        rows, width, percent
    )


def test_disabling_link_counts_preserves_components(spark):
    result_df = find_near_duplicates(
        make_documents_df(spark, near_duplicate_rows()),
        3,
        0.9,
        count_links=False,
        tile_shingles=500,
    )
    expected = [
        (doc_id, n_shingles, component_id)
        for doc_id, n_shingles, _, component_id in reference_near_duplicates(
            near_duplicate_rows(), 3, 90
        )
    ]
    assert collect_sorted(result_df.drop("text_hash")) == expected


def test_large_component_skips_most_tile_comparisons(spark, monkeypatch):
    comparison_counts = []
    compare_tiles = near_copies._hold_meetings
    monkeypatch.setattr(
        near_copies,
        "_hold_meetings",
        lambda *args: comparison_counts.append(args[1].count()) or compare_tiles(*args),
    )
    base = random_text("base", 400).split()
    rows = [
        (n, " ".join([*base[: 3 * n], f"own{n}", *base[3 * n + 1 :]]))
        for n in range(120)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), count_links=False, tile_shingles=1
    )
    assert set(collect_sorted(result_df, "component_id")) == {(0,)}
    assert comparison_counts[0] < 120 * 119 / 10 and comparison_counts[1] == 0


def test_edge_case_rows_and_inclusive_similarity_threshold(spark):
    words = random_text("tie", 12).split()
    rows = [
        *edge_case_rows(),
        (20, " ".join(words)),
        (21, " ".join(words[:-1])),
        (22, " ".join(words[:-2])),
    ]
    actual = collect_sorted(
        find_near_duplicates(make_documents_df(spark, rows, clashing=True), 3, 0.9),
        *COLUMNS,
    )
    assert actual == reference_near_duplicates(rows, 3, 90)
    assert {(21, 9, 1, 20), (22, 8, 0, 22)} <= set(actual)


def test_heavily_duplicated_row_is_compared_once(spark, watch_deals):
    partitionings = watch_deals(near_copies)
    text = random_text("repeated", 100)
    rows = [(30, text), (None, random_text("alone", 20)), (None, None)] * 150 + [
        (29, replace_random_words(text, 1, 1)),
        *edge_case_rows()[:14],
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), 3, 0.9, block_bytes=4_000
    )
    assert collect_sorted(result_df, *COLUMNS) == reference_near_duplicates(rows, 3, 90)
    assert partitionings[-1].rows.count() == len(set(rows))


def test_drop_keeps_one_complete_row_per_component(spark):
    text = random_text("kept", 100)
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (3, text),
            (5, replace_random_words(text, 1, 1)),
            (7, None),
            (8, ""),
        ],
        clashing=True,
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text", "document") == [
        (3, text, "mine"),
        (7, None, "mine"),
        (8, "", "mine"),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_signature_tree_finds_similar_pairs_and_prunes_most_candidates(monkeypatch):
    rng = np.random.default_rng(0)
    token_sets = [
        set(rng.choice(40, 36, replace=False) + 40 * (set_id // 8))
        for set_id in range(512)
    ]
    set_ids, bits = np.array(
        [(set_id, bit) for set_id, tokens in enumerate(token_sets) for bit in tokens]
    ).T
    comparison_counts = []
    may_be_similar = signature_tree._may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "_may_be_similar",
        lambda *args: comparison_counts.append(len(args[1])) or may_be_similar(*args),
    )
    tree = signature_tree.build_leaves(set_ids, bits, np.full(512, 36), bits.max() + 1)
    similar_pairs = set(
        zip(*signature_tree.find_similar_pairs(tree, None, Fraction(5, 6)))
    )
    assert similar_pairs == {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if 6 * len(a & b) >= 5 * len(a | b)
    }
    assert similar_pairs and sum(comparison_counts) < 512 * 511 / 2 / 20


def test_connected_components_of_path_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(24)]
        + [(99, n) for n in range(30, 99)]
        + [(100, 101), (101, 100)]
    )
    components = reference_connected_components(102, edges)
    assert find_local_roots(102, *np.array(edges).T).tolist() == [
        min(component) for component in components
    ]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    labels = dict(collect_sorted(connected_components(edges_df), "node", "label"))
    assert len(labels) == 97 and len(set(labels.values())) == 3
    assert all(label in components[node] for node, label in labels.items())
