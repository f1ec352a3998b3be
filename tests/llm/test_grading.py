import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.llm import grading, queries
from metricroll.llm.grading import (
    grade_documents,
    extract_hashed_features,
    train_grader,
)
from metricroll.llm.ordinal import SparseRows, fit_ordinal, ordinal_loss
from metricroll.sources.tables import read_table
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_rows,
)


def make_grades_df(spark, pairs):
    return create_small_df(
        spark,
        [{"doc_id": doc_id, "grade": grade} for doc_id, grade in pairs],
        "doc_id long, grade double",
    )


def to_sparse_rows(matrix):
    n_rows, n_features = matrix.shape
    return SparseRows(
        np.full(n_rows, n_features),
        np.tile(np.arange(n_features), n_rows),
        matrix.ravel(),
    )


def test_predicts_grades_of_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    grades_df = read_table(spark, data_dir, "labels").withColumn(
        "grade", F.expr("quality * (2 - toxic)")
    )
    model = train_grader(docs, grades_df.filter("doc_id % 4 != 0"))
    held_out_df = grade_documents(
        docs.join(grades_df.filter("doc_id % 4 = 0"), "doc_id"), model, least_grade=2
    )
    low_quality, toxic, clean = collect_sorted(
        held_out_df.groupBy("grade").agg(
            F.avg("expected_grade"), F.avg(F.expr("int(kept)"))
        )
    )
    assert low_quality[1] < toxic[1] < clean[1]
    assert low_quality[2] < 0.1 and toxic[2] < 0.15 and clean[2] > 0.97


def test_query_grades_all_documents_and_keeps_clean_ones(spark, small_dir):
    kept_by_id = dict(
        collect_sorted(queries.document_grades(spark, small_dir), "doc_id", "kept")
    )
    assert len(kept_by_id) == len(read_sample_rows(small_dir, "documents", "doc_id"))
    labels = read_sample_rows(small_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == (quality == 1 and toxic == 0)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.95
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    loss_args = (
        to_sparse_rows(rng.normal(size=(50, 4))),
        rng.integers(0, 4, 50),
        4,
        0.3,
    )
    params = rng.normal(size=7)
    loss_diffs = [
        ordinal_loss(params + h, *loss_args)[0]
        - ordinal_loss(params - h, *loss_args)[0]
        for h in 1e-6 * np.eye(7)
    ]
    assert ordinal_loss(params, *loss_args)[1] == pytest.approx(
        np.array(loss_diffs) / 2e-6, rel=1e-5
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    ratings = 1 + np.searchsorted(
        [-2, 0, 0.5, 3], features @ [1, -2, 0] + rng.logistic(size=20_000)
    )
    model = fit_ordinal(to_sparse_rows(features), ratings, 3, penalty=0.01)
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [1, -2, 0, -2, 0, 0.5, 3], abs=0.1
    )
    assert model.probabilities(to_sparse_rows(features)).sum(axis=1) == pytest.approx(1)


def test_feature_extraction_does_not_truncate_long_texts():
    features = extract_hashed_features(
        pa.array(["a " * 500_000, "a " * 500_000 + "Last!!", ""])
    )
    assert np.diff(features.sizes).tolist() == [2, -3]


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    model = train_grader(
        docs,
        make_grades_df(
            spark,
            [(1, 0), (2, 0), (4, 5), (4, 5), (8, 5), (9, None), (None, 1), (77, 2)],
        ),
    )
    rows = grade_documents(docs, model, least_grade=5).collect()
    assert model.grades.tolist() == [0, 5] and len(rows) == len(edge_case_rows())
    for row in rows:
        assert row.expected_grade == pytest.approx(5 * row.tail_probability)
        assert row.kept == (row.tail_probability >= 0.5) and row.record == "mine"


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        grading,
        "fit_ordinal",
        lambda *args: sample_sizes.append(len(args[1])) or fit_ordinal(*args),
    )
    docs = make_documents_df(spark, [(n, random_text(n, 50)[:100]) for n in range(40)])
    grades_df = make_grades_df(spark, [(n, n % 3) for n in range(40)])
    train_grader(docs, grades_df, max_examples=7)
    train_grader(docs, grades_df, max_bytes=550)
    assert sample_sizes == [7, 5]


def test_handles_single_grade_empty_training_set_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "text")])
    empty_df = make_documents_df(spark, [])
    grades_df = make_grades_df(spark, [(1, 3)])
    assert collect_sorted(grade_documents(docs, train_grader(docs, grades_df), 4)) == [
        (1, "text", 3.0, 0.0, False)
    ]
    assert collect_sorted(
        grade_documents(docs, train_grader(empty_df, grades_df), 4)
    ) == [(1, "text", None, None, True)]
    assert (
        collect_sorted(grade_documents(empty_df, train_grader(docs, grades_df), 4))
        == []
    )
