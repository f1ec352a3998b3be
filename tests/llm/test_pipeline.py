import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metricroll.sources.tables import read_table
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    sort_rows,
    random_text,
    split_words,
)
from tests.llm.test_exact_copies import reference_exact_dedup
from tests.llm.test_near_copies import reference_near_duplicates
from tests.llm.test_packing import PIECE_COLUMNS, reference_pieces, sequence_lengths
from tests.llm.test_passages import reference_passage_dedup


@pytest.fixture
def stages(spark, tmp_path):
    """Provide a pipeline runner that returns the input followed by each stage's materialized output."""

    def run_stages(docs_df, data_dir):
        stage_dfs = [docs_df]
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{tmp_path}/{name}")
            stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
        assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
        return stage_dfs

    return run_stages


def test_each_stage_matches_brute_force_reference(spark, library, medium_dir, stages):
    *stage_dfs, packed_df = stages(
        read_table(spark, medium_dir, "documents"), medium_dir
    )
    _, filtered, exact_deduped, near_deduped, cleaned = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs
    )
    labeled_df = stage_dfs[1].join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert set(collect_sorted(labeled_df, "quality")) == {(1,)}
    assert [row[0] for row in exact_deduped] == [
        row[0] for row in reference_exact_dedup(filtered) if row[3]
    ]
    assert [row[0] for row in near_deduped] == [
        row[0]
        for row in reference_near_duplicates(exact_deduped, 5, 80)
        if row[0] == row[3]
    ]
    assert (
        set(near_deduped) < set(exact_deduped) < set(filtered)
        and cleaned != near_deduped
    )
    expected = [
        (doc_id, text)
        for doc_id, _, _, text in reference_passage_dedup(near_deduped, 50)
        if text
    ]
    assert [
        (doc_id, " ".join(split_words(text))) for doc_id, text in cleaned
    ] == expected
    assert stage_dfs[-1].filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert collect_sorted(packed_df, *PIECE_COLUMNS) == reference_pieces(
        cleaned, library, 2048
    ) and sequence_lengths(packed_df, 2048)


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, library, small_dir, tmp_path
):
    first, second, unique_text, passage = (random_text(seed, 200) for seed in range(4))
    texts = [
        first,
        first.upper(),
        second,
        replace_random_words(second, 0, 2),
        "too short",
        "again " * 99,
    ]
    texts += [passage, f"{unique_text} {passage}"]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_table(spark, small_dir, "labels").limit(0).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_rows = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    decoded = [
        (doc_id, library.decode(np.frombuffer(token_ids, "<u4")[:-1]))
        for doc_id, token_ids in packed_rows
    ]
    assert decoded == [
        (1, first.upper()),
        (2, second),
        (6, passage),
        (7, f"{unique_text} "),
    ]


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, small_dir, stages
):
    *_, cleaned_df, packed_df = stages(
        make_documents_df(spark, edge_case_rows(), clashing=True), small_dir
    )
    assert sort_rows(
        (doc_id, len(split_words(text)))
        for doc_id, text in collect_sorted(cleaned_df, "doc_id", "text")
    ) == [
        (None, 60),
        (4, 70),
        (4, 80),
        (8, 30_000),
    ]
    assert {
        value
        for row in collect_sorted(cleaned_df.drop("doc_id", "text"))
        for value in row
    } == {"mine"}
    assert sequence_lengths(packed_df, 2048)


def test_empty_input_produces_empty_output(spark, small_dir, stages):
    assert stages(make_documents_df(spark, []), small_dir)[-1].isEmpty()
