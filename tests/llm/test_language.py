import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from metricroll.cluster import create_small_df
from metricroll.llm import queries
from metricroll.llm.language import (
    bundle_ngram_vectors,
    count_ngrams,
    identify_language,
    fit_language_profiles,
    letter_vectors,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import make_documents_df, edge_case_rows, read_sample_rows

TRAINING_SAMPLES = [
    {
        "lang": "en",
        "text": "the weather is fine and the children are playing in the garden",
    },
    {"lang": "ru", "text": "погода хорошая и дети играют в саду"},
    {"lang": "zh", "text": "天气很好 孩子们在花园里玩"},
    {"lang": "xx", "text": "12 34"},
    {"lang": "xx", "text": None},
    {"lang": None, "text": "das Wetter ist schön"},
]


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(character, rotations):
        bits = np.unpackbits(letter_vectors(np.array([ord(character)]), 128))
        return np.roll(1 - 2 * bits.astype(int), 8 * rotations)

    def reference_vector(text):
        trigrams = Counter(zip(text, text[1:], text[2:]))
        return sum(
            round(4 * n**0.5)
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), n in trigrams.items()
        )

    texts = pa.array(["Banana, 12 É́!", "", "x"])
    vectors = bundle_ngram_vectors(*count_ngrams(texts, np.arange(3)), 3, 128)
    assert (
        np.array_equal(
            vectors[[0, 2]], [reference_vector(" banana é "), reference_vector(" x ")]
        )
        and not vectors[1].any()
    )


def test_identifies_multiple_scripts_using_full_text(spark):
    profiles = fit_language_profiles(
        create_small_df(spark, TRAINING_SAMPLES, "lang string, text string")
    )
    assert profiles.languages == ("en", "ru", "zh")
    text_with_russian_suffix = "the " + "- " * 100_000 + TRAINING_SAMPLES[1]["text"]
    texts = [
        "The CHILDREN play",
        "Дети в саду",
        "孩子们在玩",
        text_with_russian_suffix,
        "1 + 2 = ³",
        None,
    ]
    predictions_df = identify_language(
        make_documents_df(spark, enumerate(texts)), profiles
    )
    assert [
        row[1] for row in collect_sorted(predictions_df, "doc_id", "lang_pred")
    ] == ["en", "ru", "zh", "ru", "und", "und"]


def test_handles_edge_case_rows_and_tied_languages(spark):
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    profiles = fit_language_profiles(
        docs.withColumn("lang", F.explode(F.lit(["b", "a"])))
    )
    rows = identify_language(docs, profiles).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.record) == (
            "a" if has_letter else "und",
            "mine",
        ) and 0 <= row.score <= has_letter


def test_empty_table(spark):
    empty_df = make_documents_df(spark, []).withColumn("lang", F.lit("en"))
    profiles = fit_language_profiles(empty_df)
    assert collect_sorted(identify_language(empty_df, profiles)) == []
    assert collect_sorted(
        identify_language(make_documents_df(spark, [(1, "text")]), profiles)
    ) == [(1, "text", "und", 0.0)]
