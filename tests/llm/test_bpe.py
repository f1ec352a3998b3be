import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricroll.cluster import create_small_df
from metricroll.llm import queries
from metricroll.llm.arrays import list_array
from metricroll.llm.bpe import BytePairCodec, decode_ids, encode_texts, tokenizer_path
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"astdm'' 1½é漢😀!.\0\n\t\r\x0b\x1c\x85\xa0　​́",
    "  ",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(codec, tokenizer, texts):
    id_lists = list_array(*codec.encode(pa.array(texts, pa.string())))
    assert id_lists.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]
    assert codec.decode(id_lists).to_pylist() == texts


def test_query_matches_reference_tokenizer(spark, library, medium_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(library.decode(ids, False)),
            )
        )
    assert collect_sorted(queries.token_round_trip(spark, medium_dir)) == sorted(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=30),
        max_size=8,
    )
)
def test_encoding_arbitrary_texts_matches_reference(codec, library, texts):
    assert_encoding_matches_reference(codec, library, texts)


def test_encodes_long_fragments_and_added_tokens_at_text_boundaries(codec, library):
    long_word = "".join(random.Random(0).choices("acgt", k=5_000))
    runs = [char * size for char in "a =é" for size in (47, 48, 49, 1_001)]
    assert_encoding_matches_reference(
        codec,
        library,
        [long_word, *runs, "<|endof", "text|>", " <|endoftext|><|endoftext|>'s"],
    )


def test_recent_unicode_character_classes_match_reference(codec, library):
    assert_encoding_matches_reference(
        codec,
        library,
        [
            f"{chr(code_point)}'s"
            for code_point in (0x88F, 0x1C89, 0x10D40, 0x2EBF0, 0x323B0)
        ],
    )


def test_no_token_spans_a_forced_boundary(codec, library):
    text = "qzxjvkwq 漢字かな Überraschung"
    boundaries = (
        np.flatnonzero(codec.forced_cuts(np.frombuffer(text.encode(), np.uint8))) + 1
    )
    token_ends = np.cumsum(
        [
            len(codec.spellings[token_id].as_py())
            for token_id in reference_token_ids(library, text)
        ]
    )
    assert len(boundaries) > 2 and set(boundaries) <= set(token_ends)


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_400)]) for _ in range(n % 9)]
        for n in range(500)
    ]
    rows = [
        {"n": n, "ids": ids} for n, ids in enumerate([*id_lists, None, [None, 64, -5]])
    ]
    decoded_df = decode_ids(
        create_small_df(spark, rows, "n long, ids array<int>"), codec
    )
    assert [text for _, text in collect_sorted(decoded_df, "n", "decoded")] == [
        *library.decode_batch(id_lists, False),
        "",
        "a",
    ]


def test_encodes_edge_case_rows(spark, codec, library):
    encoded_df = encode_texts(
        make_documents_df(spark, edge_case_rows(), clashing=True), codec
    )
    expected = sort_rows(
        (doc_id, reference_token_ids(library, text), "mine")
        for doc_id, text in edge_case_rows()
    )
    assert collect_sorted(encoded_df, "doc_id", "ids", "key") == expected


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert collect_sorted(decode_ids(encode_texts(docs, codec), codec), "decoded") == [
        ("a�b",)
    ]


def test_empty_table(spark, codec):
    assert (
        collect_sorted(
            decode_ids(encode_texts(make_documents_df(spark, []), codec), codec)
        )
        == []
    )


def test_each_text_is_encoded_once(spark, small_dir):
    assert final_plan(queries.token_round_trip(spark, small_dir)).count("encode(") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_path("word_bpe_49k.json"))
