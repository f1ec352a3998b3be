import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from metricroll.llm import queries
from metricroll.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sort_rows,
    read_sample_rows,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_pieces(rows, tokenizer, capacity):
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        pieces += [
            (doc_id, n, start, end - start, zlib.crc32(token_ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    return sort_rows(pieces)


def sequence_lengths(packed_df, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_query_packs_all_tokens_with_near_optimal_utilization(
    spark, library, medium_dir
):
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted(packed_df, *PIECE_COLUMNS) == reference_pieces(
        read_sample_rows(medium_dir, "documents", "doc_id", "text"), library, 2048
    )
    lengths = sequence_lengths(packed_df, 2048)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 2048)


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_best_fit_matches_linear_search_of_open_sequences(lengths, max_open):
    packer, open_capacities, n_sequences = BestFitPacker(20, max_open), [], 0
    for length in lengths:
        remaining = min(
            (capacity for capacity in open_capacities if capacity >= length), default=20
        )
        if remaining < 20:
            open_capacities.remove(remaining)
        n_sequences += remaining == 20
        if remaining > length:
            open_capacities = [
                *sorted(open_capacities)[len(open_capacities) == max_open :],
                remaining - length,
            ]
        assert packer.place(length)[1] == 20 - remaining
        assert (packer.n_open, packer.n_sequences) == (
            len(open_capacities),
            n_sequences,
        ) and packer.n_open <= max_open


def test_packing_edge_case_rows_in_many_shards_is_independent_of_partitioning(
    spark, codec, library
):
    rows = [*edge_case_rows(), *((100 + n, " a" * n) for n in (62, 63, 64, 127, 128))]
    single_partition_df, multi_partition_df = (
        pack_documents(
            make_documents_df(spark, rows, n_partitions, clashing=True),
            codec,
            64,
            max_open=4,
            lane_pieces=500,
        )
        for n_partitions in (1, 5)
    )
    assert collect_sorted(single_partition_df, *PIECE_COLUMNS) == reference_pieces(
        rows, library, 64
    )
    assert sequence_lengths(single_partition_df, 64) and collect_sorted(
        single_partition_df
    ) == collect_sorted(multi_partition_df)


def test_heavily_duplicated_row_does_not_skew_shards(spark, codec, library):
    rows = [(1, "the same again")] * 600 + [
        (n, "word " * (n % 9)) for n in range(2, 400)
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), codec, 64, lane_pieces=100
    )
    assert collect_sorted(packed_df, *PIECE_COLUMNS) == reference_pieces(
        rows, library, 64
    ) and sequence_lengths(packed_df, 64)
    assert (
        max(
            Counter(
                sequence_id >> 32
                for (sequence_id,) in collect_sorted(packed_df, "sequence_id")
            ).values()
        )
        < 150
    )


def test_assembled_sequences_concatenate_piece_token_ids(spark, codec, library):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "one"), (2, "two words"), (3, "a b c d")]),
        codec,
        5,
        end_id=50_256,
    )
    sequences = collect_sorted(
        assemble_sequences(packed_df), "doc_ids", "lengths", "ids"
    )
    assert [
        (*row[:2], library.decode(np.frombuffer(row[2], "<u4"), False))
        for row in sequences
    ] == [
        ([2, 1], [3, 2], "two words<|endoftext|>one<|endoftext|>"),
        ([3], [5], "a b c d<|endoftext|>"),
    ]


def test_empty_table(spark, codec):
    assert pack_documents(make_documents_df(spark, []), codec).count() == 0
