"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

A document is split only if it is longer than a sequence. Chunks are hash-partitioned into buckets (``lane``) of bounded
size. Each bucket is packed independently, in an order that depends only on its chunks, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.cluster import checkpoint_df, parallelism
from metricroll.llm.arrays import (
    binary_array,
    segment_ids,
    concat_ranges,
    iter_text_slices,
)
from metricroll.llm.bpe import SLICE_BYTES, BytePairCodec
from metricroll.llm.columns import text_or_empty, compute_weight_stats

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class BestFitPacker:
    """Places chunks one at a time, each in the open sequence where it leaves the least free space.

    At most ``max_open`` sequences are open; at that limit, opening another permanently closes the fullest. Bit n of
    ``rooms`` is set while some open sequence has exactly n free slots, so both lookups are a single bit scan.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity = capacity
        self.max_open = max_open
        self.rooms = 0
        self.with_room: dict[int, list[int]] = {}
        self.n_open = 0
        self.n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk of 1 to ``capacity`` tokens, and return its zero-based sequence index and its offset."""
        if free_space := self._least_room(length):
            sequence = self._take(free_space)
        else:
            sequence = self.n_sequences
            free_space = self.capacity
            self.n_sequences += 1
        if remaining := free_space - length:
            if self.n_open == self.max_open:
                self._take(self._least_room(1))
            self.with_room.setdefault(remaining, []).append(sequence)
            self.rooms |= 1 << remaining
            self.n_open += 1
        return sequence, self.capacity - free_space

    def _least_room(self, min_space: int) -> int:
        """Return the smallest free space of at least ``min_space`` among the open sequences, or 0 if there is none."""
        fit_mask = self.rooms >> min_space
        return fit_mask and min_space + (fit_mask & -fit_mask).bit_length() - 1

    def _take(self, free_space: int) -> int:
        sequence = self.with_room[free_space].pop()
        if not self.with_room[free_space]:
            self.rooms ^= 1 << free_space
        self.n_open -= 1
        return sequence


def chunk_documents(
    docs: DataFrame, codec: BytePairCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    The first chunk may be shorter. Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` within the
    document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, offsets = codec.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                n_chunks = -(-sizes // capacity)
                doc_idx = segment_ids(n_chunks)
                chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
                end = sizes[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
                length = np.minimum(end, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": binary_array(ids, np.append(0, length.cumsum())).cast(
                            pa.binary()
                        ),
                    }
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = 2048,
    end_id: int = 0,
    max_open: int = 4096,
    lane_pieces: int = 32_768,
    with_ids: bool = True,
) -> DataFrame:
    """Pack the chunks from ``chunk_documents`` contiguously, adding ``ids_crc32``, ``sequence_id`` and ``offset``.

    A null or empty text produces one chunk containing only ``end_id``. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored.

    Args:
        max_open: the maximum number of open sequences per bucket. Chunks are processed in batches of this size, each
            sorted longest first, so short chunks fill the gaps left by long ones before those sequences are closed.
        lane_pieces: the maximum expected number of chunks per bucket. Each bucket leaves about one sequence unfilled.
        with_ids: whether to return the token ids. Without them, only a few numbers per chunk are shuffled.
    """
    if min(capacity, max_open, lane_pieces) < 1:
        raise ValueError("capacity, max_open and lane_pieces must be at least 1")
    # A token is at least one byte, which bounds the chunk count without tokenizing twice.
    max_chunks, duplicate_weight = compute_weight_stats(
        docs, F.floor(F.octet_length(text_or_empty()) / capacity) + 1
    )
    chunks = chunk_documents(docs, codec, capacity, end_id).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    key_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    token_cols = ["ids"] if with_ids else []
    chunks = chunks.select(*key_cols, *token_cols)
    schema = (
        StructType(chunks.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
        .toNullable()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, packer = None, None
        for batch in batches:
            sequences, offsets = np.empty((2, len(batch)), np.int64)
            for row, (bucket, length) in enumerate(
                zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            ):
                if bucket != current_bucket:
                    current_bucket = bucket
                    packer = BestFitPacker(capacity, max_open)
                sequence, offsets[row] = packer.place(length)
                sequences[row] = bucket << 32 | sequence
            yield pa.record_batch(
                [*batch.drop_columns("lane").columns, sequences, offsets], schema.names
            )

    n_buckets = max_chunks // lane_pieces + 1
    chunk_hash = F.xxhash64(*key_cols)
    n_partitions = min(n_buckets, parallelism(docs.sparkSession))
    if duplicate_weight > lane_pieces:
        # Identical chunks would skew one bucket. Salt them with a unique id, checkpointed so that it stays stable.
        chunks = checkpoint_df(
            chunks.withColumn("serial", F.monotonically_increasing_id())
        )
        chunk_hash = F.xxhash64("serial")
    batch_id = F.pmod(
        F.hash(chunk_hash), F.lit(max_chunks // n_buckets // max_open + 1)
    )
    sorted_chunks = (
        chunks.withColumn("lane", F.pmod(chunk_hash, F.lit(n_buckets)))
        .repartitionById(n_partitions, (F.col("lane") % n_partitions).cast("int"))
        .sortWithinPartitions("lane", batch_id, F.desc("length"), chunk_hash)
        .drop("serial")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        *key_cols, "sequence_id", "offset", *token_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    columns = [
        ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return packed.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)
