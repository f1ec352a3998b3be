"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If a pair of adjacent bytes occurs in no vocabulary token, it can never be merged, so the text can be split between the
two bytes without changing the result. Combined with the pre-tokenizer boundaries, this yields short, highly repetitive
fragments. Each distinct fragment in a batch is merged once, independently, and the token ids are concatenated.
No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from metricroll.llm.arrays import (
    binary_array,
    decode_code_points,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from metricroll.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 1 << 21
# Fragments up to this size use the vectorized merge; longer ones are merged individually with a heap.
SHORT_FRAGMENT_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max
# One example of each character class in the pre-tokenizer regex: whitespace, letter, number and other.
_CLASS_EXAMPLES = "\na1!"
_SPACE = 0
# Contraction suffixes that the pre-tokenizer regex keeps attached to an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """Byte-level BPE codec that loads a ``tokenizers`` JSON file and produces the same ids as that library.

    The file is read on the driver and the codec is serialized with the tasks. Added tokens found in the text, such as
    ``<|endoftext|>``, map to their ids. No special tokens are inserted, and truncation and padding are not applied.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        self.byte_ids = np.array(
            [
                vocabulary[chr(code)]
                for code in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.int32,
        )

        self.inside_a_token = np.zeros(1 << 16, bool)
        self.inside_a_token[
            [
                a << 8 | b
                for token in id_to_bytes.values()
                for a, b in zip(token, token[1:])
            ]
        ] = True

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.merge_pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            "int64",
        )
        self.merge_results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {token_id: token for token, token_id in self.added.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        added_spans = np.array(
            list(self._added_tokens(data, offsets)), np.int64
        ).reshape(-1, 3)
        is_boundary = _pretokenize_boundaries(
            data, np.concatenate([offsets, added_spans[:, 0], added_spans[:, 1]])
        )
        is_boundary[1:-1] |= self.forced_cuts(data)
        is_boundary[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        boundaries = np.flatnonzero(is_boundary)

        fragments = binary_array(data, boundaries).dictionary_encode()
        ids, starts, sizes = self._merge_fragments(*flatten_bytes(fragments.dictionary))
        fragment_indices = fragments.indices.to_numpy()
        starts = starts[fragment_indices]
        sizes = sizes[fragment_indices]
        added_positions = np.searchsorted(boundaries, added_spans[:, 0])
        starts[added_positions], sizes[added_positions] = (
            len(ids) + np.arange(len(added_spans)),
            1,
        )
        ids = np.concatenate([ids, added_spans[:, 2].astype(np.int32)])
        return (
            ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.spellings) - 1
        data, offsets = flatten_bytes(
            self.spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        bounds = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        return pa.array(
            [
                str(data.data[a:b], "utf-8", "replace")
                for a, b in zip(bounds, bounds[1:])
            ],
            pa.string(),
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that occur in no vocabulary token."""
        return ~self.inside_a_token.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _added_tokens(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, id)`` for each added token in the texts, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        if self.added and pattern.search(data.data):
            for start, end in zip(offsets, offsets[1:]):
                for match in pattern.finditer(data.data, start, end):
                    yield *match.span(), self.added[bytes(match[0])]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merge_pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_fragments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each fragment within its own buffer slice. Return the id buffer, fragment starts and token counts."""
        ids = self.byte_ids.take(data)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        token_counts = lengths.copy()
        for indices, merged in self._merge_short(ids, starts, lengths):
            ids[starts[indices, None] + np.arange(merged.shape[1])] = merged
            token_counts[indices] = merged.shape[1]
        if len(long_indices := np.flatnonzero(lengths > SHORT_FRAGMENT_BYTES)):
            merge_ranks = dict(
                zip(self.merge_pairs.tolist(), range(len(self.merge_pairs)))
            )
            merge_results = self.merge_results.tolist()
            for index in long_indices:
                fragment_view = ids[offsets[index] : offsets[index + 1]]
                merged = _merge_long_fragment(
                    fragment_view.tolist(), merge_ranks, merge_results
                )
                fragment_view[: len(merged)], token_counts[index] = merged, len(merged)
        return ids, starts, token_counts

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of short fragments with a matrix of their final token ids.

        Equal-length fragments form a matrix. Each row applies its best merge, then moves to the next narrower matrix.
        """
        max_width = min(SHORT_FRAGMENT_BYTES, int(lengths.max(initial=1)))
        indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_indices, None] + np.arange(width)]
            indices = np.concatenate([indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_ranks != _NO_MERGE
            yield indices[~can_merge], tokens[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            indices = indices[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            tokens = tokens[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            tokens[rows, merge_pos] = self.merge_results[best_ranks[can_merge]]
            if width > 2:
                for pair_pos in (
                    np.maximum(merge_pos - 1, 0),
                    np.minimum(merge_pos, width - 3),
                ):
                    ranks[rows, pair_pos] = self._ranks(
                        tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
                    )
        yield indices, tokens


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, row by row. Null or empty text yields an empty array.

    ``and_decode`` also performs ``decode_ids`` in the same Python worker, which halves memory use.
    """

    @F.arrow_udf("ids array<int>, decoded string" if and_decode else "ids array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, SLICE_BYTES):
                fields = {"ids": list_array(*codec.encode(texts[row_slice]))}
                if and_decode:
                    fields["decoded"] = codec.decode(fields["ids"])
                yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(docs, encode(text_or_empty()))


def decode_ids(df: DataFrame, codec: BytePairCodec, batch_size: int = 512) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``. A null or empty array yields an empty string."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), batch_size):
                yield codec.decode(id_lists.slice(start, batch_size))

    return df.withColumn("decoded", decode("ids"))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks"
        )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes map to themselves; the rest use code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _character_class(character: str) -> int:
    """Classify a character by probing ``tokenizers``, since the set of letters depends on the Unicode version."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    class_matches = (
        len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
        for example in _CLASS_EXAMPLES
    )
    return list(class_matches).index(True)


def _pretokenize_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer splits the texts delimited by ``text_bounds``.

    Pre-tokens are runs of letters, numbers, whitespace or other characters. The last whitespace character before a run
    is split off and, if it is a space, prefixed to the run. A leading apostrophe keeps its contraction suffix.
    """
    code_points, byte_offsets = decode_code_points(data)
    class_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    for code_point in {
        *range(min(128, len(class_lookup))),
        *np.unique(code_points[code_points > 127]).tolist(),
    }:
        class_lookup[code_point] = _character_class(chr(code_point))
    classes = class_lookup.take(code_points)
    is_text_bound = np.zeros(len(code_points) + 1, bool)
    is_text_bound[np.searchsorted(byte_offsets, text_bounds)] = True

    is_boundary = is_text_bound.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    is_last_whitespace = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_bound[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_bound[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    byte_mask = np.zeros(len(data) + 1, bool)
    byte_mask[byte_offsets], byte_mask[-1] = is_boundary[:-1], True
    return byte_mask


def _merge_long_fragment(
    ids: list[int], merge_ranks: dict[int, int], merge_results: list[int]
) -> list[int]:
    """Merge one fragment in O(n log n), using a linked list of tokens and a heap of pairs by rank and position."""
    tombstone, end = -1, len(ids)
    ids.append(tombstone)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 2))

    def get_rank(pos: int) -> int | None:
        return (
            None
            if ids[pos] == tombstone
            else merge_ranks.get(ids[pos] << 32 | ids[next_pos[pos]])
        )

    heap = sorted(
        (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right] = merge_results[rank], tombstone
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for affected_pos in (prev_pos[pos], pos):
            if (rank := get_rank(affected_pos)) is not None:
                heapq.heappush(heap, (rank, affected_pos))
    return [token for token in ids if token != tombstone]
