"""Vectorized NumPy helpers for text within a task: size-bounded batching, word tokenization and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Byte class lookup table: 0 for ASCII whitespace, 1 for word bytes.
IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_WORD_BYTES = 16
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        stop = min(stop, start + max_rows) if max_rows else stop
        yield slice(start, stop)
        start = stop


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes and return the code points and their starting byte offsets."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero((data & 0xC0) != 0x80)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of ``keys`` differs from its previous element."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts. Word i is ``data[starts[i]:ends[i]]``; text t starts at word ``first[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, byte_classes: np.ndarray = IS_WORD_BYTE
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes of the same class. Class 0 bytes are delimiters."""
        data, offsets = flatten_bytes(texts)
        classes = byte_classes.take(data)
        is_boundary = np.append(run_start_mask(classes), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data,
            offsets,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """Compute a 64-bit hash of each whole word. Different seeds give independent hashes."""
        padded = np.concatenate([self.data, np.zeros(_SHORT_WORD_BYTES, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            mix64(sizes + (seed << 40))
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
        )
        tail_idx = np.flatnonzero(sizes > 8)
        tails = uint64_view[self.starts[tail_idx] + 8] & _LOW_BYTE_MASKS.take(
            sizes[tail_idx] - 8, mode="clip"
        )
        hashes[tail_idx] = mix64(hashes[tail_idx] ^ tails)
        long_word_idx = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
        spans = zip(
            self.starts[long_word_idx].tolist(), self.ends[long_word_idx].tolist()
        )
        view = padded.data
        hashes[long_word_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[a:b], seed) for a, b in spans), np.uint64
        )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of ``sizes`` words from each of ``starts``. Cost is independent of window size."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), base, np.uint64))

    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers(_ROLLING_HASH_BASE))]
    )
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts])
        * powers(pow(_ROLLING_HASH_BASE, -1, 1 << 64))[starts]
    )
