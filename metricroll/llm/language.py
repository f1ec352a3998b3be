"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. An n-gram vector is the product of its letter vectors, each rotated by its
distance from the end. A text vector is the sum of its n-gram vectors, and a language prototype is the same sum over all
its training texts. Each text is assigned the language with the highest cosine similarity. Letter vectors are seeded by
code point, so any script is supported and the model stores only one vector per language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.llm.arrays import (
    decode_code_points,
    flatten_bytes,
    mix64,
    segment_ids,
    iter_text_slices,
)
from metricroll.llm.columns import text_or_empty, with_struct_fields

UNDETERMINED = "und"
# Each n-gram is packed into one integer, with 21 bits per code point.
NGRAM_SIZE = 3

_CODE_POINT_BITS = 21
_SEPARATOR = ord(" ")
_NGRAM_BATCH_SIZE = 256
_TEXT_BATCH_SIZE = 96
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with one prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest language and its cosine similarity for each text."""
        vectors = bundle_ngram_vectors(
            *count_ngrams(texts, np.arange(len(texts))),
            len(texts),
            self.prototypes.shape[1],
        )
        similarities = _normalize_rows(vectors) @ _normalize_rows(self.prototypes).T
        nearest = (
            similarities.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        )
        nearest[~vectors.any(axis=1)] = len(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED]).take(nearest)
        return pa.StructArray.from_arrays(
            [labels, similarities.max(axis=1, initial=0).round(9)],
            ["lang_pred", "score"],
        )


def fit_language_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang`` from all rows. Rows with a null language or no letters are ignored.

    N-grams are counted and bundled per language on the executors, so only the prototypes are collected to the driver.
    Increasing ``dimensions`` distinguishes more languages, at proportional cost.
    """
    if dimensions % 64 or not 0 < dimensions <= 1 << 20:
        raise ValueError(
            f"dimensions must be a multiple of 64 up to a million, got {dimensions}"
        )

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                languages = batch["lang"][row_slice].dictionary_encode()
                lang_ids, ngrams, counts = count_ngrams(
                    batch["text"][row_slice], languages.indices.to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(lang_ids),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    def bundle_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            arrays = (
                column.to_numpy()
                for column in (languages.indices, batch["gram"], batch["n"])
            )
            vectors = bundle_ngram_vectors(
                *arrays, len(languages.dictionary), dimensions
            )
            lang_ids, positions = np.indices(vectors.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_ids),
                    "place": positions,
                    "x": vectors.ravel(),
                }
            )

    labeled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts_df = labeled_df.mapInArrow(
        count_batch_ngrams, "lang string, gram long, n long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    partial_sums_df = counts_df.mapInArrow(
        bundle_batch_ngrams, "lang string, place long, x double"
    )
    prototypes_df = partial_sums_df.groupBy("lang", "place").agg(F.sum("x").alias("x"))
    table = prototypes_df.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )
    return LanguageProfiles(
        tuple(table["lang"].unique().to_pylist()),
        table["x"].to_numpy().reshape(-1, dimensions),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the predicted language of each full text, and ``score``, its cosine similarity from 0 to 1.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the profiles are empty. Ties are broken
    alphabetically. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, _SLICE_BYTES, _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [profiles.identify(texts[row_slice]) for row_slice in slices]
        )

    return with_struct_fields(docs, identify(text_or_empty()))


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and counts. Case and combining marks are ignored; other non-letters are separators."""
    data, offsets = flatten_bytes(texts)
    code_points, byte_offsets = decode_code_points(data)
    symbol_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.int32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_lookup[distinct_code_points] = [
        _normalize_character(chr(code_point)) for code_point in distinct_code_points
    ]

    # Pad each text with a separator on both sides, then collapse consecutive separators.
    bounds = np.searchsorted(byte_offsets, offsets)
    symbols = np.insert(
        symbol_lookup.take(code_points), np.repeat(bounds, 2)[1:-1], _SEPARATOR
    )
    text_ids = segment_ids(np.diff(bounds) + 2).astype(np.int32)[symbols != 0]
    symbols = symbols[symbols != 0]
    keep_mask = np.append(
        True,
        (symbols[1:] != _SEPARATOR)
        | (symbols[:-1] != _SEPARATOR)
        | (text_ids[1:] != text_ids[:-1]),
    )
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]

    n_ngrams = max(0, len(symbols) - NGRAM_SIZE + 1)
    ngrams = np.zeros(n_ngrams, np.int64)
    for pos in range(NGRAM_SIZE):
        ngrams <<= _CODE_POINT_BITS
        ngrams |= symbols[pos : pos + n_ngrams]
    within_text = text_ids[:n_ngrams] == text_ids[NGRAM_SIZE - 1 :]
    encoded_ngrams = pa.array(ngrams[within_text]).dictionary_encode()
    keys = (
        group_ids.astype(np.int64)[text_ids[:n_ngrams][within_text]] << 32
        | encoded_ngrams.indices.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, encoded_ngrams.dictionary.to_numpy()[keys & 0xFFFFFFFF], counts


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed random vector of each code point. A set bit represents -1 and a clear bit +1."""
    seeds = code_points.astype(np.int64)[:, None] << 16 | np.arange(
        1, dimensions // 64 + 1
    )
    return mix64(mix64(seeds)).astype("<u8").view(np.uint8)


def ngram_vectors(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed vector of each n-gram. Multiplication is an XOR, and each rotation shifts by one byte."""
    vectors = np.zeros((len(ngrams), dimensions // 8), np.uint8)
    for distance in range(NGRAM_SIZE):
        letters, inverse = np.unique(
            ngrams >> distance * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1,
            return_inverse=True,
        )
        vectors ^= np.roll(letter_vectors(letters, dimensions), distance, axis=1)[
            inverse
        ]
    return vectors


def bundle_ngram_vectors(
    group_ids: np.ndarray,
    ngrams: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of n-gram vectors for each group.

    N-grams are weighted by the square root of their count so the most frequent ones do not dominate. Weights are
    rounded to integers, which makes the result independent of summation order.
    """
    order = np.argsort(ngrams)
    distinct_ngrams, ngram_ids = np.unique(ngrams[order], return_inverse=True)
    group_ids = group_ids[order]
    weights = np.rint(4 * np.sqrt(counts[order]))
    negative_sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(distinct_ngrams), _NGRAM_BATCH_SIZE):
        packed = ngram_vectors(
            distinct_ngrams[start : start + _NGRAM_BATCH_SIZE], dimensions
        )
        bits = np.unpackbits(packed, axis=1).astype(np.float32)
        batch_slice = slice(
            *np.searchsorted(ngram_ids, [start, start + _NGRAM_BATCH_SIZE])
        )
        weight_matrix = np.zeros((n_groups, len(bits)), np.float32)
        weight_matrix[group_ids[batch_slice], ngram_ids[batch_slice] - start] = weights[
            batch_slice
        ]
        negative_sums += weight_matrix @ bits
    return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * negative_sums


def _normalize_character(character: str) -> int:
    """Return a character's normalized code point, or 0 for a combining mark, which is skipped."""
    if character.isalpha():
        return ord(character.lower()[0])
    return 0 if unicodedata.category(character).startswith("M") else _SEPARATOR


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
