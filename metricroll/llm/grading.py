"""A document quality classifier that uses ordinal regression on hashed text features.

Features are extracted on the executors. The model is fitted on a bounded sample of the rated documents and then scores
every document in a single pass, without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.llm.arrays import (
    IS_WORD_BYTE,
    TokenizedTexts,
    list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    iter_text_slices,
)
from metricroll.llm.columns import document_key, text_or_empty, with_struct_fields
from metricroll.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

FEATURE_BITS = 20
# Token prefixes of these lengths are features alongside the full token, so inflections of a word share features.
STEM_BYTES = (4, 6)
# Counts are smoothed with this many average documents; a feature must still double the odds at some grade threshold.
PRIOR_DOCUMENTS = 10
LEAST_ODDS_RATIO = 2

_SLICE_BYTES = 1 << 21
# Runs of punctuation are separate tokens.
_TOKEN_BYTES = IS_WORD_BYTE + np.isin(np.arange(256), list(string.punctuation.encode()))


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return log-scaled counts of each text's lowercased tokens and stems, plus a length and repetitiveness feature.

    Values are normalized by only the fourth root of the feature count, so a few informative words matter in long texts.
    """
    tokens = TokenizedTexts.of(pc.ascii_lower(texts), _TOKEN_BYTES)
    text_keys = segment_ids(tokens.counts) << FEATURE_BITS
    keys = [text_keys | _feature_index(tokens.hashes())]
    for size in STEM_BYTES:
        has_stem = tokens.ends - tokens.starts > size
        stems = replace(
            tokens, starts=tokens.starts[has_stem], ends=tokens.starts[has_stem] + size
        )
        keys.append(text_keys[has_stem] | _feature_index(stems.hashes(seed=2)))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    n_distinct = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))

    length_bucket = np.log2(tokens.counts + 1).astype(np.int64) // 2 + 1
    stats_feature = _feature_index(
        mix64(length_bucket << 8 | 6 * n_distinct // (tokens.counts + 1))
    )
    columns = np.insert(
        keys & (1 << FEATURE_BITS) - 1, n_distinct.cumsum(), stats_feature
    )
    values = np.insert(
        (1 + np.log(counts)) / np.repeat(n_distinct**0.25, n_distinct),
        n_distinct.cumsum(),
        1,
    )
    return SparseRows(
        n_distinct + 1, columns.astype(np.int32), values.astype(np.float32)
    )


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    penalty: float = 0.03,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which map ``doc_id`` to a numeric ``grade`` (higher is better).

    Ratings with nulls or no matching document are ignored. A document may have several ratings, and each one counts.

    Args:
        max_examples, max_bytes: limits on the training sample, in ratings and bytes of text. Ratings are sampled in
            hash order, so training is deterministic. The sample has at least one text, and texts are never truncated.
        penalty: the L2 regularization strength.
    """
    texts_df = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sizes_df = texts_df.select(
        "key", "key.doc_id", F.octet_length("text").alias("n_bytes")
    ).distinct()
    rated_df = sizes_df.join(
        ratings.select("doc_id", F.col("grade").cast("double")).dropna(), "doc_id"
    )
    sample = rated_df.orderBy(F.xxhash64("key", "grade")).limit(max_examples).toArrow()
    sample = sample[
        : max(
            1,
            sum(
                total <= max_bytes
                for total in accumulate(sample["n_bytes"].to_pylist())
            ),
        )
    ]
    if not len(sample):
        return OrdinalModel(np.empty(0), np.empty(0), np.empty(0))

    @F.arrow_udf("columns array<int>, values array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow(extract_hashed_features(texts[row_slice]))
                for row_slice in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    # Safe to broadcast: at most max_examples rows.
    labels_df = (
        docs.sparkSession.createDataFrame(sample)
        .groupBy("key")
        .agg(F.collect_list("grade").alias("grades"))
    )
    examples_df = (
        texts_df.join(F.broadcast(labels_df), "key")
        .dropDuplicates(["key"])
        .withColumn("x", featurize("text"))
    )
    table = examples_df.select(
        "key.*", "x.*", F.explode("grades").alias("grade")
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "grade")]
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(
        pc.list_value_length(table["columns"]).to_numpy(), columns, values
    )
    grades = table["grade"].to_numpy()
    scales = _log_odds_weights(features, grades)
    model = fit_ordinal(features.scaled(scales), grades, len(scales), penalty)
    return replace(model, weights=(model.weights * scales).astype(np.float32))


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``least_grade`` or higher) and ``kept``.

    A row is kept if its tail probability is at least ``min_probability``. Rows are scored on their full text, with null
    treated as empty. A model trained on no ratings returns null for both scores and keeps every row. A model trained on
    a single grade predicts that grade for every row.
    """
    if not len(model.grades):
        null_score = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": F.lit(True),
            }
        )

    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, _SLICE_BYTES)
        probs = np.concatenate(
            [
                model.probabilities(extract_hashed_features(texts[row_slice]))
                for row_slice in slices
            ]
        )
        tail_probs = probs[:, model.grades >= least_grade].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [probs @ model.grades, tail_probs], ["expected_grade", "tail_probability"]
        )

    return with_struct_fields(docs, predict(text_or_empty())).withColumn(
        "kept", F.col("tail_probability") >= min_probability
    )


def _log_odds_weights(features: SparseRows, grades: np.ndarray) -> np.ndarray:
    """Return each feature's largest absolute log odds ratio across thresholds, in excess of ``log(LEAST_ODDS_RATIO)``.

    Features are scaled by these weights before fitting (Wang and Manning, 2012). The many uninformative features get
    zero weight, so the model cannot use them to overfit the sample.
    """
    n_features = 1 << FEATURE_BITS
    doc_freq = np.bincount(features.columns, minlength=n_features)
    max_log_odds = np.zeros(n_features)
    for grade in np.unique(grades)[1:]:
        pos_rate = np.mean(grades >= grade)
        pos_freq = np.bincount(
            features.columns[np.repeat(grades >= grade, features.sizes)],
            minlength=n_features,
        )
        ratio = (pos_freq / pos_rate + PRIOR_DOCUMENTS) / (
            (doc_freq - pos_freq) / (1 - pos_rate) + PRIOR_DOCUMENTS
        )
        max_log_odds = np.maximum(max_log_odds, np.abs(np.log(ratio)))
    return np.maximum(max_log_odds - np.log(LEAST_ODDS_RATIO), 0).astype(np.float32)


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).view(np.int64)


def _to_arrow(features: SparseRows) -> pa.Array:
    lists = [
        list_array(entries, sizes_to_offsets(features.sizes))
        for entries in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])
