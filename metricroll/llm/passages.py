"""Deduplicate passages across documents, keeping the earliest document's copy, with a count-min sketch prefilter.

1. Each block sketches its word windows. The merged sketch can only overestimate, so a window with a count of one is
   guaranteed to be unique, and most are.
2. Only the remaining windows are grouped exactly, by a 128-bit fingerprint. A block sends each of them once, with the
   smallest local document id that contains it, and is told whether another block has a smaller one.
3. Each block removes the words covered by its duplicate windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.cluster import checkpoint_df
from metricroll.llm.arrays import (
    TokenizedTexts,
    binary_array,
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from metricroll.llm.columns import document_key
from metricroll.llm.letters import ShardExchange, ShardQuery, answers
from metricroll.llm.sketch import BLOCK_BYTES, Blocks

_CLAIM = {"high": np.uint64, "low": np.uint64, "doc_ids": np.int64}
_REPORT = "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_LAST_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and repeats within a single document are kept. A passage is removed along with its trailing whitespace; all
    other characters are preserved.

    Returns every row with all its columns, and adds ``n_words`` (the input word count), ``n_removed``, and ``removed``
    (the passages as word indices from ``start`` inclusive to ``end`` exclusive). Null, empty and short texts are
    unchanged. Rows with the same id are not deduplicated against each other, so duplicate rows all get the same result,
    however many there are. Null ids sort last.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    report_schema = StructType.fromDDL(_REPORT)
    docs = docs.drop(*report_schema.names).withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    rows = _rename_columns_by_position(docs)
    blocks = Blocks.deal(rows, block_bytes)
    cleaned = (
        _clean_distinct_documents(rows, window, block_bytes)
        if blocks.is_lopsided
        else _clean_blocks(blocks, window)
    )
    return cleaned.select(*rows.columns, *report_schema.names).toDF(
        *docs.columns, *report_schema.names
    )


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping only the input columns and dropping rows that lost all words."""
    cleaned = remove_repeated_passages(
        _rename_columns_by_position(docs), window
    ).filter("n_removed = 0 OR n_removed < n_words")
    return cleaned.drop(*StructType.fromDDL(_REPORT).names).toDF(*docs.columns)


def _clean_distinct_documents(
    docs: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Clean each distinct (id, text) pair once, and join the result back to all input rows.

    This handles skew: duplicates are combined map-side, and skewed join partitions are split across tasks.
    """
    keyed = docs.withColumn("key", document_key())
    distinct = checkpoint_df(
        keyed.select("key", "doc_id", "text").dropDuplicates(["key"])
    )
    cleaned = checkpoint_df(
        _clean_blocks(Blocks.deal(distinct, block_bytes), window).drop("doc_id")
    )
    return keyed.drop("text").join(cleaned, "key", "left")


def _clean_blocks(blocks: Blocks, window: int) -> DataFrame:
    exchange = ShardExchange(
        ShardQuery(
            _CLAIM, _flag_duplicate_windows, _min_doc_ids, _propagate_duplicate_flags
        ),
        blocks.n_shards,
    )

    def extract_sketch_keys(block: pa.Table) -> np.ndarray:
        words = _tokenize_block(block)
        return window_hashes(words.hashes(), _window_starts(words, window), window)

    def build_requests(block: pa.Table, estimates: pa.Table) -> pa.Table:
        candidates = _CandidateWindows.of(
            block, _tokenize_block(block), window, answers(estimates)
        )
        high, low, doc_ids = (
            field[candidates.is_first]
            for field in (candidates.high, candidates.low, candidates.doc_ids)
        )
        return exchange.letters(block, high, high, low, doc_ids)

    def remove_duplicates(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = _tokenize_block(block)
        candidates = _CandidateWindows.of(
            block,
            words,
            window,
            answers(responses.filter(pc.invert(responses["is_verdict"]))),
        )
        group = np.cumsum(candidates.is_first) - 1
        is_remote_duplicate = answers(responses.filter(responses["is_verdict"])).astype(
            bool
        )[group]
        is_local_duplicate = (
            candidates.doc_ids > candidates.doc_ids[candidates.is_first][group]
        )
        return _remove_windows(
            block.drop_columns("block"),
            words,
            candidates.starts[is_remote_duplicate | is_local_duplicate],
            window,
        )

    estimates = blocks.estimate(extract_sketch_keys).repartition("block")
    duplicate_flags = exchange.replies(
        blocks.visit(estimates, build_requests, exchange.schema)
    )
    responses = estimates.withColumn("is_verdict", F.lit(False)).union(
        duplicate_flags.withColumn("is_verdict", F.lit(True))
    )
    schema = StructType(
        [*blocks.rows.drop("block").schema, *StructType.fromDDL(_REPORT)]
    )
    return blocks.visit(responses, remove_duplicates, schema)


def _rename_columns_by_position(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` by position, to avoid name collisions."""
    names = (name.lower() for name in docs.columns)
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(names)
        )
    )


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's potentially duplicated windows, sorted by fingerprint (``high``, ``low``) and then by document id."""

    starts: np.ndarray
    high: np.ndarray
    low: np.ndarray
    doc_ids: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(
        cls, block: pa.Table, words: TokenizedTexts, window: int, estimates: np.ndarray
    ) -> _CandidateWindows:
        starts = _window_starts(words, window)
        high = window_hashes(words.hashes(), starts, window)
        order = np.argsort(high)
        candidate_idx = order[estimates[np.cumsum(run_start_mask(high[order])) - 1] > 0]
        starts = starts[candidate_idx]
        high = high[candidate_idx]
        low = window_hashes(words.hashes(seed=2), starts, window)
        doc_ids = (
            block["doc_id"]
            .cast(pa.int64())
            .fill_null(_LAST_ID)
            .to_numpy()[segment_ids(words.counts)[starts]]
        )
        order = np.lexsort((doc_ids, low, high))
        return cls(
            starts[order],
            high[order],
            low[order],
            doc_ids[order],
            run_start_mask(high[order], low[order]),
        )


def _tokenize_block(block: pa.Table) -> TokenizedTexts:
    return TokenizedTexts.of(block["text"].fill_null(""))


def _window_starts(words: TokenizedTexts, window: int) -> np.ndarray:
    return concat_ranges(words.first[:-1], np.maximum(words.counts - window + 1, 0))


def _flag_duplicate_windows(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag each window whose fingerprint also occurs in a document with a smaller id."""
    order = np.lexsort((doc_ids, low, high))
    is_first = run_start_mask(high[order], low[order])
    doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
    return is_duplicate


def _min_doc_ids(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(doc_ids, starts)


def _propagate_duplicate_flags(
    beaten: np.ndarray, least_ids: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Propagate duplicate flags from pre-aggregated requests back to the original ones.

    A relay forwards only its smallest id per window. Larger ids are duplicates regardless of the result for that id.
    """
    return beaten | (doc_ids > least_ids)


def _remove_windows(
    table: pa.Table, words: TokenizedTexts, starts: np.ndarray, window: int
) -> pa.Table:
    """Merge overlapping or adjacent windows within each document into passages, and remove those from the texts."""
    starts = np.sort(starts)
    row = np.searchsorted(words.first, starts, "right") - 1
    is_passage_start = run_start_mask(row)
    is_passage_start[1:] |= np.diff(starts) > window
    row = row[is_passage_start]
    first = starts[is_passage_start]
    end = starts[np.roll(is_passage_start, -1)] + window
    passage_offsets = np.searchsorted(row, np.arange(len(table) + 1))

    first_byte = words.starts[first]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[end], words.offsets[row + 1]
        )
        - first_byte
    )
    remaining_bytes = np.delete(words.data, concat_ranges(first_byte, n_bytes))
    texts = binary_array(
        remaining_bytes, words.offsets - sizes_to_offsets(n_bytes)[passage_offsets]
    ).cast(table["text"].type)
    passages = pa.StructArray.from_arrays(
        [first - words.first[row], end - words.first[row]], ["start", "end"]
    )
    return (
        table.set_column(
            table.column_names.index("text"),
            "text",
            pc.if_else(table["text"].is_valid(), texts, None),
        )
        .append_column("n_words", [words.counts])
        .append_column(
            "n_removed", [np.diff(sizes_to_offsets(end - first)[passage_offsets])]
        )
        .append_column("removed", list_array(passages, passage_offsets))
    )
