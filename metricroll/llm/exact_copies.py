"""Exact deduplication with salted aggregation to handle skew.

Identical texts are grouped in three stages: within each batch of a task, by digest and salt, and finally across salts.
Even a text that makes up a third of the corpus therefore reaches its final task only once per salt. Every stage groups
by the full text; the digest is only used for partitioning, so hash collisions never merge different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.llm.arrays import list_array, sizes_to_offsets, iter_text_slices
from metricroll.llm.columns import document_key, filter_documents_by_key, text_or_empty

SLICE_BYTES = 1 << 24

_LOCAL_GROUPS_SCHEMA = "digest string, content string, members array<struct<doc_id: long, text_hash: long>>"


def sha256_hex(content: bytes) -> str:
    """Return the SHA-256 hex digest used to partition and report texts."""
    return hashlib.sha256(content).hexdigest()


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Callable[[bytes], str] = sha256_hex
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``, and the ``digest``
    of the lowercased text. Null text is treated as empty, and null ids rank lowest. Duplicate rows are all counted,
    and exactly one row per group is kept even if its id is repeated. Other columns are ignored.
    """

    def group_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                texts = pc.ascii_lower(batch["text"][row_slice]).dictionary_encode()
                group_ids = texts.indices.to_numpy()
                members = list_array(
                    batch["member"][row_slice].take(np.argsort(group_ids)),
                    sizes_to_offsets(np.bincount(group_ids)),
                )
                digests = pa.array(
                    [digest(text.as_buffer()) for text in texts.dictionary],
                    texts.dictionary.type,
                )
                yield pa.record_batch(
                    {"digest": digests, "content": texts.dictionary, "members": members}
                )

    # Derive the salt from the partition id so a retried task routes each row the same way, regardless of batching.
    local_groups_df = (
        docs.select(document_key().alias("member"), text_or_empty().alias("text"))
        .mapInArrow(group_locally, _LOCAL_GROUPS_SCHEMA)
        .withColumns(
            {
                "members": F.sort_array("members", asc=False),
                "salt": F.spark_partition_id() % salts,
            }
        )
    )
    resolved_df = _merge_across_salts(_merge_within_salts(local_groups_df))
    members_df = resolved_df.select(
        "*", F.posexplode("members").alias("place", "member")
    )
    is_kept = F.col("verdict.wins") & F.col("leads") & (F.col("place") == 0)
    return members_df.select(
        "member.*",
        "verdict.keep_id",
        "verdict.group_size",
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged."""
    return filter_documents_by_key(
        docs,
        checkpoint_df(
            find_exact_duplicates(docs).filter("kept").select("doc_id", "text_hash")
        ),
    )


def _merge_within_salts(local_groups_df: DataFrame) -> DataFrame:
    """Convert local groups to member rows without text, plus one representative row with the text per salted group."""
    rank_window = Window.partitionBy("digest", "salt", "content").orderBy(
        F.col("members")[0].desc()
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_df = local_groups_df.withColumns(
        {
            "winner": F.first(F.col("members")[0]).over(group_window),
            "size": F.sum(F.size("members")).over(group_window),
            "leads": F.row_number().over(rank_window) == 1,
        }
    )
    representative_flags = F.when(F.col("leads"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_representative = F.col("is_delegate")
    return merged_df.withColumn(
        "is_delegate", F.explode(representative_flags)
    ).withColumns(
        {
            "content": F.when(is_representative, F.col("content")),
            "members": F.when(~is_representative, F.col("members")),
        }
    )


def _merge_across_salts(df: DataFrame) -> DataFrame:
    """Aggregate each text's representative rows and propagate their ``verdict`` to the still-salted member rows."""
    is_representative = F.col("is_delegate")
    df = df.withColumn("apart", F.when(~is_representative, F.col("salt")))
    rank_window = Window.partitionBy("digest", "apart", "content").orderBy(
        F.desc("winner"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_result = F.struct(
        F.first("winner.doc_id").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("wins"),
    )
    resolved_df = df.withColumn(
        "verdict", F.when(is_representative, group_result)
    ).drop("content")
    return resolved_df.withColumn(
        "verdict", F.max("verdict").over(Window.partitionBy("digest", "salt", "winner"))
    )
