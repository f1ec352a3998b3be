"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

Documents are hash-partitioned into *blocks*, and the hash range is split into *shards*. Both are bounded in size, so
their number grows with the corpus. Each block sends every shard the matching slice of its local sketch, in sparse form.
A shard sums these into dense counters and replies to each block with estimates for the keys it sent. Nothing is
broadcast, and hot keys (say, in a third of all documents) are pre-aggregated in blocks and ``ShardExchange`` relays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.cluster import parallelism
from metricroll.llm.arrays import mix64
from metricroll.llm.columns import compute_weight_stats
from metricroll.llm.letters import ShardExchange, ShardQuery, group_for_cogroup

BLOCK_BYTES = 1 << 22
BLOCKS_PER_SHARD = 4
# With these settings, about 1% of keys that occur once are falsely reported as duplicates.
DEPTH = 3
COUNTERS_PER_KEY = 4


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``text`` column, partitioned into blocks. Spark shuffles them once per query and reuses the result.

    Attributes:
        is_lopsided: whether the duplicates of one row (same id and text) exceed the block size. Hashing cannot split
            this skew, so the rows must be deduplicated and partitioned again.
    """

    rows: DataFrame
    n_shards: int
    is_lopsided: bool

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Hash-partition rows by ``doc_id`` and ``text``. A task needs about 40 times ``block_bytes`` of memory."""
        # Add a fixed per-row overhead, since rows without text still take up space.
        total_bytes, duplicate_bytes = compute_weight_stats(
            df, F.coalesce(F.octet_length("text"), F.lit(0)) + 64
        )
        n_blocks = total_bytes // block_bytes + 1
        n_tasks = parallelism(df.sparkSession)
        partitioned = df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(n_blocks, n_tasks)))
        )
        return cls(
            partitioned,
            max(-(-n_blocks // BLOCKS_PER_SHARD), n_tasks),
            duplicate_bytes > block_bytes,
        )

    def estimate(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Estimate the global count of each block's distinct 64-bit hashes, in ascending hash order.

        An estimate ``a`` below 32 means the hash occurs at most ``2 ** a`` times overall, so 0 guarantees that it is
        unique. All blocks get the same estimate for the same hash.
        """
        exchange = ShardExchange(
            ShardQuery(
                {"keys": np.uint32, "counts": np.uint32},
                _estimate_log_counts,
                _sum_counts_saturating,
            ),
            self.n_shards,
        )

        def build_sketch(block: pa.Table) -> pa.Table:
            hashes, counts = np.unique(hash_fn(block), return_counts=True)
            return exchange.letters(block, hashes, hashes, counts)

        return exchange.replies(
            group_for_cogroup(self.rows, "block").applyInArrow(
                build_sketch, exchange.schema
            )
        )

    def visit(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each block with its shard responses and apply ``func``."""
        return (
            group_for_cogroup(self.rows, "block")
            .cogroup(group_for_cogroup(responses, "block"))
            .applyInArrow(func, schema)
        )


def count_min(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Accumulate entries into ``DEPTH`` rows of counters and return the minimum counter for each entry."""
    counters = np.empty(max(1, int(COUNTERS_PER_KEY * len(keys))), np.int64)
    counts = counts.astype(np.int64)
    estimates = np.full(len(keys), np.iinfo(np.int64).max)
    for row in range(1, DEPTH + 1):
        buckets = (
            (mix64(keys + np.uint64(row << 32)) >> 32) * np.uint64(len(counters)) >> 32
        ).view(np.int64)
        counters.fill(0)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _estimate_log_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(count_min(keys, counts)))


def _sum_counts_saturating(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(counts, starts, dtype=np.int64), np.iinfo(np.uint32).max
    )
