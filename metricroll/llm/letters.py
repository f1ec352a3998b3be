"""Request/response exchange between the blocks of a corpus and the shards that own their hashes.

A *message* is one shuffled row that batches all entries from one sender to one address. Block and shard counts both
grow with the corpus, so with a direct all-to-all shuffle, messages would eventually hold a single entry each, and a hot
key would receive an entry from every block. Above ``MOST_ADDRESSES`` shards, a block therefore writes to *zones*
(groups of shards). Each zone has *relays*, which pre-aggregate the entries from a subset of blocks and forward them.
This limits both a sender's fan-out and a shard's entries per key to about the square root of the shard count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from metricroll.llm.arrays import binary_array, flatten_bytes, run_start_mask

# Up to this fan-out, a message from a 4 MB block holds over a hundred entries.
MOST_ADDRESSES = 4096


@dataclass(frozen=True)
class ShardQuery:
    """The schema of a message's entries and the functions that compute their responses.

    Attributes:
        fields: the dtype of each entry field. The last field is the value, and the others form the key.
        answer: takes the field arrays of all entries in a shard and returns one response byte per entry.
        merge: takes values sorted by key and the start offset of each key, and returns one value per key.
        hand_back: derives an entry's response from the merged response, the merged value and its original value.
    """

    fields: Mapping[str, type]
    answer: Callable[..., np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    hand_back: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = (
        lambda answer, _merged, _original: answer
    )


class ShardExchange:
    """Routes a query to ``n_shards`` equal ranges of the 64-bit hash space. ``schema`` is the message schema."""

    def __init__(self, query: ShardQuery, n_shards: int) -> None:
        self.question = query
        self.n_shards = n_shards
        self.is_relayed = n_shards > MOST_ADDRESSES
        self.zone_size = math.isqrt(n_shards - 1) + 1 if self.is_relayed else 1
        self.schema = _message_schema(
            [*query.fields, "shards"] if self.is_relayed else query.fields
        )

    def letters(
        self, block: pa.Table, hashes: np.ndarray, *entries: np.ndarray
    ) -> pa.Table:
        """Build a block's messages from its ``hashes``, sorted ascending, and one array per entry field."""
        shards = ((hashes >> 32) * np.uint64(self.n_shards) >> 32).astype(np.uint32)
        fields = self._typed(entries) | ({"shards": shards} if self.is_relayed else {})
        return _pack_messages(block["block"][0], shards // self.zone_size, fields)

    def replies(self, messages_df: DataFrame) -> DataFrame:
        """Return each message's ``block``, ``address`` and ``answer``, which holds one response byte per entry."""
        if not self.is_relayed:
            return self._replies_of_shards(messages_df)

        def merge_and_forward(messages: pa.Table) -> pa.Table:
            (shards, *entries), _ = self._merged(messages)
            return _pack_messages(messages["relay"][0], shards, self._typed(entries))

        def expand_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            merged, inverse = self._merged(messages)
            values = self._entries(messages)[-1]
            return self._reply(
                messages,
                self.question.hand_back(
                    answers(responses)[inverse], merged[-1][inverse], values
                ),
            )

        # A zone has as many relays as shards, so a relay receives no more data than a shard would.
        messages_df = messages_df.withColumn(
            "relay", F.col("address") * self.zone_size + F.col("block") % self.zone_size
        )
        forwarded_df = group_for_cogroup(messages_df, "relay").applyInArrow(
            merge_and_forward, _message_schema(self.question.fields)
        )
        responses = group_for_cogroup(self._replies_of_shards(forwarded_df), "block")
        return (
            group_for_cogroup(messages_df, "relay")
            .cogroup(responses)
            .applyInArrow(expand_responses, _message_schema(["answer"]))
        )

    def _replies_of_shards(self, messages_df: DataFrame) -> DataFrame:
        def query_shard(messages: pa.Table) -> pa.Table:
            return self._reply(messages, self.question.answer(*self._entries(messages)))

        return messages_df.groupBy("address").applyInArrow(
            query_shard, _message_schema(["answer"])
        )

    def _merged(self, messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        """Merge entries by key. Return the sorted shard and field arrays, and each input entry's index into them."""
        *keys, values = _unpack_field(messages, "shards", np.uint32), *self._entries(
            messages
        )
        order = np.lexsort(keys[::-1])
        is_first = run_start_mask(*(key[order] for key in keys))
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_first) - 1
        values = self.question.merge(values[order], np.flatnonzero(is_first))
        return [*(key[order[is_first]] for key in keys), values], inverse

    def _typed(self, entries: Iterable[np.ndarray]) -> dict[str, np.ndarray]:
        pairs = zip(self.question.fields.items(), entries, strict=True)
        return {name: field.astype(dtype, copy=False) for (name, dtype), field in pairs}

    def _entries(self, messages: pa.Table) -> list[np.ndarray]:
        return [
            _unpack_field(messages, name, dtype)
            for name, dtype in self.question.fields.items()
        ]

    def _reply(self, messages: pa.Table, answer: np.ndarray) -> pa.Table:
        name, dtype = next(iter(self.question.fields.items()))
        offsets = flatten_bytes(messages[name])[1] // np.dtype(dtype).itemsize
        packed = binary_array(answer.astype(np.uint8), offsets).cast(pa.binary())
        return messages.select(["block", "address"]).append_column("answer", packed)


def answers(responses: pa.Table) -> np.ndarray:
    """Return one sender's response bytes, in the order its entries were sent."""
    return _unpack_field(responses.sort_by("address"), "answer", np.uint8)


def group_for_cogroup(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` with fresh column IDs, so ``df`` can be cogrouped with a DataFrame of the same lineage."""
    return df.toDF(*df.columns).groupBy(key)


def _message_schema(fields: Iterable[str]) -> str:
    return ", ".join(
        ["block long", "address long", *(f"{name} binary" for name in fields)]
    )


def _pack_messages(
    sender: pa.Scalar, addresses: np.ndarray, fields: Mapping[str, np.ndarray]
) -> pa.Table:
    starts = np.flatnonzero(run_start_mask(addresses))
    offsets = np.append(starts, len(addresses))
    header = {
        "block": pa.repeat(sender, len(starts)),
        "address": addresses[starts].astype(np.int64),
    }
    return pa.table(
        header
        | {
            name: binary_array(field, offsets).cast(pa.binary())
            for name, field in fields.items()
        }
    )


def _unpack_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    return flatten_bytes(messages[field])[0].view(dtype)
