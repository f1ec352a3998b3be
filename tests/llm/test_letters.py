import numpy as np
import pyarrow as pa
import pytest

from metricroll.llm import letters
from metricroll.llm.letters import ShardExchange, ShardQuery
from tests.helpers import final_plan

SHARED_KEY = 2**63 + 12345


def question():
    """Build a query that counts how many entries with the same key the shard has received."""

    def count_per_key(keys, _values):
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]

    return ShardQuery(
        {"keys": np.uint64, "values": np.int64},
        count_per_key,
        lambda values, starts: values[starts],
    )


def make_block_messages(exchange, block, n_own):
    """Return the sorted keys and messages for a block containing ``SHARED_KEY`` and ``n_own`` random keys."""
    keys = np.sort(
        np.append(
            np.random.default_rng(block).integers(0, 2**64, n_own, np.uint64),
            np.uint64(SHARED_KEY),
        )
    )
    return keys, exchange.letters(
        pa.table({"block": [block]}), keys, keys, np.ones(len(keys))
    )


@pytest.mark.parametrize(("most_addresses", "n_arrivals"), [(25, 100), (24, 5)])
def test_relays_merge_key_shared_by_all_blocks(
    spark, monkeypatch, most_addresses, n_arrivals
):
    monkeypatch.setattr(letters, "MOST_ADDRESSES", most_addresses)
    exchange = ShardExchange(question(), n_shards=25)
    keys, messages = zip(
        *(make_block_messages(exchange, block, 40) for block in range(100))
    )
    replies_df = exchange.replies(
        spark.createDataFrame(pa.concat_tables(messages), exchange.schema)
    )
    assert ("ReusedExchange" in final_plan(replies_df)) == exchange.is_relayed
    replies_table = replies_df.toArrow()
    for block, block_keys in enumerate(keys):
        counts = letters.answers(
            replies_table.filter(replies_table["block"].to_numpy() == block)
        )
        assert (
            counts.tolist()
            == np.where(block_keys == SHARED_KEY, n_arrivals, 1).tolist()
        )


def test_messages_batch_many_keys_at_100_tb_shard_count():
    keys, messages = make_block_messages(
        ShardExchange(question(), n_shards=6_000_000), block=0, n_own=600_000
    )
    assert len(keys) / len(messages) > 200
