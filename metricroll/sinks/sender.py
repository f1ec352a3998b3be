"""Send request bodies from the executors. This is the only step of a run that processes data in Python."""

from __future__ import annotations

import hashlib
import sys
import time
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricroll.cluster import parallelism, num_partitions_for_input
from metricroll.sinks.transports import Response, Request, Transport

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPTS_PER_CHUNK = 4
RECEIPT_COLUMNS = {
    "attempt": "integer",
    "status": "integer",
    "answer": "string",
    "given_up": "boolean",
}


@dataclass(frozen=True)
class Sender:
    """Transport, retry policy and concurrency settings for sending batches.

    Attributes:
        attempts: maximum attempts per batch before its lane is blocked.
        backoff_seconds: delay before the first retry; doubles with each subsequent retry.
        connections: maximum number of concurrent requests. Defaults to one per task.
        max_wait_seconds: maximum Retry-After delay to wait for. A longer delay blocks the lane until the job next starts.
        quarantine_statuses: status codes that permanently reject a batch, such as 400. The batch is not retried, and
            its lane continues with the next one. By default no status is treated as a permanent rejection.
    """

    transport: Transport
    attempts: int = 3
    backoff_seconds: float = 1.0
    connections: int | None = None
    max_wait_seconds: float = 300.0
    quarantine_statuses: Collection[int] = ()

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError(f"attempts must be at least 1, got {self.attempts}")

    def gives_up(self, response: Response) -> bool:
        """Return whether the response permanently rejects its batch."""
        return response.status in self.quarantine_statuses and not response.accepted

    def post_with_retries(
        self, idempotency_key: str, body: bytes, batch: dict, tried: int
    ) -> Iterator[tuple[int, Response]]:
        """Post a batch with ``tried`` prior attempts, yielding the attempt number and response for each new attempt."""
        for retry in range(self.attempts):
            response = self.transport.post(
                Request(idempotency_key, body, tried + retry + 1, batch)
            )
            yield tried + retry + 1, response
            if (
                response.accepted
                or self.gives_up(response)
                or response.retry_after > self.max_wait_seconds
            ):
                return
            if retry + 1 < self.attempts:
                time.sleep(max(self.backoff_seconds * 2**retry, response.retry_after))


def http_sink(
    batches: DataFrame,
    lane: Sequence[str],
    sender: Sender,
    scope: str,
    *,
    lanes_are_whole: bool = False,
) -> DataFrame:
    """Send batches and return one receipt per request, containing the batch metadata and ``RECEIPT_COLUMNS``.

    Batches with the same ``lane`` key are sent sequentially in ``batch_no`` order. A lane is blocked by the first batch
    that is neither accepted nor permanently rejected. The ``tried`` column holds each batch's prior attempt count, and
    ``scope`` namespaces the idempotency keys. Set ``lanes_are_whole`` to skip the shuffle when each lane is already
    contained in a single partition.

    Every action on the result resends the requests, so write it once and read it back. Delivery is at-least-once: a
    retried task resends its batches.
    """
    metadata_columns = [
        column for column in batches.columns if column not in ("body", "tried")
    ]
    schema = StructType(
        [batches.schema[column] for column in metadata_columns]
    ).toNullable()
    for name, type_name in RECEIPT_COLUMNS.items():
        schema = schema.add(name, type_name)
    arrow_schema = to_arrow_schema(schema)

    def post_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        blocked_lane_key = None
        for chunk in chunks:
            for batch, body, prior_attempts in zip(
                chunk.select(metadata_columns).to_pylist(),
                chunk["body"],
                chunk["tried"].to_pylist(),
            ):
                lane_key = [batch[column] for column in lane]
                if lane_key == blocked_lane_key:
                    continue
                idempotency_key = hashlib.sha256(
                    repr([scope, *lane_key, batch["batch_no"]]).encode()
                ).hexdigest()
                for attempt, response in sender.post_with_retries(
                    idempotency_key,
                    body.as_buffer().to_pybytes(),
                    batch,
                    prior_attempts,
                ):
                    is_rejected = sender.gives_up(response)
                    yield batch | dict(
                        zip(
                            RECEIPT_COLUMNS,
                            (attempt, response.status, response.text, is_rejected),
                        )
                    )
                    blocked_lane_key = (
                        None if response.accepted or is_rejected else lane_key
                    )

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sender.transport):
            receipts = post_batches(chunks)
            while receipt_chunk := list(islice(receipts, RECEIPTS_PER_CHUNK)):
                yield pa.RecordBatch.from_pylist(receipt_chunk, arrow_schema)

    num_partitions = sender.connections or (
        parallelism(batches.sparkSession)
        if lanes_are_whole
        else num_partitions_for_input(batches)
    )
    partitioned = (
        batches.coalesce(num_partitions)
        if lanes_are_whole
        else _partition_by_lane(batches, lane, num_partitions)
    )
    return partitioned.sortWithinPartitions(*lane, "batch_no").mapInArrow(
        send_partition, schema
    )


def _partition_by_lane(
    batches: DataFrame, lane: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition batches by assigning each lane an explicit partition ID.

    ``repartition`` is unsafe here. After a join on the lane key, Spark optimizes it away as redundant. If adaptive
    query execution then converts that join to a broadcast join, the lane ends up split across partitions.
    """
    # Shards are numbered from 0, so assign them round-robin. Hashing so few keys would skew the partitions.
    partition_key = F.col("shard") if list(lane) == ["shard"] else F.xxhash64(*lane)
    return batches.repartitionById(
        num_partitions, F.pmod(partition_key, F.lit(num_partitions)).cast("int")
    )
