"""Start streaming queries. Each stream stores its checkpoint and tables in one directory and resumes from it on restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metricroll.cluster import (
    SHUFFLE_PARTITIONS,
    is_local,
    parallelism,
    session_defaults,
)
from metricroll.sinks.tables import Table

# Use RocksDB on a cluster, where the open-hour state for all series would not fit in executor heap memory.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the numRowsTotal progress metric costs an extra lookup for every row written or deleted.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamContext:
    """The storage directory and trigger configuration of one stream.

    Attributes:
        every: a trigger interval such as ``"10 minutes"``, which keeps the stream running. If unset, the stream
            processes all available input as one micro-batch and stops, which suits scheduled jobs.
    """

    spark: SparkSession
    path: str
    every: str | None = None

    def table(self, name: str) -> Table:
        """Return the current version of a table that the stream's micro-batches write to."""
        return Table(self.spark, f"{self.path}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from this context's checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # The number of state store partitions is fixed at the first start, and AQE cannot coalesce them.
        settings = {
            SHUFFLE_PARTITIONS: parallelism(self.spark),
            **({} if is_local(self.spark) else _LARGE_STATE),
        }
        with session_defaults(self.spark, settings):
            return (
                writer.option("checkpointLocation", f"{self.path}/progress")
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch to ``handler``.

        After a failure, Spark replays the last micro-batch with the same batch ID. Handlers therefore pass that ID
        as the ``load`` of each write to make it idempotent.
        """
        return self.start(stream_df.writeStream.foreachBatch(handler))

    def append_to(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Start a streaming query that appends to a plain Parquet directory using Spark's exactly-once file sink."""
        return self.start(
            stream_df.writeStream.format("parquet").option(
                "path", f"{self.path}/{name}"
            )
        )

    def appended(self, name: str) -> DataFrame:
        """Read the rows that ``append_to`` has committed so far."""
        return self.spark.read.parquet(f"{self.path}/{name}")
