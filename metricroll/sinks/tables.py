"""Versioned tables with atomic commits, which stay readable when a job fails mid-write.

Spark's overwrite mode deletes the old files first, and its append mode duplicates rows when a job is rerun. Here each
write goes to a new folder and then commits a small manifest listing the folders that make up the table. Nothing is
ever deleted; ``unused_folders`` lists what a retention policy can safely remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import Any, TypedDict, Unpack

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricroll.cluster import (
    bounded_tasks,
    checkpoint_df,
    parallelism,
    create_small_df,
)
from metricroll.files import Journal, list_dir

MAX_RING_SIZE = 4096

# A merge into more partitions than this shuffles by partition first, or every task would write a small file to each.
MAX_FILES_PER_TASK = 16

_PARTITION = "_partition"


def distinct_partitions(df: DataFrame, partition: Column) -> list[object]:
    """Collect the distinct partition values. ``partition`` must have bounded cardinality, as ``Table.ring`` does."""
    return [row[0] for row in df.select(partition).distinct().collect()]


class WriteOptions(TypedDict, total=False):
    """Options for writing to a ``Table``.

    Attributes:
        partition: a non-null expression that assigns rows to partitions, which can be read and replaced independently;
            or a single partition number for all rows.
        load: an ID for the input. A write whose load ID is already committed is skipped, making retries idempotent.
        notes: metadata to commit with the rows. A value may be an aggregate, which is computed during the write.
    """

    partition: Column | int | None
    load: int | str | None
    notes: Mapping[str, Any]


class Table:
    """A snapshot of the table at ``path``, as of this object's creation or last write. Supports only a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._format = file_format
        self._options = dict(options or {})
        self._journal = Journal(spark, f"{path}/_versions")
        self.version, self._state = self._journal.latest()
        self._ring_size = self._state.get("ring_size")

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._state.get("notes", {})

    @property
    def loads(self) -> list[int | str]:
        """The IDs of all committed loads."""
        numeric_ids = (
            load_id
            for first, last in self._load_runs
            for load_id in range(first, last + 1)
        )
        return [*self._state.get("loads", []), *numeric_ids]

    def has_load(self, load: int | str | None) -> bool:
        """Return whether a load with this ID has been committed."""
        in_committed_range = isinstance(load, int) and any(
            first <= load <= last for first, last in self._load_runs
        )
        return in_committed_range or load in self._state.get("loads", [])

    @property
    def ring_size(self) -> int:
        """The number of ``ring`` partitions. Sized for the cluster that creates the table and fixed afterwards."""
        self._ring_size = self._ring_size or min(
            2 * parallelism(self.spark), MAX_RING_SIZE
        )
        return self._ring_size

    def ring(self, ordinal: Column) -> Column:
        """Return the partition expression: ``ordinal``, such as a day or ID range number, modulo ``ring_size``.

        A load of adjacent values touches few partitions, and outliers cannot create additional ones.
        """
        return F.pmod(F.coalesce(ordinal, F.lit(0)), F.lit(self.ring_size))

    def folders(
        self, partitions: Collection[object] | None = None, after_version: int = 0
    ) -> list[str]:
        """List the table's data folders, optionally only those in ``partitions`` or written after ``after_version``."""
        names = self._partitions if partitions is None else map(str, partitions)
        folders = (
            folder for name in names for folder in self._partitions.get(name, [])
        )
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if int(folder.split("-")[1]) > after_version
        ]

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted writes. Safe to delete while no job reads or writes the table."""
        used, unused = set(self.folders()), []
        for write_dir in (
            f"{self.path}/{name}"
            for name in list_dir(self.spark, self.path)
            if name.startswith("write-")
        ):
            partition_dirs = {
                f"{write_dir}/{name}" for name in self._partition_folders(write_dir)
            } or {write_dir}
            unused += partition_dirs - used if partition_dirs & used else [write_dir]
        return sorted(unused)

    def read(
        self, partitions: Collection[object] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the table, with the same optional filters as ``folders``."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(self._state["schema"])
        if folders := self.folders(partitions, after_version):
            return self.spark.read.load(folders, self._format, schema, **self._options)
        return create_small_df(self.spark, [], schema)

    def append(self, df: DataFrame, **options: Unpack[WriteOptions]) -> None:
        """Append rows. Empty input adds no folder to the table, so an idle stream does not make it grow."""
        options.setdefault("partition", F.lit("all"))
        self._write(df, lambda _written: self._partitions, **options)

    def replace(
        self,
        df: DataFrame,
        only: Collection[object] | None = None,
        **options: Unpack[WriteOptions],
    ) -> None:
        """Overwrite the whole table, or the partitions listed in ``only``, whether or not they already exist."""

        def get_retained_partitions(written: Collection[str]) -> dict[str, list[str]]:
            if only is None:
                return {}
            replaced = set(map(str, only))
            if not replaced.issuperset(written):
                raise RuntimeError(
                    f"rows lie outside the partitions to replace in {self.path}; did the source change?"
                )
            return {
                name: folders
                for name, folders in self._partitions.items()
                if name not in replaced
            }

        self._write(df, get_retained_partitions, **options)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        ordinal: Column | None = None,
        is_reduced: bool = False,
        load: int | str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert rows, rewriting only the affected partitions.

        ``combine`` reduces the union of existing and changed rows to one row per key. With an ``ordinal``, which
        must depend on the key alone, the table is partitioned by ``ring(ordinal)``. Set ``is_reduced`` only if the
        changes already have one row per key and ``combine`` would leave them unchanged.
        """
        if self.has_load(load):
            return
        partition = None if ordinal is None else self.ring(ordinal)
        affected = None
        if self.exists and partition is not None:
            with bounded_tasks(changes_df):
                changes_df = checkpoint_df(changes_df)
            affected = distinct_partitions(changes_df, partition)
        merged_df = combine(
            self.read(affected).unionByName(changes_df) if self.exists else changes_df
        )
        if is_reduced and not self.exists:
            # Skip re-aggregation: it needs no shuffle, so a task would hold its rows in three hash tables at once.
            merged_df = changes_df.to(merged_df.schema)
        if (
            partition is not None
            and (self._ring_size if affected is None else len(affected))
            > MAX_FILES_PER_TASK
        ):
            # Unlike a repartition, a rebalance lets AQE split a skewed partition across tasks.
            merged_df = (
                merged_df.withColumn(_PARTITION, partition)
                .hint("rebalance", _PARTITION)
                .drop(_PARTITION)
            )
        with bounded_tasks(merged_df):
            self.replace(
                merged_df, affected, partition=partition, load=load, notes=notes
            )

    @property
    def _partitions(self) -> dict[str, list[str]]:
        return self._state.get("folders", {})

    @property
    def _load_runs(self) -> list[list[int]]:
        return self._state.get("load_runs", [])

    def _loads_with(self, load: int | str | None) -> dict[str, list]:
        """Return the load history with ``load`` added.

        Consecutive numeric IDs are stored as inclusive ranges, so all micro-batches of a stream take one entry.
        """
        names, ranges = self._state.get("loads", []), []
        for first, last in sorted(
            [*self._load_runs, [load, load]]
            if isinstance(load, int)
            else self._load_runs
        ):
            ranges.append(
                [
                    ranges.pop()[0] if ranges and ranges[-1][1] + 1 == first else first,
                    last,
                ]
            )
        return {
            "loads": [*names, load] if isinstance(load, str) else names,
            "load_runs": ranges,
        }

    def _write(
        self,
        df: DataFrame,
        kept: Callable[[Collection[str]], dict[str, list[str]]],
        partition: Column | int | None = None,
        load: int | str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        if self.has_load(load):
            return
        notes = {**self.notes, **(notes or {})}
        observation = Observation()
        aggregates = [
            value.alias(name)
            for name, value in notes.items()
            if isinstance(value, Column)
        ]
        written = self._save(
            df.observe(observation, *aggregates) if aggregates else df, partition
        )

        folders = kept(written)
        state = {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": folders
            | {
                name: [*folders.get(name, []), folder]
                for name, folder in written.items()
            },
            "ring_size": self._ring_size,
            **self._loads_with(load),
            "notes": notes | (observation.get if aggregates else {}),
        }
        self._journal.write(self.version + 1, state)
        self.version, self._state = self.version + 1, state

    def _save(self, df: DataFrame, partition: Column | int | None) -> dict[str, str]:
        """Write rows to a new folder and return each partition's path relative to the table root."""
        folder = f"write-{self.version + 1:07d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        if not isinstance(partition, Column):
            df.write.save(path, self._format, **self._options)
            return {"" if partition is None else str(partition): folder}
        df.withColumn(_PARTITION, partition).write.save(
            path, self._format, partitionBy=_PARTITION, **self._options
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._partition_folders(path)
        }

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            name
            for name in list_dir(self.spark, write_dir)
            if name.startswith(f"{_PARTITION}=")
        ]
