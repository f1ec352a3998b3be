"""Cluster utilities: session configuration, partition sizing, checkpointing and a shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADAPTIVE = "spark.sql.adaptive.enabled"
COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 << 20

# Spark sizes tasks by compressed bytes, but points and counts are 10-60x larger in a sort or hash table.
TASK_BYTES = 8 << 20
TASK_ROWS = 500_000
STORED_BYTES_PER_PARTITION = 2 << 20
MAX_PARTITIONS = 32_768


def session_builder(app_name: str = "metricroll") -> SparkSession.Builder:
    """Return a session builder configured for these jobs. Master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        key: str(value)
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings`` overrides, isolated from other threads."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, str(value))
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is much larger than its input.

    Adaptive query execution (AQE) sizes partitions by input, so it would coalesce such a stage too aggressively. A
    cluster may still be scaling up, so outside local mode the shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def num_partitions_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a stage that holds ``n_rows`` in memory, scaled to bound the rows per task."""
    return max(parallelism(spark), min(-(-n_rows // TASK_ROWS), MAX_PARTITIONS))


def num_partitions_for_input(rows: DataFrame) -> int:
    """Like ``num_partitions_for_rows``, but use the size of the source tables of ``rows`` to avoid a count."""
    target_partitions = -(-_source_size_bytes(rows) // STORED_BYTES_PER_PARTITION)
    return max(parallelism(rows.sparkSession), min(target_partitions, MAX_PARTITIONS))


@contextmanager
def bounded_tasks(rows: DataFrame, *, split_files: bool = True) -> Iterator[None]:
    """Temporarily cap partition sizes so that more ``rows`` produce more tasks rather than larger ones.

    Only actions inside the block are affected, not DataFrames evaluated later. Stricter session settings are kept.
    AQE is enabled inside the block because nothing else splits a large partition across tasks.
    """
    spark = rows.sparkSession
    conf = spark.conf
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: conf.get(key, None)
        for key in (TASK_SIZES if split_files else TASK_SIZES[1:])
    }
    overrides = {
        key: TASK_BYTES
        for key, size in sizes.items()
        if size is None or as_bytes(size) > TASK_BYTES
    }
    overrides[ADAPTIVE] = "true"
    # Spark honors initialPartitionNum only when partition coalescing is enabled.
    partitions_key = (
        INITIAL_PARTITIONS
        if conf.get(COALESCE).lower() == "true"
        else SHUFFLE_PARTITIONS
    )
    if (n_partitions := num_partitions_for_input(rows)) > int(
        conf.get(partitions_key, None) or conf.get(SHUFFLE_PARTITIONS)
    ):
        overrides[partitions_key] = n_partitions
    original_conf = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan so that parsing uses all cores, but only if it is too small for one split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _estimated_bytes(df) < cores * SMALLEST_SPLIT_BYTES
        else df
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, which only local masters may leave unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="metricroll-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately instead of at the next garbage collection.
    """
    shared_dir(rows.sparkSession)
    with session_defaults(rows.sparkSession, {RELEASE_SHUFFLES: "true"}):
        # The setting is read when a query is created, so create a new one with select("*").
        checkpointed = rows.select("*").checkpoint()
    estimate = _estimated_bytes(checkpointed)
    is_bad_estimate = estimate >= 2**63 or _source_size_bytes(checkpointed) > max(
        estimate, TASK_BYTES
    )
    return _reset_size_estimate(checkpointed) if is_bad_estimate else checkpointed


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _source_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables and checkpoints of ``rows``, ignoring sources of unknown size."""
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = 0
    for source in map(sources.apply, range(sources.size())):
        if (
            source.nodeName() == "LogicalRDD"
            and (checkpoint := source.rdd().getCheckpointFile()).isDefined()
        ):
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint.get())
            total_bytes += (
                path.getFileSystem(spark._jsc.hadoopConfiguration())
                .getContentSummary(path)
                .getLength()
            )
        elif (size := int(str(source.stats().sizeInBytes()))) < 2**56:
            total_bytes += size
    return total_bytes


def _reset_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Discard the size estimate that a checkpoint inherits from its plan.

    A join's estimate is the product of its input sizes, so in a loop the number itself grows until it exhausts memory.
    After parsing or zero fill it is far too low instead, and Spark would broadcast a large table through the driver.
    """
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    new_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.logicalPlan().rdd(), jdf.schema(), False
    )
    return DataFrame(new_jdf, spark)


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Any], Any],
    items: Iterable[Any],
    threads: int = 8,
) -> list[Any]:
    """Apply ``work`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without a Python worker. Missing keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
