"""Spark session configuration and helpers to checkpoint, cache and repartition intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# The smallest target size Spark uses when splitting input files.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Duplicate keys in a message are valid JSON, and the last value is used. Required for correct results.
DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Settings the plans are tuned for, applied to any session that has not set them explicitly.
PLAN_SETTINGS = {
    # Joins have no broadcast hints. Spark broadcasts a side only when its size is under the
    # threshold; otherwise it shuffles and splits the skewed partitions of a hot camera or zone.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply AQE to cached plans too, so they are not written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows are narrow, so even 1 MB is expensive to sort. A lower minimum gives small batches more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rows expand to about 10x their shuffle size in a sort or aggregation. AQE coalesces and splits partitions
    # by shuffle size, so the defaults would let a task use nearly 1 GB, or several GB for a hot key.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A consumer processing a backlog lists thousands of files and would otherwise launch one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Defaults for sessions created by build_session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row-group statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs plan the same queries for every micro-batch; these settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use RocksDB because one state row per track is too much to keep on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Configure a session for the jobs without overriding plan settings that are already set."""
    spark.conf.set(DUPLICATE_JSON_KEYS, "true")
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="footfall-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_reset_stats(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but reset plan statistics for use in iterative algorithms.

    A checkpoint retains its plan's size estimate, which every join multiplies until it is large enough to
    stall query planning. Writing to Parquet and reading it back resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "pass")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    if (
        0 < len(files) < cores
        and sum(Folder(spark, unquote(uri)).size() for uri in files)
        < cores * MIN_SPLIT_BYTES
    ):
        return rows.repartition(cores)
    return rows


def enable_exchange_reuse(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that all references to ``rows`` in a query reuse the same scan and shuffles.

    Spark only reuses identical subplans, and predicate pushdown and column pruning would otherwise make
    each branch different. Neither is pushed through a generator.
    """
    return rows.selectExpr("inline(array(struct(*)))")
