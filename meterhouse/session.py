"""Spark session setup and tuning, plus helpers for small DataFrames and concurrent jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    # Loads and streams rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 16

# About three million trips, which need half a gigabyte of memory during deduplication.
PARQUET_BYTES_PER_SHUFFLE_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 200_000
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Tracks the last auto-configured partition count, to distinguish it from a user override.
AUTO_PARTITIONS_SETTING = "meterhouse.shuffle.partitions"
# A shuffle has one block per map/reduce task pair, so past this limit tasks get larger instead.
MAX_SMALL_TASKS = 4096

_sizing_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings`` and apply the tuning defaults."""
    builder = SparkSession.builder.appName("meterhouse")
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults for any settings that are not already configured.

    These affect speed and memory use, never results.
    """
    defaults = {
        # The JVM never JIT-compiles a longer method, so a wide stage would run ten times slower.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # Split skewed join partitions even if that adds a downstream shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # Per-file overhead dominates small partitioned writes, so use all cores even well below 1 MB.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # List daily partition directories in a single wave of tasks instead of one task each.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, MAX_CONCURRENT_JOBS
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_shuffle_partitions(
    spark: SparkSession,
    parquet_bytes: Callable[[], int],
    bytes_per_task: int | None = None,
) -> None:
    """Set the shuffle partition count from a job's input size, unless the user has set it.

    Pass ``bytes_per_task`` for input that is much larger in memory than on disk. Scans and
    adaptive shuffles are then split to that size, even if the session has fewer partitions.
    """
    parquet_bytes = cache(parquet_bytes)
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) in (
        None,
        spark.conf.get(AUTO_PARTITIONS_SETTING, None),
    ):
        num_partitions = min(
            parquet_bytes() // PARQUET_BYTES_PER_SHUFFLE_PARTITION,
            MAX_SHUFFLE_PARTITIONS,
        )
        for key in (SHUFFLE_PARTITIONS_SETTING, AUTO_PARTITIONS_SETTING):
            spark.conf.set(
                key, max(num_partitions, spark.sparkContext.defaultParallelism)
            )
    _configure_parallelism(
        spark, parquet_bytes() // bytes_per_task if bytes_per_task else 0
    )


def _configure_parallelism(spark: SparkSession, tasks: int) -> None:
    """Set scan and shuffle parallelism to ``tasks`` and limit adaptive partition coalescing.

    Spark's defaults are restored if the job needs no more tasks than there are cores.
    """
    tasks = min(tasks, MAX_SMALL_TASKS)
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    parallelism_settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            tasks, num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with _sizing_lock:
        for setting, value in parallelism_settings.items():
            tracking_key = f"meterhouse.sized.{setting}"
            if spark.conf.get(setting, None) not in (
                None,
                spark.conf.get(tracking_key, None),
            ):
                continue
            for key in (setting, tracking_key):
                if tasks > spark.sparkContext.defaultParallelism:
                    spark.conf.set(key, value)
                else:
                    spark.conf.unset(key)


def small_task_session(
    spark: SparkSession, parquet_bytes: int, bytes_per_task: int
) -> SparkSession:
    """Return a session whose scans and shuffles use one task per ``bytes_per_task`` of input.

    Spark reads settings at execution time, so jobs sharing a session can overwrite each other's.
    The session is therefore cloned if the input needs more tasks than ``spark`` already provides.
    """
    configure_shuffle_partitions(spark, lambda: parquet_bytes, bytes_per_task)
    tasks = max(
        min(parquet_bytes // bytes_per_task, MAX_SMALL_TASKS),
        min(
            parquet_bytes // PARQUET_BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
        ),
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    if tasks <= min(num_cores, num_partitions):
        return spark
    settings = spark.conf.getAll | {
        "spark.sql.files.minPartitionNum": max(tasks, num_cores),
        SHUFFLE_PARTITIONS_SETTING: max(tasks, num_partitions),
        # AQE coalesces by compressed size, which is a poor estimate of aggregation memory.
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    cloned_session = spark.newSession()
    for key, value in settings.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    cloned_session.conf.unset(AUTO_PARTITIONS_SETTING)
    return cloned_session


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from metadata rows, such as one per file."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Spark stores the query execution ID in local properties, so each job needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
