"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from meterhouse import folders
from meterhouse.operators.sizes import estimated_bytes

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Ids take about ten times as much space in a hash table as on disk.
MAX_BROADCAST_BYTES = 4 << 20


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    The shuffle files are no longer needed after the write, so Spark is asked to clean them up
    immediately instead of at the next garbage collection. An explicit session setting takes
    precedence.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        return folders.checkpoint_to_storage(rows, path)
    conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        return folders.checkpoint_to_storage(rows, path)
    finally:
        conf.unset(SHUFFLE_CLEANUP_KEY)


@contextmanager
def scratch_steps(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with folders.scratch_folder(spark, label) as folder:
        step_ids = count()
        yield lambda rows: materialize(rows, f"{folder}/{next(step_ids)}")


def broadcast_if_small(step: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized id table if its files are small enough."""
    return broadcast(step) if estimated_bytes(step) <= MAX_BROADCAST_BYTES else step


def ensure_deterministic_order(
    rows: DataFrame, materializer: Materializer
) -> DataFrame:
    """Ensure that a retried task reads its rows in the same order.

    File scans have a stable order but shuffle reads do not, so shuffled input is materialized.
    """
    is_shuffled = "Exchange" in rows._jdf.queryExecution().executedPlan().toString()
    return materializer(rows) if is_shuffled else rows
