"""DataFrame size estimates for choosing a query plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 16 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for stored data is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to one side of a join if it is known to be small.

    A larger side falls back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    return broadcast(rows) if is_small(rows) else rows
