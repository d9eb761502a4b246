"""Compact the small files that appends create in a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from meterhouse.folders import checkpoint_to_storage
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.tables import FILE_NUMBER, Table

TARGET_FILE_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires.

    Rows are unchanged, and an interrupted run neither loses nor duplicates any. Returns one row
    per partition with ``bytes_before``, ``files_before`` and ``files_after``.
    """
    if target_bytes < 1 or not table.partition_by:
        raise ValueError(
            "Compaction needs a partitioned table and a positive file size"
        )
    table.finish_change()
    target_file_count = ceil(col("bytes") / target_bytes)
    stats_before = _files_by_partition(table).withColumn("allowance", target_file_count)
    partitions_to_compact = stats_before.filter("files > allowance").select(
        *table.partition_by, "allowance"
    )
    if not partitions_to_compact.isEmpty():
        df = table.read_partitions_of(partitions_to_compact)
        position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        hashed_df = df.withColumn(FILE_NUMBER, position_hash)
        joined_df = join_nulls_equal(
            hashed_df, broadcast_if_small(partitions_to_compact), table.partition_by
        )
        bucketed_df = joined_df.withColumn(FILE_NUMBER, pmod(FILE_NUMBER, "allowance"))
        table.rewrite_partitions(bucketed_df.drop("allowance"))

    stats_after = _files_by_partition(table).selectExpr(
        *table.partition_by, "files AS files_after"
    )
    return join_nulls_equal(stats_before, stats_after, table.partition_by).selectExpr(
        *table.partition_by,
        "bytes AS bytes_before",
        "files AS files_before",
        "files_after"
    )


def _files_by_partition(table: Table) -> DataFrame:
    files_df = table.read().select(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    partitions = files_df.distinct().groupBy(*table.partition_by)
    return checkpoint_to_storage(
        partitions.agg(expr("count(*) AS files"), expr("sum(file_size) bytes"))
    )
