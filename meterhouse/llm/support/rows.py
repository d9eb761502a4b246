"""Row keys, filtering and numbering that tolerate duplicate ids and column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from meterhouse.functions.quoting import quoted


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_id() -> Column:
    """Return ``doc_id`` as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_version() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return F.hash("text").alias("version")


def row_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and the text hash."""
    return struct(doc_id(), text_version()).alias("row_key")


def filter_by_row_keys(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per ``row_key`` in ``selected_df``, shuffling the text only once."""
    key_col = unique_column_name(docs, "row_key")
    keys_df = selected_df.select(col("row_key").alias(f"chosen_{key_col}"))
    keyed_df = docs.withColumn(key_col, row_key())
    return (
        keyed_df.join(keys_df, keyed_df[key_col] == keys_df[0], "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def with_row_number(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each ``group_col`` value.

    Rows are ordered by a hash of ``id_cols``, so the order is pseudorandom and independent of
    partitioning. To avoid sending a whole group to one task, each hash range is numbered separately
    and offset by the row count of the preceding ranges. ``group_col`` must not contain nulls.
    """
    bucket_col = unique_column_name(df, "stripe")
    offset_col = unique_column_name(df, "before")
    sort_hash = xxhash64(lit(output_col), *id_cols)
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    bucketed_df = df.withColumn(bucket_col, shiftright(sort_hash, 64 - bucket_bits))

    counts_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        count("*").alias(offset_col)
    )
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets_df = counts_df.withColumn(offset_col, running_total - col(offset_col))

    row_in_bucket = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(sort_hash, *id_cols)
    )
    joined_df = bucketed_df.join(
        offsets_df.hint("shuffle_hash"), [group_col, bucket_col]
    )
    reordered_df = joined_df.select(*map(quoted, bucketed_df.columns), offset_col)
    return reordered_df.withColumn(
        output_col, col(offset_col) + row_in_bucket - 1
    ).drop(bucket_col, offset_col)
