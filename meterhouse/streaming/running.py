"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse import folders
from meterhouse.operators.merge import upsert
from meterhouse.tables import Table


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay an entire Parquet table as a stream of about ``num_batches`` micro-batches.

    A file stream consumes whole files, so a table with too few is first copied into smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = f"{folders.create_checkpoint_subdir(spark, 'replay')}/rows"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return spark.readStream.schema(schema).load(
        path, "parquet", maxFilesPerTrigger=files_per_batch
    )


def start_stream(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each batch of new or updated rows, checkpointing next to ``table``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the stream runs until stopped.
    Otherwise it processes the available data and exits. Both modes resume from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.base}.progress")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    agg_df: DataFrame, table: Table, key_columns: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into ``table`` on each micro-batch."""
    table.ensure(agg_df.schema)
    return start_stream(
        agg_df, table, lambda updates, _: upsert(table, updates, key_columns), every
    )
