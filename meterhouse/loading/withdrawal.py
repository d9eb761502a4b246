"""Roll back an incorrectly loaded file, as if it had never been loaded."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse import folders
from meterhouse.loading.monthly import LOADED, MonthlyLoader
from meterhouse.months import as_month
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import Service, service_named
from meterhouse.sources.typed_csv import filter_valid_rows
from meterhouse.tables import partition_filter_sql


def loaded_files(loader: MonthlyLoader, service: Service) -> list[str]:
    """List the loaded files that have not been withdrawn, in ascending month order."""
    markers = folders.list_glob_matches(loader.spark, loader.state_marker(service, "*"))
    return [
        marker.name
        for marker in markers
        if folders.read_marker(loader.spark, marker.path) == LOADED
    ]


def withdraw(loader: MonthlyLoader, service: Service | str, month: date | str) -> None:
    """Delete a month's rows and insert other files' rows that were skipped as their duplicates.

    Each deleted hash takes all its replacement rows from the earliest loaded month containing it.
    These come from the batch table, so no source file is read. Only affected partitions are
    rewritten. Rerunning completes an interrupted withdrawal. No-op if the month is not loaded.
    """
    service = service_named(service)
    filename = service.csv_name(as_month(month))
    loaded_names = loaded_files(loader, service)
    if filename not in loaded_names:
        return
    table = loader.create_table(service)
    batches_df = filter_valid_rows(loader.batch_table(service).read())
    is_withdrawn = col("filename") == filename
    other_batches_df = batches_df.filter(
        col("filename").isin(loaded_names) & ~is_withdrawn
    )

    with folders.scratch_folder(loader.spark, "withdrawal") as scratch:
        deleted_keys_df = (
            table.read()
            .filter(is_withdrawn)
            .select("unique_row_id", *table.partition_by)
        )
        deleted_keys_df = folders.checkpoint_to_storage(
            deleted_keys_df.distinct(), f"{scratch}/leaving"
        )
        candidates_df = other_batches_df.join(
            broadcast_if_small(deleted_keys_df), "unique_row_id", "left_semi"
        )
        candidates_df = folders.checkpoint_to_storage(
            candidates_df, f"{scratch}/waiting"
        )
        earliest_df = candidates_df.groupBy("unique_row_id").agg(
            F.min("filename").alias("filename")
        )
        earliest_df = folders.checkpoint_to_storage(earliest_df, f"{scratch}/earliest")
        replacements_df = candidates_df.join(
            broadcast_if_small(earliest_df), earliest_df.columns, "left_semi"
        )

        if partitions := {
            *table.partitions_of(deleted_keys_df),
            *table.partitions_of(replacements_df),
        }:
            existing_df = table.read().filter(
                partition_filter_sql(table.partition_by, partitions)
            )
            table.rewrite_partitions(
                existing_df.filter(~is_withdrawn).unionByName(replacements_df),
                partitions,
            )
    folders.write_marker(
        loader.spark, loader.state_marker(service, filename), "withdrawn"
    )
