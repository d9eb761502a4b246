"""Full refresh jobs that overwrite a table with its current source data.

A failed or interrupted refresh leaves the table unchanged.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from meterhouse import folders
from meterhouse.services import NUMERIC_TYPES, Service
from meterhouse.session import run_concurrently
from meterhouse.sources.landing import readable_path
from meterhouse.sources.lookups import read_lookup_csv
from meterhouse.sources.trip_files import TripFile, run_on_readable_files
from meterhouse.sources.typed_csv import (
    CsvReadOptions,
    FileValidationResult,
    bad_line_count,
    read_validated_rows,
    corrupt_file_result,
    filter_valid_rows,
    validate_files,
)
from meterhouse.tables import Table, Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """A refreshed table's rows, the number of invalid lines skipped, and the failed files."""

    rows: DataFrame
    bad_lines: int
    failed: dict[TripFile, FileValidationResult]


class RefreshError(ValueError):
    """Raised when a refresh is rejected because of invalid input. The table is unchanged."""


def ingest_trips_and_zones(
    warehouse: Warehouse,
    trips_uri: str,
    zones_uri: str,
    trips_table: str = "green_taxi",
    zones_table: str = "zones",
) -> dict[str, int]:
    """Overwrite a trip table from Parquet and a zone table from CSV; return their row counts."""
    spark = warehouse.spark
    sources = {
        trips_table: (trips_uri, spark.read.parquet),
        zones_table: (zones_uri, partial(read_lookup_csv, spark)),
    }

    def refresh_table(name: str) -> tuple[str, int]:
        uri, read = sources[name]
        with readable_path(spark, uri) as path:
            return name, warehouse.table(name).replace(read(path)).count()

    return dict(run_concurrently(spark, refresh_table, sources))


def reload_whole_files(
    table: Table, service: Service, files: Sequence[TripFile]
) -> dict[TripFile, FileValidationResult]:
    """Truncate the table and append all rows from fully valid files, using numeric id types.

    Both steps commit atomically. Returns each file's row count, or the reason it was rejected.
    """
    read_options = CsvReadOptions(service, NUMERIC_TYPES)
    with _stage_validated_rows(table, read_options) as stage_files:
        staged_df, validations = validate_files(files, read_options, stage_files)
        accepted = [
            file.csv_name for file, result in validations.items() if not result.problem
        ]
        valid_df = (
            filter_valid_rows(staged_df)
            .filter(col("filename").isin(accepted))
            .drop("filename")
        )
        table.replace(valid_df.limit(0), valid_df)
    log.info(
        "Appended %d rows to %s",
        sum(v.row_count for v in validations.values()),
        table.name,
    )
    return validations


def reload_good_lines(
    table: Table, files: Sequence[TripFile], reading: CsvReadOptions
) -> RefreshResult:
    """Overwrite the table with the valid rows of all readable files, including ``filename``.

    Invalid lines are counted in the same pass.
    """

    def reload_table(readable_files: list[TripFile]) -> tuple[DataFrame, int]:
        observation = Observation()
        validated_df = read_validated_rows(table.spark, readable_files, reading)
        observed_df = validated_df.observe(
            observation, expr("count_if(NOT is_good) AS others")
        )
        stored_df = table.replace(filter_valid_rows(observed_df))
        return stored_df, observation.get.get("others", 0) - sum(
            1 for file in readable_files if file.header
        )

    (stored_df, bad_lines), files = run_on_readable_files(files, reload_table)
    if bad_lines:
        log.warning("Set %d bad %s lines aside", bad_lines, reading.service.name)
    return RefreshResult(
        stored_df,
        bad_lines,
        {file: corrupt_file_result(file) for file in files if file.damage},
    )


def reload_all_lines(
    table: Table, files: Sequence[TripFile], reading: CsvReadOptions
) -> RefreshResult:
    """Like :func:`reload_good_lines`, but raise :class:`RefreshError` on any invalid input."""
    with _stage_validated_rows(table, reading) as stage_files:
        staged_df, files = run_on_readable_files(files, stage_files)
        bad_counts = staged_df.groupBy("filename").agg(bad_line_count()).collect()
        errors = [
            f"{name} has bad lines: {bad_count}"
            for name, bad_count in bad_counts
            if bad_count
        ]
        errors += [
            f"{file.name} cannot be read: {file.damage}"
            for file in files
            if file.damage
        ]
        if errors:
            raise RefreshError(
                f"{table.name} was not refreshed: {'; '.join(sorted(errors))}"
            )
        return RefreshResult(table.replace(filter_valid_rows(staged_df)), 0, {})


@contextmanager
def _stage_validated_rows(
    table: Table, reading: CsvReadOptions
) -> Iterator[Callable[[list[TripFile]], DataFrame]]:
    """Yield a function that parses files once and checkpoints the rows until the context exits."""
    with folders.scratch_folder(table.spark, "reload") as scratch:
        spark = table.spark
        paths = (f"{scratch}/{attempt}" for attempt in count())
        yield lambda files: folders.checkpoint_to_storage(
            read_validated_rows(spark, files, reading), next(paths)
        )
