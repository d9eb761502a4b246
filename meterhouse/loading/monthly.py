"""Idempotent, insert-only loads of monthly trip files, keyed by a row hash.

Any number of months is loaded in one pass, with the same result as loading them sequentially:
for each hash not yet in the table, all rows come from the first valid file that contains it.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, to_date, when
from pyspark.sql.types import StructType

from meterhouse import folders
from meterhouse.functions.keys import row_hash_binary, row_hash_hex
from meterhouse.functions.quoting import string_array_literal
from meterhouse.functions.times import Period, truncate_to_period
from meterhouse.months import as_month, months_in_range
from meterhouse.operators.merge import insert_new_rows
from meterhouse.services import (
    EXACT_TYPES,
    METERED_KEY,
    RIDE_KEY,
    TEXT_ID_TYPES,
    Service,
    service_named,
)
from meterhouse.session import create_small_dataframe
from meterhouse.sources.external import publish_external_tables
from meterhouse.sources.landing import land_files
from meterhouse.sources.transfer import WEB_SCHEMES
from meterhouse.sources.trip_files import TripFile, find_trip_files, list_trip_files
from meterhouse.sources.typed_csv import (
    CHECK_SCHEMA,
    CsvReadOptions,
    FileValidationResult,
    read_validated_rows,
    filter_valid_rows,
    validate_files,
)
from meterhouse.tables import Table, Warehouse

log = logging.getLogger(__name__)

ROW_ID = ("unique_row_id",)
NO_FILE_RESULT = FileValidationResult(0, None)
LOADED = "loaded"


@dataclass(frozen=True)
class LoadProfile:
    """Load settings for a table: CSV parsing, deduplication key and partitioning."""

    types: Mapping[str, str]
    by_position: bool
    key: Sequence[str]
    row_hash: Callable[[DataFrame, Sequence[str]], Column]
    hash_type: str
    partition: str
    period: Period

    def reading(self, service: Service) -> CsvReadOptions:
        """Return the CSV read options for the service's files."""
        return CsvReadOptions(service, self.types, self.by_position)

    def keyed(self, df: DataFrame, service: Service) -> DataFrame:
        """Prepend ``unique_row_id`` and append the partition column to typed trip rows."""
        row_id = self.row_hash(df, service.columns(self.key)).alias("unique_row_id")
        partition = truncate_to_period(service.pickup, self.period).alias(
            self.partition
        )
        return df.select(row_id, "*", partition)

    def places(self, df: DataFrame, service: Service) -> DataFrame:
        """Return the partitions that may contain a row with the same hash as a row in ``df``.

        Rows with equal hashes share their first non-null timestamp. The hash does not encode
        which timestamp is null, so a row with only a pickup may match a row with only a dropoff.
        """
        first_period = truncate_to_period(
            f"coalesce({service.pickup}, {service.dropoff})", self.period
        )
        partition_if_dropoff = when(
            col(service.dropoff).isNotNull(), col(self.partition)
        )
        return df.select(
            explode(array(first_period, partition_if_dropoff)).alias(self.partition)
        )


# Matches columns by name. The key treats a corrected fare or distance as a new row.
APPEND_ONLY = LoadProfile(
    types=TEXT_ID_TYPES,
    by_position=False,
    key=METERED_KEY,
    row_hash=row_hash_hex,
    hash_type="string",
    partition="pickup_month",
    period="month",
)
# Matches columns by position and uses exact amounts. The key keeps a ride's first delivery.
PARTITIONED = LoadProfile(
    types=EXACT_TYPES,
    by_position=True,
    key=RIDE_KEY,
    row_hash=row_hash_binary,
    hash_type="binary",
    partition="pickup_date",
    period="day",
)


class MonthLoadResult(NamedTuple):
    """Audit record for one month's load. The status is ``loaded``, ``missing`` or ``failed``."""

    service: str
    file_month: date
    filename: str
    status: str
    problem: str | None
    rows_read: int
    rows_before: int
    rows_inserted: int
    rows_after: int
    dates_touched: int


MONTH_LOAD_SCHEMA = (
    "service string, file_month date, filename string, status string, problem string, "
    "rows_read bigint, rows_before bigint, rows_inserted bigint, rows_after bigint, "
    "dates_touched bigint"
)


def audit_frame(spark: SparkSession, results: Iterable[MonthLoadResult]) -> DataFrame:
    """Return load results as a DataFrame."""
    return create_small_dataframe(spark, results, MONTH_LOAD_SCHEMA)


def count_rows_and_dates_by_file(
    df: DataFrame, service: Service
) -> dict[str, tuple[int, int]]:
    """Count rows and distinct pickup dates per ``filename``; null counts as one date."""
    per_date = df.groupBy("filename", to_date(service.pickup)).count()
    per_file = per_date.groupBy("filename").agg(F.sum("count"), count("*"))
    return {
        filename: (row_count, date_count)
        for filename, row_count, date_count in per_file.collect()
    }


def with_hex_ids(df: DataFrame) -> DataFrame:
    """Format the 16-byte row hashes of a partitioned table as lowercase hex."""
    return df.withColumn("unique_row_id", expr("lower(hex(unique_row_id))"))


@dataclass(frozen=True)
class MonthlyLoader:
    """Loads the files in ``source/SERVICE/`` into one table per service.

    With a ``landing`` folder, files are first fetched and decompressed there, and ``source`` may
    be a URL. Landed files that are read by position are also published as external tables. Set
    ``quoted`` for files with quoted fields or CRLF line endings.

    A file that is corrupt or has an invalid line is rejected in full, leaving the table unchanged.
    Failed or missing files do not block other months. Rows are never filtered by date.
    """

    warehouse: Warehouse
    source: str
    profile: LoadProfile = APPEND_ONLY
    landing: str | None = None
    quoted: bool = False

    def __post_init__(self) -> None:
        if self.source.startswith(WEB_SCHEMES) and not self.landing:
            raise ValueError("Files from a web address need a landing folder")

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def table(self, service: Service) -> Table:
        """Return the service's target table."""
        return self.warehouse.table(service.table_name, [self.profile.partition])

    def read(self, service: Service) -> DataFrame:
        """Read the rows loaded for a service."""
        return self.create_table(service).read().drop(APPEND_ONLY.partition)

    def batch_table(self, service: Service) -> Table:
        """Return the staging table with each month's latest batch, partitioned by filename."""
        return self.warehouse.table(f"{service.table_name}_batch", ["filename"])

    def state_marker(self, service: Service, filename: str) -> str:
        """Return the path of the marker that holds :data:`LOADED` while a file is in the table."""
        return f"{self.table(service).base}.files/{filename}"

    def create_table(self, service: Service) -> Table:
        """Create the service's target and batch tables if missing, preserving existing rows."""
        columns = {
            "unique_row_id": self.profile.hash_type,
            "filename": "string",
            **service.schema(self.profile.types),
            self.profile.partition: "date",
        }
        table = self.table(service)
        schema = ", ".join(map(" ".join, columns.items()))
        table.ensure(StructType.fromDDL(schema))
        self.batch_table(service).ensure(
            StructType.fromDDL(f"{schema}, {CHECK_SCHEMA}")
        )
        return table

    def published_months(self, service: Service) -> list[date]:
        """List the months that have a file in the source folder, in ascending order."""
        return [
            month for _, month in find_trip_files(self.spark, self.source, [service])
        ]

    def load_month(self, service: Service | str, month: date | str) -> MonthLoadResult:
        """Load one month, rejecting an unknown service or a malformed month before any write."""
        return self.load_months(service, [month])[0]

    def run_scheduled(
        self, service: Service | str, *logical_dates: datetime
    ) -> list[MonthLoadResult]:
        """Execute scheduled runs, loading the month that contains each logical date."""
        return self.load_months(service, logical_dates)

    def backfill(
        self, service: Service | str, start_month: date | str, end_month: date | str
    ) -> list[MonthLoadResult]:
        """Load an inclusive range of months; a no-op if the start is after the end."""
        return self.load_months(service, months_in_range(start_month, end_month))

    def load_months(
        self, service: Service | str, months: Iterable[date | str]
    ) -> list[MonthLoadResult]:
        """Load months as if sequentially in the given order, and return a result for each."""
        service = service_named(service)
        months = [as_month(month) for month in months]
        return self._load(service, months, self._fetch(service, months))

    def load_files(
        self, service: Service, files: Sequence[TripFile]
    ) -> list[MonthLoadResult]:
        """Load an explicit list of files, one per month, in the given order."""
        return self._load(service, [file.month for file in files], files)

    def stage_batch(
        self, service: Service, files: Sequence[TripFile]
    ) -> tuple[DataFrame, dict[TripFile, FileValidationResult]]:
        """Overwrite the files' batch partitions with their typed, hashed and validated rows.

        Returns the staged rows and each file's validation result.
        """
        self.create_table(service)
        return validate_files(
            files, self.profile.reading(service), partial(self._stage, service)
        )

    def _stage(self, service: Service, files: Sequence[TripFile]) -> DataFrame:
        df = read_validated_rows(self.spark, files, self.profile.reading(service))
        # An empty file must still overwrite its month's previous batch.
        if empty_files := [(file.csv_name,) for file in files if not file.header]:
            placeholder_df = create_small_dataframe(
                self.spark, empty_files, "filename string"
            )
            df = df.unionByName(placeholder_df, allowMissingColumns=True)
        df = self.profile.keyed(df, service)
        batch_table = self.batch_table(service)
        batch_table.replace_partitions(df, clustered=False)
        staged_df = batch_table.read().select(*df.columns)
        return staged_df.filter(col("filename").isin([file.csv_name for file in files]))

    def _fetch(self, service: Service, months: Sequence[date]) -> list[TripFile]:
        if self.landing is None:
            return list_trip_files(
                self.spark, self.source, [service], set(months), self.quoted
            )
        fetches = land_files(
            self.spark, self.source, self.landing, ((service, m) for m in months)
        )
        landed_months = {
            fetch.file_month for fetch in fetches if fetch.status == "landed"
        }
        failed_files = [
            TripFile(
                service, fetch.file_month, fetch.filename, 0, "", damage=fetch.problem
            )
            for fetch in fetches
            if fetch.status == "failed"
        ]
        return (
            list_trip_files(
                self.spark, self.landing, [service], landed_months, self.quoted
            )
            + failed_files
        )

    def _load(
        self, service: Service, months: Sequence[date], files: Sequence[TripFile]
    ) -> list[MonthLoadResult]:
        if not months:
            return []
        table, (staged_df, validations) = self.table(service), self.stage_batch(
            service, files
        )
        if self.landing and self.profile.by_position:
            publish_external_tables(self.warehouse, validations)

        by_name = {file.csv_name: result for file, result in validations.items()}
        requested = dict.fromkeys(service.csv_name(month) for month in months)
        accepted = [
            name for name in requested if name in by_name and not by_name[name].problem
        ]
        row_count, insert_counts = table.row_count(), {}
        if accepted:
            batch_df = filter_valid_rows(staged_df).filter(
                col("filename").isin(accepted)
            )
            insert_new_rows(
                table,
                batch_df,
                ROW_ID,
                places=self.profile.places(batch_df, service),
                turn=f"array_position({string_array_literal(accepted)}, filename) - 1",
                inspect=lambda new_df: insert_counts.update(
                    count_rows_and_dates_by_file(new_df, service)
                ),
            )
        for name in accepted:
            folders.write_marker(self.spark, self.state_marker(service, name), LOADED)
        return _build_load_results(service, months, by_name, insert_counts, row_count)


def _build_load_results(
    service: Service,
    months: Sequence[date],
    validations: Mapping[str, FileValidationResult],
    insert_counts: Mapping[str, tuple[int, int]],
    row_count: int,
) -> list[MonthLoadResult]:
    """Build per-month results for a single-pass load. A repeated month reports zero inserts."""
    remaining_counts = dict(insert_counts)
    results = []
    for month in months:
        filename = service.csv_name(month)
        rows_read, error, _ = validations.get(filename, NO_FILE_RESULT)
        status = (
            "missing" if filename not in validations else "failed" if error else LOADED
        )
        inserted, date_count = remaining_counts.pop(filename, (0, 0))
        result = MonthLoadResult(
            service=service.name,
            file_month=month,
            filename=filename,
            status=status,
            problem=error,
            rows_read=rows_read,
            rows_before=row_count,
            rows_inserted=inserted,
            rows_after=row_count + inserted,
            dates_touched=date_count,
        )
        log.info("%s %s: %d + %d rows", filename, status, row_count, inserted)
        results.append(result)
        row_count = result.rows_after
    return results
