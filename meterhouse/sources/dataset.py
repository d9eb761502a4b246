"""Access to a dataset: a folder of raw tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse import folders
from meterhouse.services import NUMERIC_TYPES, SERVICES, Service, union_services
from meterhouse.session import configure_shuffle_partitions, small_task_session


def raw_trip_schema(service: Service) -> str:
    """Return the DDL schema of a service's raw table: ``file_month``, then the standard columns."""
    columns = (
        f"{name} {data_type}"
        for name, data_type in service.schema(NUMERIC_TYPES).items()
    )
    return ", ".join(["file_month date", *columns])


SCHEMAS = {
    **{service.table_name: raw_trip_schema(service) for service in SERVICES},
    "taxi_zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "trip_files": (
        "file_name string, service string, file_month date, arrived_at timestamp_ntz, "
        "header_line string"
    ),
    "trip_file_lines": "line_id bigint, file_name string, line_text string",
    "backfill_requests": (
        "request_id bigint, requested_at timestamp_ntz, service string, start_month string, "
        "end_month string"
    ),
    "product_responses": (
        "response_id bigint, fetched_at timestamp_ntz, http_status int, body string"
    ),
}
TRIP_TABLES = tuple(service.table_name for service in SERVICES)
# Tables that grow over time, grouped by which ones jobs read together.
GROWING_TABLES = (TRIP_TABLES, ("trip_file_lines",), ("product_responses",))
# About 400,000 trips, which need roughly 30x their disk size in memory when grouped and sorted.
TRIP_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class Dataset:
    """The raw tables in ``folder``, read with their declared schemas.

    Accessing a table in :data:`GROWING_TABLES` sizes shuffle partitions for that table's group.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's path, configuring shuffle partitions if it is a growing table."""
        for group in GROWING_TABLES:
            if table in group:
                bytes_per_task = TRIP_BYTES_PER_TASK if group == TRIP_TABLES else None
                configure_shuffle_partitions(
                    self.spark, partial(self._bytes_of, group), bytes_per_task
                )
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read one of the tables in :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def raw(self, service: Service) -> DataFrame:
        """Read a service's raw trip records."""
        return self.read(service.table_name)

    def raw_by_service(self) -> dict[Service, DataFrame]:
        """Read the raw trip records of both services, keyed by service."""
        return {service: self.raw(service) for service in SERVICES}

    def deliveries(self) -> DataFrame:
        """Read all raw trip records as one DataFrame with a ``service`` column."""
        return union_services(self.raw_by_service())

    def trip_session(self) -> SparkSession:
        """Return a session that keeps the input size per task stable as the trip tables grow."""
        return small_task_session(
            self.spark, self._bytes_of(TRIP_TABLES), TRIP_BYTES_PER_TASK
        )

    def _bytes_of(self, tables: tuple[str, ...]) -> int:
        matches = folders.list_glob_matches(
            self.spark, f"{self.folder}/{{{','.join(tables)}}}.parquet"
        )
        return sum(folders.total_size(self.spark, entry.path) for entry in matches)
