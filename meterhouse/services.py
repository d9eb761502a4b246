"""Column definitions, data types and trip keys for the green and yellow taxi services."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.months import format_month

TIME_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(18,3)"
AMOUNT_SUM_TYPE = "decimal(28,3)"
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


@dataclass(frozen=True)
class Service:
    """A taxi service and the standard columns of its files, in their standard order.

    Each service has its own prefix for the two timestamp columns. A column's name without
    that prefix is its *common* name.
    """

    name: str
    time_prefix: str
    common_columns: tuple[str, ...]

    def column(self, common_name: str) -> str:
        """Return the column name used in this service's files and raw tables."""
        return (
            self.time_prefix + common_name
            if common_name in TIME_COLUMNS
            else common_name
        )

    def columns(self, common_names: Iterable[str] | None = None) -> list[str]:
        """Return service-specific column names, defaulting to all standard columns."""
        return [self.column(name) for name in common_names or self.common_columns]

    @property
    def pickup(self) -> str:
        return self.column("pickup_datetime")

    @property
    def dropoff(self) -> str:
        return self.column("dropoff_datetime")

    @property
    def table_name(self) -> str:
        return f"{self.name}_tripdata"

    def csv_name(self, month: date) -> str:
        """Return the name of the decompressed CSV file for a month."""
        return f"{self.table_name}_{format_month(month)}.csv"

    def schema(self, types: Mapping[str, str]) -> dict[str, str]:
        """Map this service's columns listed in ``types`` to their types, in standard order."""
        return {
            self.column(name): types[name]
            for name in self.common_columns
            if name in types
        }

    def in_common_names(self, df: DataFrame) -> DataFrame:
        """Strip the service prefix from the two timestamp column names."""
        return df.withColumnsRenamed({self.column(name): name for name in TIME_COLUMNS})


GREEN = Service(
    "green",
    "lpep_",
    (
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)
YELLOW = Service(
    "yellow",
    "tpep_",
    (
        "vendorid",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)
SERVICES = (GREEN, YELLOW)

# Three increasingly strict deduplication keys. A trip resent with a corrected fare
# matches on RIDE_KEY but not on METERED_KEY.
RIDE_KEY = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
METERED_KEY = (*RIDE_KEY, "fare_amount", "trip_distance")
BILLED_KEY = (*METERED_KEY, "passenger_count", "total_amount")
# Identifies a ride in a union of multiple services.
SERVICE_RIDE_KEY = ("service", *RIDE_KEY)


def _column_types(
    *, ids: str, counts: str, amounts: str, **overrides: str
) -> dict[str, str]:
    """Map every common column to a type, in green's column order since green has them all."""
    return {
        **dict.fromkeys(GREEN.common_columns, amounts),
        **dict.fromkeys(
            ("vendorid", "ratecodeid", "pulocationid", "dolocationid"), ids
        ),
        **dict.fromkeys(("passenger_count", "payment_type", "trip_type"), counts),
        **dict.fromkeys(TIME_COLUMNS, TIME_TYPE),
        "store_and_fwd_flag": "string",
        **overrides,
    }


# Raw tables: all columns are numeric except the timestamps and the flag.
NUMERIC_TYPES = _column_types(ids="bigint", counts="bigint", amounts="double")
# Append-only load: IDs keep their source text.
TEXT_ID_TYPES = _column_types(ids="string", counts="int", amounts="double")
# Partitioned load and external tables: IDs keep their source text, and amounts are exact decimals.
EXACT_TYPES = _column_types(
    ids="string", counts="bigint", amounts="decimal(38,9)", trip_type="string"
)
# Warehouse staging, which excludes the congestion surcharge.
STAGING_TYPES = _column_types(
    ids="bigint", counts="int", amounts=AMOUNT_TYPE, ratecodeid="int"
)
del STAGING_TYPES["congestion_surcharge"]


def service_named(service: Service | str) -> Service:
    """Look up a service by name, raising ``ValueError`` unless it is green or yellow."""
    for candidate in SERVICES:
        if service in (candidate, candidate.name):
            return candidate
    raise ValueError(f"Unknown service {service!r}: expected 'green' or 'yellow'")


def union_services(dfs_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Union the services' DataFrames by common column name, with a leading ``service`` column.

    Columns missing from a service are filled with nulls.
    """
    combined_df, *other_dfs = (
        service.in_common_names(df).selectExpr(f"'{service.name}' AS service", "*")
        for service, df in dfs_by_service.items()
    )
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    return combined_df
