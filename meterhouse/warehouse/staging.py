"""Staging models that rename and cast raw trips of either service to a common 19-column schema.

The raw columns may be numbers, decimals or strings, so the same models work for both the raw
tables and the tables populated by the monthly loads.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from meterhouse.functions.casts import safe_cast_sql, strict_cast_sql
from meterhouse.operators.relational import time_range_sql, union_all
from meterhouse.services import GREEN, STAGING_TYPES, TIME_TYPE, YELLOW, Service

PickupWindow = tuple[datetime, datetime]

# Maps each staged column to its raw source column, in output order.
SOURCE_COLUMN_MAP = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "pickup_datetime": "pickup_datetime",
    "dropoff_datetime": "dropoff_datetime",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "trip_type": "trip_type",
    "fare_amount": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "ehail_fee": "ehail_fee",
    "improvement_surcharge": "improvement_surcharge",
    "total_amount": "total_amount",
    "payment_type": "payment_type",
}
STAGED_COLUMNS = tuple(SOURCE_COLUMN_MAP)

# Yellow cabs are street-hail only, so their files have neither of these columns.
YELLOW_CONSTANTS = {"trip_type": 1, "ehail_fee": 0}
# These two columns swap positions in the yellow staging schema, which positional unions rely on.
YELLOW_SWAPPED_COLUMNS = {
    "ehail_fee": "improvement_surcharge",
    "improvement_surcharge": "ehail_fee",
}
# Green meters are known to send malformed values for these codes; the trip is still usable.
TRY_CAST_COLUMNS = {GREEN: ("ratecodeid", "trip_type", "payment_type"), YELLOW: ()}


def stage_trips(
    raw_df: DataFrame,
    service: Service,
    *,
    window: PickupWindow | None = None,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stage a service's raw trips, dropping those without a vendor.

    An invalid cast fails the job, except in the service's ``TRY_CAST_COLUMNS``, where it yields
    null unless ``strict`` is set. ``window`` filters on pickup time (start inclusive, end
    exclusive), and ``keep`` lists raw columns to pass through.
    """
    filtered_df = raw_df.filter(_filter_condition_sql(raw_df, service, window))
    return filtered_df.selectExpr(
        *_select_expressions_sql(raw_df, service, strict), *keep
    )


def staging_view_sql(
    raw_df: DataFrame,
    raw_table_name: str,
    service: Service,
    window: PickupWindow | None = None,
) -> str:
    """Return the SQL equivalent of :func:`stage_trips` for the catalog table ``raw_table_name``."""
    columns = ", ".join(_select_expressions_sql(raw_df, service, strict=False))
    return f"SELECT {columns} FROM {raw_table_name} WHERE {_filter_condition_sql(raw_df, service, window)}"


def stage_services(
    raw_dfs: Mapping[Service, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Stage each service's raw trips and union them with a leading ``service_type`` column."""
    return union_services(
        {
            service: stage_trips(df, service, keep=keep)
            for service, df in raw_dfs.items()
        }
    )


def union_services(staged_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Union staged trips by column name, adding a leading ``service_type`` column."""
    return union_all(
        df.selectExpr(f"'{service.name}' AS service_type", "*")
        for service, df in staged_dfs.items()
    )


def _get_column_types(raw_df: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in raw_df.dtypes}


def _select_expressions_sql(
    raw_df: DataFrame, service: Service, strict: bool
) -> list[str]:
    raw_types = _get_column_types(raw_df)
    try_cast_cols = () if strict else TRY_CAST_COLUMNS[service]
    swapped_cols = YELLOW_SWAPPED_COLUMNS if service == YELLOW else {}

    def column_sql(name: str) -> str:
        source = SOURCE_COLUMN_MAP[name]
        if source not in service.common_columns:
            return (
                f"CAST({YELLOW_CONSTANTS[name]} AS {STAGING_TYPES[source]}) AS {name}"
            )
        column = service.column(source)
        if column not in raw_types:
            raise ValueError(f"The raw {service.name} trips lack the column {column}")
        cast = safe_cast_sql if source in try_cast_cols else strict_cast_sql
        return f"{cast(column, raw_types[column], STAGING_TYPES[source])} AS {name}"

    return [column_sql(swapped_cols.get(name, name)) for name in STAGED_COLUMNS]


def _filter_condition_sql(
    raw_df: DataFrame, service: Service, window: PickupWindow | None
) -> str:
    if window is None:
        return "vendorid IS NOT NULL"
    pickup_expr = strict_cast_sql(
        service.pickup, _get_column_types(raw_df)[service.pickup], TIME_TYPE
    )
    return f"vendorid IS NOT NULL AND {time_range_sql(pickup_expr, *window)}"
