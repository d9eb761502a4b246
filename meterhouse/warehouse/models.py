"""Star schema models, implemented as DataFrame transformations.

Models published as views are defined once, as SQL templates with a placeholder per input. The
view and the corresponding function share the same template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.labels import payment_type_name_sql, vendor_name_sql
from meterhouse.operators.dedup import dedup_min
from meterhouse.operators.relational import union_all
from meterhouse.warehouse.staging import STAGED_COLUMNS

# The natural key of a trip, in the order its values are concatenated for the trip id.
TRIP_KEY = (
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
# Non-key columns, which may differ between duplicates of a trip.
TRIP_DETAILS = tuple(name for name in STAGED_COLUMNS if name not in TRIP_KEY)

TRIPS_UNIONED_SQL = f"""
    SELECT {", ".join(STAGED_COLUMNS)} FROM {{stg_green_tripdata}}
    UNION ALL
    SELECT {", ".join(STAGED_COLUMNS)} FROM {{stg_yellow_tripdata}}
"""

VENDORS_SQL = f"""
    SELECT vendor_id, {vendor_name_sql("vendor_id")} AS vendor_name
    FROM {{int_trips_unioned}}
    GROUP BY vendor_id
"""

ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM {taxi_zone_lookup}"

MONTHLY_REVENUE_SQL = """
    SELECT revenue_month, pickup_location_id, service_type, borough, zone,
           trip_count, fare_amount, tip_amount, total_amount
    FROM (
        SELECT trunc(CAST(pickup_datetime AS date), 'month') AS revenue_month,
               pickup_location_id,
               service_type,
               count(*) AS trip_count,
               sum(fare_amount) AS fare_amount,
               sum(tip_amount) AS tip_amount,
               sum(total_amount) AS total_amount
        FROM {fact_trips}
        GROUP BY ALL
    )
    LEFT JOIN {dim_zones} ON location_id = pickup_location_id
"""


def int_trips_unioned(
    green: DataFrame, yellow: DataFrame, *, by_name: bool = True
) -> DataFrame:
    """Union the staged trips of both services, keeping duplicates.

    ``by_name=False`` aligns columns by position, matching how some existing tables were built.
    A yellow trip's improvement surcharge then ends up in ``ehail_fee``.
    """
    return union_all([green, yellow], by_name=by_name)


def dim_vendors(trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in staged trips, including those without a known name."""
    return trips.sparkSession.sql(VENDORS_SQL, int_trips_unioned=trips)


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension from the zone lookup, keyed by ``location_id``."""
    return lookup.sparkSession.sql(ZONES_SQL, taxi_zone_lookup=lookup)


def trip_id() -> Column:
    """Return the trip's surrogate key expression for staged rows with a ``service_type``."""
    return surrogate_key(TRIP_KEY)


def fact_trips(staged_df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate staged rows with a ``service_type`` to one row per trip, in a single shuffle.

    Conflicts between duplicates resolve to each column's minimum. The input may include fact rows,
    so this also merges new deliveries into an existing table. Input already partitioned by
    ``partition_cols``, which must match across a trip's duplicates, is not shuffled again.
    """
    projected_df = staged_df.selectExpr(
        "service_type", *STAGED_COLUMNS, *partition_cols
    )
    trips = dedup_min(projected_df, [*TRIP_KEY, *partition_cols])
    return trips.withColumn("trip_id", trip_id()).selectExpr(
        "trip_id",
        f"{vendor_name_sql('vendor_id')} AS vendor_name",
        f"{payment_type_name_sql('payment_type')} AS payment_type_name",
        "service_type",
        *STAGED_COLUMNS,
    )


def monthly_revenue_per_location(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips and sum revenue per pickup month, pickup zone and service.

    Zone names are joined after the aggregation to avoid a trip-level join.
    """
    return trips.sparkSession.sql(
        MONTHLY_REVENUE_SQL, fact_trips=trips, dim_zones=zones
    )
