"""Joins to the zone dimension, which is broadcast when it is small enough."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.sizes import broadcast_if_small

ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")


def join_zone(
    rows: DataFrame,
    zones: DataFrame,
    on: str,
    how: str = "inner",
    **attributes: Column | str,
) -> DataFrame:
    """Join ``zones`` using join key ``on``, adding each attribute aliased to its keyword."""
    attribute_cols = (
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in attributes.items()
    )
    lookup_df = broadcast_if_small(
        zones.select(expr("location_id AS zone_key"), *attribute_cols)
    )
    return rows.join(lookup_df, expr(f"{on} = zone_key"), how).drop("zone_key")


def in_known_zones(rows: DataFrame, zones: DataFrame, *columns: str) -> DataFrame:
    """Filter to rows where each of ``columns`` contains a known zone id."""
    for column in columns:
        rows = join_zone(rows, zones, column)
    return rows


def with_known_zone_flag(
    rows: DataFrame, zones: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true where column ``on`` contains a known zone id, otherwise null."""
    return join_zone(rows, zones, on, "left", **{flag_col: "true"})


def count_trips_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``trip_count`` for each (pickup, dropoff) pair of known zones that has trips."""
    counts_df = trips.groupBy(*ROUTE_COLUMNS).agg(expr("count(*) AS trip_count"))
    return in_known_zones(counts_df, zones, *ROUTE_COLUMNS)
