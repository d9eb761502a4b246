"""Exploratory reports on one service's raw trips, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.casts import amount_sql
from meterhouse.functions.labels import zone_label
from meterhouse.functions.times import truncate_to_day
from meterhouse.services import Service
from meterhouse.warehouse.zones import join_zone


def trips_with_zones(
    raw_trips: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Add pickup and dropoff zone labels, dropping trips with a null or unknown zone."""
    labelled = join_zone(raw_trips, zones, "pulocationid", pickup_loc=zone_label())
    labelled = join_zone(labelled, zones, "dolocationid", dropoff_loc=zone_label())
    return labelled.select(
        service.pickup, service.dropoff, "total_amount", "pickup_loc", "dropoff_loc"
    )


def daily_zone_stats(raw_trips: DataFrame, service: Service) -> DataFrame:
    """Return the row count, maximum total and maximum passenger count per dropoff day and zone.

    ``raw_trips`` may be a streaming DataFrame.
    """
    return raw_trips.groupBy(
        truncate_to_day(service.dropoff).alias("day"), "dolocationid"
    ).agg(
        expr("count(*) AS count"),
        expr("max(total_amount) AS max_total_amount"),
        expr("max(passenger_count) AS max_passenger_count"),
    )


def daily_pickup_totals(raw_trips: DataFrame) -> DataFrame:
    """Return the row count, late-arriving row count and total amount per ``pickup_date``."""
    return raw_trips.groupBy("pickup_date").agg(
        expr("count(*) AS row_count"),
        expr("count_if(file_month > trunc(pickup_date, 'month')) AS late_rows"),
        expr(f"sum({amount_sql('total_amount')}) AS total_amount"),
    )
