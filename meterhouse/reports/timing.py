"""Reports on trip duration, peak concurrency and wait time until the next pickup."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from meterhouse.functions.times import seconds_between, trip_seconds
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.relational import filter_not_null
from meterhouse.operators.timeline import daily_peak_overlap, with_next_event
from meterhouse.warehouse.zones import ROUTE_COLUMNS


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration per route and year."""
    durations = (
        filter_not_null(trips, *ROUTE_COLUMNS)
        .filter("dropoff_datetime > pickup_datetime")
        .withColumns(
            {"pickup_year": year("pickup_datetime"), "seconds": trip_seconds()}
        )
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    percentiles = exact_percentiles(
        durations, ["pickup_year", *ROUTE_COLUMNS], "seconds", quantiles
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Find the peak concurrent trip count per service and day, and when it was first reached."""
    peaks = daily_peak_overlap(
        trips, "service_type", "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnRenamed("peak", "peak_trips")


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Compute the time from each dropoff to the next pickup in the same zone, across services."""
    dropoffs = trips.filter(
        "dropoff_location_id IS NOT NULL AND dropoff_datetime >= pickup_datetime"
    ).select("trip_id", "dropoff_location_id", "dropoff_datetime")
    with_next_pickup = with_next_event(
        dropoffs,
        key="dropoff_location_id",
        time="dropoff_datetime",
        events=trips.select("pickup_location_id", "pickup_datetime"),
        result="next_pickup_datetime",
    )
    return with_next_pickup.withColumn(
        "wait_seconds", seconds_between("dropoff_datetime", "next_pickup_datetime")
    )
