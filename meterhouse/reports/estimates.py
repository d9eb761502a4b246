"""Approximations from sketches and samples, for when exact results are not worth a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    substring_index,
)

from meterhouse.functions.keys import fingerprint
from meterhouse.functions.times import month_key, truncate_to_month
from meterhouse.operators.relational import filter_not_null
from meterhouse.operators.sampling import stratified_sample
from meterhouse.services import RIDE_KEY
from meterhouse.warehouse.models import TRIP_KEY

# A sketch of 2^14 registers takes 16 kB and has a relative standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def monthly_ride_sketches(deliveries: DataFrame) -> DataFrame:
    """Summarise each delivery by its ``row_count`` and a HyperLogLog sketch of its ``rides``."""
    return deliveries.groupBy("service", "file_month").agg(
        expr("count(*) AS row_count"),
        hll_sketch_agg(fingerprint(RIDE_KEY), SKETCH_BITS).alias("rides"),
    )


def distinct_trips_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct trips per month, year and ``all`` time."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        sketches.withColumn("month", month_key("file_month"))
        .withColumn("period", explode(periods))
        .groupBy("service", "period")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(rides)) AS distinct_trips"),
        )
    )


def fare_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of positive fares per service and month; each is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        trips.filter("pickup_datetime IS NOT NULL AND fare_amount > 0")
        .groupBy(
            "service_type", truncate_to_month("pickup_datetime").alias("pickup_month")
        )
        .agg(
            expr("count(*) AS trip_count"),
            percentile_approx("fare_amount", fractions, QUANTILE_ACCURACY).alias(
                "fares"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent"))
        .withColumn("fare_amount", expr("fares[place]"))
        .select("service_type", "pickup_month", "percent", "trip_count", "fare_amount")
    )


def frequent_routes(deliveries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the routes with more than ``min_share`` of a service's rows.

    Route cardinality is low enough that a task's exact counts take no more space than a
    frequent-items sketch, so ``estimated_rows`` is in fact exact.
    """
    routes = (
        filter_not_null(deliveries, "pulocationid", "dolocationid")
        .groupBy("service", "pulocationid", "dolocationid")
        .agg(expr("count(*) AS estimated_rows"))
    )
    # Safe to broadcast: one row per service.
    totals = broadcast(
        routes.groupBy("service").agg(expr("sum(estimated_rows) service_rows"))
    )
    return routes.join(totals, "service").filter(
        f"estimated_rows > {min_share} * service_rows"
    )


def trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted sample stratified to cover every service and pickup month."""
    with_month = trips.withColumn("pickup_month", truncate_to_month("pickup_datetime"))
    return stratified_sample(
        with_month, ["service_type", "pickup_month"], TRIP_KEY, fraction, seed
    )
