"""Revenue reports by location, period, vendor and payment type. All sums are exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterhouse.functions.labels import payment_type_name_sql, vendor_name_sql
from meterhouse.functions.times import truncate_to_month
from meterhouse.services import AMOUNT_SUM_TYPE
from meterhouse.warehouse.zones import ROUTE_COLUMNS, join_zone

TOTAL_AMOUNT_SUM_SQL = f"CAST(sum(total_amount) AS {AMOUNT_SUM_TYPE})"


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts and revenue by service, year, borough and pickup zone.

    ``level`` is a row's number of grouping columns, which distinguishes subtotals from null keys.
    """
    hierarchy = ("service_type", "pickup_year", "borough", "pickup_location_id")
    year = expr("year(pickup_datetime) AS pickup_year")
    zone_totals = trips.groupBy("service_type", year, "pickup_location_id").agg(
        expr("count(*) AS trip_count"), expr("sum(total_amount) AS total_amount")
    )
    return (
        join_zone(zone_totals, zones, "pickup_location_id", "left", borough="borough")
        .rollup(*hierarchy)
        .agg(
            expr(f"{len(hierarchy)} - bit_count(grouping_id()) AS level"),
            expr("sum(trip_count) AS trip_count"),
            expr(f"{TOTAL_AMOUNT_SUM_SQL} AS total_amount"),
        )
        .select("level", *hierarchy, "trip_count", "total_amount")
    )


def quarterly_revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per service and quarter."""
    year_window = Window.partitionBy("service_type", "pickup_quarter").orderBy(
        "pickup_year"
    )
    previous_year_window = year_window.rangeBetween(-1, -1)
    growth_sql = (
        "try_divide(double(revenue - previous_revenue), double(previous_revenue))"
    )
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            "service_type",
            expr("year(pickup_datetime) AS pickup_year"),
            expr("quarter(pickup_datetime) AS pickup_quarter"),
        )
        .agg(expr("count(*) AS trip_count"), expr(f"{TOTAL_AMOUNT_SUM_SQL} AS revenue"))
        .withColumn("previous_revenue", F.max("revenue").over(previous_year_window))
        .withColumn("growth", expr(growth_sql))
    )


def vendor_payment_mix(trips: DataFrame) -> DataFrame:
    """Compute each service's monthly trip shares and tip rates by vendor and payment type."""
    tip_filter_sql = "FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)"
    month = truncate_to_month("pickup_datetime").alias("pickup_month")
    return (
        trips.groupBy(month, "service_type", "vendor_id", "payment_type")
        .agg(
            expr("count(*) AS trip_count"),
            expr(f"sum(tip_amount) {tip_filter_sql} AS tips"),
            expr(f"sum(fare_amount) {tip_filter_sql} AS fares"),
        )
        .selectExpr(
            "pickup_month",
            "service_type",
            "vendor_id",
            "payment_type",
            f"{vendor_name_sql('vendor_id')} AS vendor_name",
            f"{payment_type_name_sql('payment_type')} AS payment_type_name",
            "trip_count",
            "trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, service_type) AS share",
            "double(tips) / double(fares) AS tip_rate",
        )
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough pair, with one trip count column per service."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        expr("count_if(service_type = 'green') AS green_trips"),
        expr("count_if(service_type = 'yellow') AS yellow_trips"),
        expr("sum(total_amount) AS total_amount"),
    )
    routes = join_zone(routes, zones, "pickup_location_id", pickup_borough="borough")
    routes = join_zone(routes, zones, "dropoff_location_id", dropoff_borough="borough")
    total_trips = expr("green_trips + yellow_trips")
    origin_window = Window.partitionBy("pickup_borough")
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            expr("sum(green_trips) AS green_trips"),
            expr("sum(yellow_trips) AS yellow_trips"),
            expr(f"{TOTAL_AMOUNT_SUM_SQL} AS total_amount"),
        )
        .withColumn(
            "share_of_origin", total_trips / F.sum(total_trips).over(origin_window)
        )
    )
