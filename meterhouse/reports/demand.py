"""Trip demand reports: top routes, hour-of-week profiles and daily time series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    desc,
    explode,
    expr,
    row_number,
    stddev_samp,
    when,
)

from meterhouse.functions.labels import zone_label
from meterhouse.functions.times import day_range, truncate_to_month
from meterhouse.warehouse.zones import ROUTE_COLUMNS, join_zone

HOURS_PER_WEEK = 7 * 24
BASELINE_DAYS = 28


def top_routes_per_month(
    trips: DataFrame, zones: DataFrame, count: int = 10
) -> DataFrame:
    """Return the busiest routes between known zones per service and month; zone ids break ties."""
    month = truncate_to_month("pickup_datetime").alias("pickup_month")
    routes = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("service_type", month, *ROUTE_COLUMNS)
        .agg(expr("count(*) AS trip_count"))
    )
    routes = join_zone(routes, zones, "pickup_location_id", pickup_loc=zone_label())
    routes = join_zone(routes, zones, "dropoff_location_id", dropoff_loc=zone_label())
    month_window = Window.partitionBy("pickup_month", "service_type")
    rank_window = month_window.orderBy(desc("trip_count"), *ROUTE_COLUMNS)
    return routes.select(
        "service_type",
        "pickup_month",
        row_number().over(rank_window).alias("route_rank"),
        *ROUTE_COLUMNS,
        "pickup_loc",
        "dropoff_loc",
        "trip_count",
    ).filter(f"route_rank <= {count}")


def hourly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs for every zone, weekday (1 is Monday) and hour."""

    def build_stack_args(event_type: str) -> str:
        week_hour = f"weekday({event_type}_datetime) * 24 + hour({event_type}_datetime)"
        return f"{event_type == 'pickup'}, {event_type}_location_id, {week_hour}"

    stack_expr = f"stack(2, {build_stack_args('pickup')}, {build_stack_args('dropoff')}) AS (is_pickup, location_id, week_hour)"
    counts = (
        trips.selectExpr(stack_expr)
        .groupBy("location_id", "week_hour")
        .agg(
            expr("count_if(is_pickup) AS starts"),
            expr("count_if(NOT is_pickup) AS stops"),
        )
    )
    spine = zones.selectExpr(
        "location_id", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) week_hour"
    )
    return spine.join(counts, ["location_id", "week_hour"], "left").selectExpr(
        "location_id",
        "int(week_hour DIV 24) + 1 AS weekday",
        "week_hour % 24 AS hour",
        "zeroifnull(starts) AS pickups",
        "zeroifnull(stops) AS dropoffs",
        "zeroifnull(stops - starts) AS net_inflow",
    )


def daily_zone_demand(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the ``trip_count`` per pickup zone and ``day`` in a range, filling gaps with 0."""
    start_sql = f"DATE '{first_day}'"
    end_sql = f"DATE '{last_day}'"
    counts = (
        trips.selectExpr(
            "pickup_location_id AS location_id", "to_date(pickup_datetime) AS day"
        )
        .filter(f"day BETWEEN {start_sql} AND {end_sql}")
        .groupBy("location_id", "day")
        .count()
    )
    spine = zones.select(
        "location_id", explode(day_range(start_sql, end_sql)).alias("day")
    )
    return spine.join(counts, ["location_id", "day"], "left").selectExpr(
        "location_id", "day", "zeroifnull(count) AS trip_count"
    )


def rolling_zone_demand(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily zone pickups with a rolling 7-day sum and a trailing-baseline z-score."""
    zone_window = Window.partitionBy("location_id").orderBy("day")
    baseline_window = zone_window.rowsBetween(-BASELINE_DAYS, -1)
    has_full_baseline = row_number().over(zone_window) > BASELINE_DAYS
    return (
        daily_zone_demand(trips, zones, first_day, last_day)
        .withColumns(
            {
                "trips_7d": F.sum("trip_count").over(zone_window.rowsBetween(-6, 0)),
                "baseline": when(
                    has_full_baseline, avg("trip_count").over(baseline_window)
                ),
                "spread": stddev_samp("trip_count").over(baseline_window),
            }
        )
        .withColumn("z_score", expr("try_divide(trip_count - baseline, spread)"))
        .drop("spread")
    )
