"""Forecast daily pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide, zeroifnull

from meterhouse.folders import checkpoint_to_storage
from meterhouse.reports.demand import daily_zone_demand

# Lookback window for estimating weekday and zone shares: one year of full weeks.
HISTORY_WEEKS = 52
# Number of recent weeks used to estimate the current demand level.
LEVEL_WEEKS = 8
# Half-life of the exponential decay used to weight days in a zone's share of demand.
SHARE_HALF_LIFE_DAYS = 180


def forecast_zone_demand(
    trips: DataFrame,
    zones: DataFrame,
    start_date: date,
    end_date: date,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Forecast demand per zone and day in a date range from the preceding ``history_weeks``.

    The forecast is recent citywide weekly demand, times the weekday's share of the week, times
    the zone's share of the city. Each factor is estimated from many trips, so forecasts are stable
    even for low-volume zones. ``naive_trips`` is a seasonal naive baseline that repeats the last
    week before the range.
    """
    if history_weeks < LEVEL_WEEKS:
        raise ValueError(f"A forecast needs at least {LEVEL_WEEKS} weeks of history")
    demand_df = daily_zone_demand(
        trips, zones, start_date - timedelta(weeks=history_weeks), end_date
    )
    demand_df = checkpoint_to_storage(demand_df).selectExpr(
        "*", f"datediff(DATE '{start_date}', day) AS age", "weekday(day) AS weekday"
    )
    history_df = demand_df.filter("age > 0")

    decayed_sum = expr(
        f"sum(trip_count * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})) AS faded"
    )
    weekday_totals_df = history_df.groupBy("weekday").agg(
        expr(f"sum(trip_count) FILTER (WHERE age <= {7 * LEVEL_WEEKS}) AS recent"),
        expr("sum(trip_count) AS yearly"),
        decayed_sum,
    )
    _, recent_counts, yearly_counts, decayed_counts = zip(
        *sorted(weekday_totals_df.collect())
    )
    city_forecast = [
        sum(recent_counts) / LEVEL_WEEKS * count / max(sum(yearly_counts), 1)
        for count in yearly_counts
    ]
    zone_share = zeroifnull(try_divide("faded", lit(sum(decayed_counts))))

    last_week_df = history_df.filter("age <= 7").selectExpr(
        "location_id", "weekday", "trip_count AS naive_trips"
    )
    return (
        demand_df.filter("age <= 0")
        .join(last_week_df, ["location_id", "weekday"])
        .join(history_df.groupBy("location_id").agg(decayed_sum), "location_id")
        .withColumn("forecast_trips", lit(city_forecast)[col("weekday")] * zone_share)
        .withColumnRenamed("trip_count", "actual_trips")
        .select("location_id", "day", "actual_trips", "naive_trips", "forecast_trips")
    )
