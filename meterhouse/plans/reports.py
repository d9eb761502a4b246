"""Jobs that build exact and approximate trip reports."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.folders import checkpoint_to_storage
from meterhouse.operators import bloom
from meterhouse.operators.relational import sort_rows
from meterhouse.plans import inputs
from meterhouse.reports import demand, estimates, raw_trips, revenue, timing
from meterhouse.services import RIDE_KEY, TIME_COLUMNS, YELLOW
from meterhouse.tables import Warehouse
from meterhouse.warehouse.zones import ROUTE_COLUMNS


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw yellow trip with its pickup and dropoff borough and zone."""
    raw_df = inputs.dataset(spark, data_dir).raw(YELLOW)
    return raw_trips.trips_with_zones(raw_df, YELLOW, inputs.zones(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return up to ``count`` enriched yellow trips, unordered, scanning only as much as needed."""
    return trips_with_zones(spark, data_dir).limit(count)


def daily_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw yellow trips per dropoff day and zone, sorted by day and then zone."""
    stats = raw_trips.daily_zone_stats(
        inputs.dataset(spark, data_dir).raw(YELLOW), YELLOW
    )
    return sort_rows(stats, "day", "dolocationid")


@inputs.in_small_tasks
def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by service, year, borough and pickup zone, with subtotals at every level."""
    return revenue.revenue_rollup(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


@inputs.in_small_tasks
def quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each service's quarterly revenue."""
    return revenue.quarterly_revenue_growth(inputs.trips(spark, data_dir))


@inputs.in_small_tasks
def vendor_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each month down by vendor and payment type, with shares and tip rates."""
    return revenue.vendor_payment_mix(inputs.trips(spark, data_dir))


@inputs.in_small_tasks
def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue between each pair of boroughs."""
    return revenue.borough_flow_matrix(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


@inputs.in_small_tasks
def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each service's ten busiest routes in each month."""
    return demand.top_routes_per_month(
        inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


@inputs.in_small_tasks
def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's pickups, dropoffs and net inflow by weekday and hour."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return demand.hourly_demand_profile(trips, zones)


@inputs.in_small_tasks
def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per zone with a rolling weekly total and anomaly score."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return demand.rolling_zone_demand(trips, zones, inputs.FIRST_DAY, inputs.LAST_DAY)


@inputs.in_small_tasks
def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration per route and year."""
    return timing.route_duration_percentiles(inputs.trips(spark, data_dir))


@inputs.in_small_tasks
def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per service and day."""
    return timing.peak_concurrent_trips(inputs.trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each dropoff to the next pickup in the same zone."""
    # The report reads the trips several times, so checkpoint them to deduplicate only once.
    trips = checkpoint_to_storage(
        inputs.trips(spark, data_dir).select("trip_id", *ROUTE_COLUMNS, *TIME_COLUMNS)
    )
    return timing.next_pickup_wait(trips)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per delivery and use them to estimate distinct rides per month and year."""
    sketches = estimates.monthly_ride_sketches(inputs.deliveries(spark, data_dir))
    stored_sketches = Warehouse.fresh(spark).table("ride_sketches").replace(sketches)
    return estimates.distinct_trips_by_period(stored_sketches)


@inputs.in_small_tasks
def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of the fare per service and month."""
    return estimates.fare_quantiles(inputs.trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes (heavy hitters) by their share of each service's rows."""
    return estimates.frequent_routes(inputs.deliveries(spark, data_dir))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the first year's yellow ride keys and probe it with later keys."""
    key_columns = YELLOW.columns(RIDE_KEY)
    existing_df, incoming_df = inputs.split_by_delivery_year(
        inputs.dataset(spark, data_dir).raw(YELLOW)
    )
    bloom_filter = bloom.build_filter(
        existing_df, key_columns, expected_keys=existing_df.count()
    )
    stored_filter = (
        Warehouse.fresh(spark).table("loaded_rides_filter").replace(bloom_filter)
    )
    return bloom.probe_filter(
        incoming_df.select(*key_columns).distinct(),
        key_columns,
        stored_filter,
        "maybe_loaded",
    )


@inputs.in_small_tasks
def stratified_trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Draw a reproducible development sample, stratified by service and month."""
    return estimates.trip_sample(inputs.trips(spark, data_dir), fraction, seed).select(
        "trip_id",
        "service_type",
        "pickup_month",
        "pickup_datetime",
        "total_amount",
        "weight",
    )
