"""Jobs that fit models to the trip data."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.learning import (
    anomalies,
    forecast,
    tariff,
    trip_models,
    zone_network,
    zone_rhythms,
)
from meterhouse.plans import inputs


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the zone-to-zone trip graph."""
    return zone_network.rank_zones_by_flow(*_read_trips_and_zones(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones."""
    return zone_network.compute_zone_travel_times(
        *_read_trips_and_zones(spark, data_dir)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the community."""
    return zone_network.detect_zone_communities(*_read_trips_and_zones(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return zone_rhythms.cluster_zone_profiles(*_read_trips_and_zones(spark, data_dir))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, history_weeks: int = forecast.HISTORY_WEEKS
) -> DataFrame:
    """Forecast each zone's daily pickups for the warehouse's last month from prior history."""
    trips, zones = _read_trips_and_zones(spark, data_dir)
    forecast_range = inputs.LAST_DAY.replace(day=1), inputs.LAST_DAY
    return forecast.forecast_zone_demand(trips, zones, *forecast_range, history_weeks)


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's base fare, per-mile rate and per-minute rate by regression."""
    return tariff.fit_tariffs(inputs.trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on the first year's trips and predict durations for later trips."""
    return trip_models.predict_durations(
        *_read_trips_and_zones(spark, data_dir), inputs.SECOND_YEAR_START
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a high-tip classifier on the first year's card-paid trips and score later ones."""
    return trip_models.predict_generous_tips(
        *_read_trips_and_zones(spark, data_dir), inputs.SECOND_YEAR_START
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips for detours, overcharging and meter faults against route and hour baselines."""
    return anomalies.score_trips(*_read_trips_and_zones(spark, data_dir))


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
