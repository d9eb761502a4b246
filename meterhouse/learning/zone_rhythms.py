"""Cluster zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse.folders import checkpoint_to_storage
from meterhouse.warehouse.zones import in_known_zones

HOURS = range(24)
MAX_ITERATIONS = 1000
MAX_STARTS = 20
# Centroid movement below this threshold is rounding error, not a change in cluster assignments.
CONVERGENCE_TOLERANCE = 1e-10


def cluster_zone_profiles(
    trips: DataFrame, zones: DataFrame, k: int = 4, min_trips: int = 20
) -> DataFrame:
    """Run k-means on the 24 hourly pickup shares of zones with at least ``min_trips`` pickups.

    ``cluster_id`` is the smallest zone id in the cluster, and ``distance`` is the Euclidean
    distance from a zone's profile to its cluster centroid.
    """
    profiles = checkpoint_to_storage(
        build_hourly_profiles(trips, zones).filter(f"trip_count >= {min_trips}")
    )
    assignments = _assign_clusters(
        profiles, profiles.select("profile").distinct().limit(k).count()
    )
    centroids = assignments.groupBy("cluster").agg(
        expr("min(location_id) AS cluster_id"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS centre"
        ),
    )
    squared_diffs = "zip_with(profile, centre, (share, usual) -> pow(share - usual, 2))"
    return assignments.join(centroids, "cluster").selectExpr(
        "location_id",
        "trip_count",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0d, (total, square) -> total + square)) AS distance",
    )


def build_hourly_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each known zone's ``trip_count`` and ``profile``, its share of pickups per hour."""
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    hourly_counts = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy(
            expr("pickup_location_id AS location_id"),
            expr("hour(pickup_datetime) hour"),
        )
        .count()
    )
    return (
        in_known_zones(hourly_counts, zones, "location_id")
        .groupBy("location_id")
        .agg(expr("sum(count) AS trip_count"), expr(f"array({shares}) AS profile"))
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` column, retrying k-means with a new seed if any cluster is empty."""
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        predictionCol="cluster", k=k, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
    )
    for seed in range(MAX_STARTS):
        model = kmeans.setSeed(seed).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df)
    raise RuntimeError(f"Found no division into {k} clusters in {MAX_STARTS} starts")
