"""Graph analysis of trips between zones: PageRank, shortest paths and community detection."""

from pyspark.sql import DataFrame

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.times import trip_seconds
from meterhouse.operators import graphs
from meterhouse.operators.communities import find_communities
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.warehouse.zones import (
    ROUTE_COLUMNS,
    in_known_zones,
    count_trips_by_route,
)

EDGE_COLUMNS = ("source", "target", "weight")
IS_INTER_ZONE = "pickup_location_id != dropoff_location_id"


def rank_zones_by_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's trip-weighted PageRank and its outbound and inbound trip counts."""
    edges = checkpoint_to_storage(
        count_trips_by_route(trips, zones).toDF(*EDGE_COLUMNS)
    )
    trip_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, in)"
        )
        .groupBy("node")
        .sum("out", "in")
    )
    scores = graphs.page_rank(zones.select("location_id"), edges)
    ranked = scores.join(trip_counts, "node", "left")
    return ranked.toDF("location_id", "score", "trips_out", "trips_in").fillna(0)


def compute_zone_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest paths between all connected zone pairs, weighted by median trip duration."""
    durations = trips.filter(
        f"{IS_INTER_ZONE} AND dropoff_datetime > pickup_datetime"
    ).select(*ROUTE_COLUMNS, trip_seconds().alias("seconds"))
    medians = exact_percentiles(
        durations, ROUTE_COLUMNS, "seconds", {"median": 0.5}, interpolate=False
    )
    valid_routes = in_known_zones(medians, zones, *ROUTE_COLUMNS)
    edges = checkpoint_to_storage(
        valid_routes.select(*ROUTE_COLUMNS, "median").toDF(*EDGE_COLUMNS)
    )
    paths = graphs.shortest_paths(edges)
    return paths.join(edges, ["source", "target"], "left").toDF(
        "from_location_id", "to_location_id", "seconds", "legs", "direct_seconds"
    )


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones that have trips into densely connected communities.

    The resulting modularity is at least that of grouping by borough.
    """
    edges = count_trips_by_route(trips, zones).toDF(*EDGE_COLUMNS)
    communities = find_communities(edges, zones.select("location_id", "borough"))
    return communities.toDF("location_id", "trip_count", "community_id", "modularity")
