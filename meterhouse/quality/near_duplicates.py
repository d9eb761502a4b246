"""Clustering of near-duplicate trips: the same ride resent with a corrected fare or clock drift.

Two trips are linked if they share service, vendor and zones, and both their pickup and dropoff
times are within a tolerance. The algorithm avoids pairwise comparison of trips:

1. Trips with the same pickup second and dropoff *cell* (a short time bucket) are always linked,
   so any number of them can be aggregated into one *span*.
2. Within each bounded *tile* of cells, consecutive linked spans are grouped into *runs*, and
   spans with no possible match are dropped. This resolves nearly all trips.
3. The remaining spans are joined to neighbouring cells, each of which holds at most a few spans,
   and linked runs are merged using connected components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, last, lead

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.times import epoch_seconds
from meterhouse.operators.components import connected_components, relabel
from meterhouse.operators.relational import filter_not_null, join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small

BLOCKING_KEY = (
    "service_type",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
)
SPAN_KEY = (*BLOCKING_KEY, "pickup", "dropoff_cell")
TILE_CELLS = 600


def cluster_resent_trips(trips: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Return ``trip_id``, ``cluster_id`` and ``cluster_size`` for trips with a near-duplicate.

    Links are followed transitively. A cluster's id is its smallest trip id. ``trips`` may contain
    exact duplicates, so staged rows with trip ids need not be deduplicated first.
    """
    cell_seconds = tolerance_seconds + 1
    trip_times = filter_not_null(
        trips, *BLOCKING_KEY, "pickup_datetime", "dropoff_datetime"
    ).select(
        "trip_id",
        *BLOCKING_KEY,
        epoch_seconds("pickup_datetime").alias("pickup"),
        epoch_seconds("dropoff_datetime").alias("dropoff"),
    )
    trip_times = trip_times.withColumn(
        "dropoff_cell", expr(f"floor(dropoff / {cell_seconds})")
    )
    spans = trip_times.groupBy(*SPAN_KEY).agg(
        expr(f"floor(pickup / {cell_seconds}) AS pickup_cell"),
        expr(
            "struct(pickup, min(dropoff) AS earliest, max(dropoff) AS latest) AS span"
        ),
        expr("count(*) AS row_count"),
    )
    runs = checkpoint_to_storage(_runs_within_tiles(spans, tolerance_seconds))
    components = connected_components(_links_between_runs(runs, tolerance_seconds))

    members = trip_times.join(
        broadcast_if_small(runs.select(*SPAN_KEY, "run")), list(SPAN_KEY)
    )
    members = checkpoint_to_storage(
        relabel(members.select("trip_id", "run").distinct(), "run", components)
    )
    clusters = members.groupBy("run").agg(
        expr("min(trip_id) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    return join_nulls_equal(members, clusters.filter("cluster_size > 1"), ["run"]).drop(
        "run"
    )


def _are_linked_sql(left: str, right: str, tolerance_seconds: int) -> str:
    return (
        f"abs({left}.pickup - {right}.pickup) <= {tolerance_seconds}"
        f" AND {left}.earliest - {right}.latest <= {tolerance_seconds}"
        f" AND {right}.earliest - {left}.latest <= {tolerance_seconds}"
    )


def _runs_within_tiles(spans: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Keep spans that may be in a cluster, setting ``run`` to the key of their run's first span."""
    cell_columns = ("pickup_cell", "dropoff_cell")
    tile_columns = {
        f"{cell}_tile": expr(f"floor({cell} / {TILE_CELLS})") for cell in cell_columns
    }
    tile_window = Window.partitionBy(*tile_columns, *BLOCKING_KEY).orderBy(
        "pickup", "dropoff_cell"
    )
    on_tile_boundary = " OR ".join(
        f"pmod({cell} + 1, {TILE_CELLS}) < 2" for cell in cell_columns
    )
    has_neighbour = (
        f"least(pickup - previous.pickup, next_pickup - pickup) <= {tolerance_seconds}"
    )
    run_start = f"if({_are_linked_sql('previous', 'span', tolerance_seconds)}, NULL, struct({', '.join(SPAN_KEY)}))"
    return (
        spans.withColumns(tile_columns)
        .withColumns(
            {
                "previous": lag("span").over(tile_window),
                "next_pickup": lead("pickup").over(tile_window),
            }
        )
        .filter(f"row_count > 1 OR {has_neighbour} OR {on_tile_boundary}")
        .withColumn("run", last(expr(run_start), ignorenulls=True).over(tile_window))
        .select(*SPAN_KEY, "pickup_cell", "span", "run")
    )


def _links_between_runs(runs: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the edges between runs that have linked spans.

    Each span probes its own and the next pickup cell, across the three nearest dropoff cells.
    """
    probes = runs.selectExpr(
        *BLOCKING_KEY,
        "span AS probe",
        "run AS a",
        "dropoff_cell",
        "explode(sequence(pickup_cell, pickup_cell + 1)) AS pickup_cell",
    ).withColumn(
        "dropoff_cell", expr("explode(sequence(dropoff_cell - 1, dropoff_cell + 1))")
    )
    return (
        probes.join(runs, [*BLOCKING_KEY, "pickup_cell", "dropoff_cell"])
        .filter(_are_linked_sql("probe", "span", tolerance_seconds))
        .selectExpr("a", "run AS b")
    )
