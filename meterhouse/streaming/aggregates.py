"""Streaming aggregations whose state has one row per zone and period.

Each job starts a stream that maintains one warehouse table. ``every`` is the trigger
interval; see :func:`~meterhouse.streaming.running.start_stream`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.casts import amount_sql
from meterhouse.functions.times import truncate_to_month
from meterhouse.operators.relational import filter_not_null
from meterhouse.operators.timeline import activity_slots, sessions_from_slots
from meterhouse.quality.rules import ACCEPTED_PAYMENT_TYPES
from meterhouse.reports.raw_trips import daily_zone_stats
from meterhouse.services import Service
from meterhouse.streaming.running import start_upsert_stream
from meterhouse.tables import Warehouse
from meterhouse.warehouse.zones import join_zone, with_known_zone_flag

# Session gap: a zone's busy period ends after this long without a pickup.
QUIET_SECONDS = 30 * 60

ROW_CHECKS = {
    "null_vendor": "vendorid IS NULL",
    "null_pickup": "pickup_datetime IS NULL",
    "null_total": "total_amount IS NULL",
    "bad_payment": f"payment_type NOT IN {ACCEPTED_PAYMENT_TYPES}",
    "unknown_pickup_zone": "pulocationid IS NOT NULL AND pickup_known IS NULL",
    "unknown_dropoff_zone": "dolocationid IS NOT NULL AND dropoff_known IS NULL",
}


def track_daily_zone_stats(
    warehouse: Warehouse,
    service: Service,
    raw_trips: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SERVICE_daily_zone_stats`` from a stream of the service's raw trips."""
    table = warehouse.table(f"{service.name}_daily_zone_stats", partition_by=["month"])
    stats = daily_zone_stats(raw_trips, service).withColumn(
        "month", truncate_to_month("day")
    )
    return start_upsert_stream(stats, table, ["day", "dolocationid"], every)


def track_borough_demand(
    warehouse: Warehouse,
    deliveries: DataFrame,
    zones: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``borough_demand``: pickups and revenue in 1-hour windows with a 30-minute slide."""
    table = warehouse.table("borough_demand", partition_by=["month"])
    sliding_window = window("pickup_datetime", "60 minutes", "30 minutes")
    demand = (
        join_zone(deliveries, zones, "pulocationid", borough="borough")
        .withColumn("total_amount", expr(amount_sql("total_amount")))
        .groupBy(sliding_window["start"].alias("window_start"), "borough")
        .agg(expr("count(*) AS pickups"), expr("sum(total_amount) AS total_amount"))
        .withColumn("month", truncate_to_month("window_start"))
    )
    return start_upsert_stream(demand, table, ["window_start", "borough"], every)


def track_delivery_quality(
    warehouse: Warehouse,
    deliveries: DataFrame,
    zones: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``delivery_quality``: the number of rows failing each check, per delivery."""
    table = warehouse.table("delivery_quality", partition_by=["service"])
    flagged_df = with_known_zone_flag(deliveries, zones, "pulocationid", "pickup_known")
    flagged_df = with_known_zone_flag(
        flagged_df, zones, "dolocationid", "dropoff_known"
    )
    counts = flagged_df.groupBy("service", "file_month").agg(
        expr("count(*) AS row_count"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in ROW_CHECKS.items()
        ),
        expr(f"count_if({' OR '.join(ROW_CHECKS.values())}) AS failing_rows"),
    )
    return start_upsert_stream(counts, table, ["service", "file_month"], every)


def track_busy_periods(
    warehouse: Warehouse,
    service: Service,
    raw_trips: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SERVICE_pickup_slots``, the source table for :func:`busy_periods`.

    A late-arriving pickup can merge two sessions, but it only updates its own 30-minute slot.
    """
    table = warehouse.table(f"{service.name}_pickup_slots", partition_by=["month"])
    pickups = filter_not_null(raw_trips, "pulocationid", service.pickup)
    slots = activity_slots(pickups, "pulocationid", service.pickup, QUIET_SECONDS)
    slots = slots.withColumn("month", truncate_to_month("slot"))
    return start_upsert_stream(slots, table, ["pulocationid", "slot"], every)


def busy_periods(warehouse: Warehouse, service: Service) -> DataFrame:
    """Sessionize each zone's pickups into busy periods, including those still open."""
    slots = warehouse.read(f"{service.name}_pickup_slots")
    sessions = sessions_from_slots(slots, "pulocationid", QUIET_SECONDS)
    return sessions.toDF("pulocationid", "first_pickup", "last_pickup", "pickups")
