"""Materialize the monthly revenue report and refresh only the partitions a delivery affects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterhouse.functions.times import truncate_to_month
from meterhouse.services import Service
from meterhouse.tables import Table, Warehouse
from meterhouse.warehouse import models
from meterhouse.warehouse.staging import stage_services

RawTrips = Mapping[Service, DataFrame]


def revenue_table(warehouse: Warehouse) -> Table:
    """Return the revenue report table, partitioned by service and month."""
    return warehouse.table(
        "monthly_revenue", partition_by=["service_type", "revenue_month"]
    )


def store_revenue(warehouse: Warehouse, raw_dfs: RawTrips, zones: DataFrame) -> None:
    """Fully rebuild the report table from all raw trips."""
    revenue_table(warehouse).replace(
        _build_revenue_report(raw_dfs, zones, refreshed=False)
    )


def refresh_revenue(
    warehouse: Warehouse, raw_dfs: RawTrips, delivery_dfs: RawTrips, zones: DataFrame
) -> None:
    """Rebuild the report partitions affected by a delivery, flagging their rows as ``refreshed``.

    ``raw_dfs`` holds all trips, including the delivery. Duplicates share a pickup month, so each
    partition is rebuilt from that month's rows alone, with range filters pushed down to the scan.
    """
    table = revenue_table(warehouse)
    staged_df = stage_services(delivery_dfs).withColumn(
        "revenue_month", truncate_to_month("pickup_datetime")
    )
    affected_partitions = table.partitions_of(staged_df)

    def get_affected_rows(service: Service) -> DataFrame:
        months = (month for name, month in affected_partitions if name == service.name)
        predicates = (_in_month_sql(service.pickup, month) for month in months)
        return raw_dfs[service].filter(" OR ".join(predicates) or "false")

    table.replace_partitions(
        _build_revenue_report(
            {s: get_affected_rows(s) for s in raw_dfs}, zones, refreshed=True
        )
    )


def _in_month_sql(pickup_col: str, month: str | None) -> str:
    if month is None:
        return f"{pickup_col} IS NULL"
    start = f"TIMESTAMP_NTZ '{month}'"
    return f"{pickup_col} >= {start} AND {pickup_col} < {start} + INTERVAL '1' MONTH"


def _build_revenue_report(
    raw_dfs: RawTrips, zones: DataFrame, refreshed: bool
) -> DataFrame:
    report_df = models.monthly_revenue_per_location(
        models.fact_trips(stage_services(raw_dfs)), zones
    )
    return report_df.withColumn("refreshed", lit(refreshed))
