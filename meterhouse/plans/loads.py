"""Jobs that load and merge trips into warehouse tables.

Several jobs rerun their last step to simulate a scheduler retrying a step whose outcome is
unknown. These steps are idempotent.
"""

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from meterhouse import folders
from meterhouse.functions.times import Period, truncate_to_month
from meterhouse.loading import corrections, daily_partitions, refresh
from meterhouse.loading.catch_up import catch_up, summarize_audit_by_month
from meterhouse.loading.monthly import (
    APPEND_ONLY,
    PARTITIONED,
    MonthlyLoader,
    audit_frame,
    with_hex_ids,
)
from meterhouse.loading.requests import run_requests
from meterhouse.months import months_in_range
from meterhouse.operators.merge import insert_new_rows
from meterhouse.operators.relational import union_all
from meterhouse.plans import inputs
from meterhouse.reports.raw_trips import daily_pickup_totals
from meterhouse.services import GREEN, METERED_KEY, YELLOW, Service, union_services
from meterhouse.session import create_small_dataframe
from meterhouse.sources.trip_files import list_trip_files
from meterhouse.tables import Warehouse
from meterhouse.warehouse import models
from meterhouse.warehouse.staging import stage_services

log = logging.getLogger(__name__)

# Time of day at which each service's load runs on the first of the month.
SCHEDULE = {GREEN: time(9), YELLOW: time(10)}


def load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months into each service's append-only table and return the union of both."""
    with inputs.published_files(spark, data_dir) as source:
        return _load_all_months(
            MonthlyLoader(Warehouse.fresh(spark), source, APPEND_ONLY)
        )


def load_month_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all months, merge them into tables partitioned by pickup date, and return the union."""
    landing_dir = folders.create_checkpoint_subdir(spark, "landing")
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, PARTITIONED, landing_dir)
        return with_hex_ids(_load_all_months(loader))


def scheduled_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the partitioned load for each month in the warehouse's range and return the audit log."""
    months = months_in_range(inputs.FIRST_DAY, inputs.LAST_DAY)
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, PARTITIONED)

        def run_schedule(service: Service) -> DataFrame:
            logical_dates = (
                datetime.combine(month, SCHEDULE[service]) for month in months
            )
            return audit_frame(
                spark, loader.run_scheduled(service, *logical_dates)
            ).selectExpr(
                "service",
                f"CAST(file_month || ' {SCHEDULE[service]}' AS timestamp_ntz) AS logical_date",
                "filename",
                "status",
                "rows_read",
                "rows_inserted",
                "dates_touched",
            )

        return union_all(inputs.run_per_service(spark, run_schedule).values())


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run catch-up loads through 2019, then July 2021, and return each month's final status."""
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, APPEND_ONLY)

        def run_catch_up_loads(service: Service) -> DataFrame:
            catch_up(loader, service, inputs.FIRST_DAY, "2019-12")
            return catch_up(loader, service, inputs.FIRST_DAY, "2021-07")

        audits = inputs.run_per_service(spark, run_catch_up_loads)
    return summarize_audit_by_month(union_all(audits.values())).selectExpr(
        "service",
        "file_month",
        "status",
        "rows_read AS rows_staged",
        "rows_before",
        "rows_inserted",
        "rows_after",
    )


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    service: Service = GREEN,
    start_month: str = "2019-01",
    end_month: str = "2019-12",
) -> DataFrame:
    """Load a partitioned table except for a month range, backfill it, and return the table."""
    missing_months = months_in_range(start_month, end_month)
    with inputs.published_files(spark, data_dir, service) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, PARTITIONED)
        loader.load_months(
            service,
            [m for m in loader.published_months(service) if m not in missing_months],
        )
        loader.backfill(service, start_month, end_month)
    return with_hex_ids(service.in_common_names(loader.read(service)))


def run_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run operator backfill requests, returning results per request and month."""
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, PARTITIONED)
        return run_requests(
            loader, inputs.dataset(spark, data_dir).read("backfill_requests")
        )


def revenue_from_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly files into partitioned tables, then build the fact table and monthly revenue."""
    warehouse = Warehouse.fresh(spark)
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(warehouse, source, PARTITIONED)

        def load_service(service: Service) -> DataFrame:
            loader.load_months(service, loader.published_months(service))
            return loader.read(service)

        loaded_by_service = inputs.run_per_service(spark, load_service)
    trips = warehouse.table("fact_trips").replace(
        models.fact_trips(stage_services(loaded_by_service))
    )
    return models.monthly_revenue_per_location(trips, inputs.zones(spark, data_dir))


def ingest_trips_and_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh green trips from Parquet and zones from CSV, and return each table's row count."""
    warehouse = Warehouse.fresh(spark)
    trips_path = inputs.dataset(spark, data_dir).path(GREEN.table_name)
    with inputs.zone_file(spark, data_dir) as zones_path:
        refresh.ingest_trips_and_zones(warehouse, trips_path, zones_path)
        counts = refresh.ingest_trips_and_zones(warehouse, trips_path, zones_path)
    return create_small_dataframe(
        spark, counts.items(), "table_name string, row_count bigint"
    )


def reload_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``yellow_taxi_data`` from all error-free yellow files, keeping duplicates."""
    table = Warehouse.fresh(spark).table("yellow_taxi_data")
    with inputs.published_files(spark, data_dir, YELLOW) as source:
        refresh.reload_whole_files(
            table, YELLOW, list_trip_files(spark, source, [YELLOW])
        )
    log.info("Rebuilt as %s", table.definition())
    return table.read()


def partitioned_range_query(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 1, 1),
    end: datetime = datetime(2019, 2, 1),
) -> DataFrame:
    """Partition yellow trips by pickup date and total a range by day using partition pruning."""
    raw_df = inputs.dataset(spark, data_dir).raw(YELLOW)
    partitioned_trips = daily_partitions.store_by_pickup_date(
        Warehouse.fresh(spark), YELLOW, raw_df
    )
    return daily_pickup_totals(
        daily_partitions.filter_by_pickup_range(partitioned_trips, YELLOW, start, end)
    )


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later yellow deliveries into the first year's, matching on key columns, not hashes."""
    raw_df = inputs.dataset(spark, data_dir).raw(YELLOW)
    existing_df, incoming_df = inputs.split_by_delivery_year(
        raw_df.withColumn("pickup_month", truncate_to_month(YELLOW.pickup))
    )
    table = Warehouse.fresh(spark).table(
        YELLOW.table_name, partition_by=["pickup_month"]
    )
    table.replace(existing_df)
    for _ in range(2):
        audit = insert_new_rows(
            table, incoming_df, YELLOW.columns(METERED_KEY), places=incoming_df
        )
        log.info("Merged: %s", audit)
    return table.read().select(*raw_df.columns)


def upsert_trip_corrections(
    spark: SparkSession, data_dir: str, period: Period = "month"
) -> DataFrame:
    """Upsert the yellow deliveries a year at a time, keeping each ride's latest row."""
    warehouse = Warehouse.fresh(spark)
    first_year_df, later_df = inputs.split_by_delivery_year(
        inputs.dataset(spark, data_dir).raw(YELLOW)
    )
    corrections.upsert_corrections(warehouse, YELLOW, first_year_df, period)
    return corrections.upsert_corrections(warehouse, YELLOW, later_df, period)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each ride's billed total with its effective month range."""
    history = corrections.build_version_history(inputs.deliveries(spark, data_dir))
    return Warehouse.fresh(spark).table("trip_versions").replace(history)


def _load_all_months(loader: MonthlyLoader) -> DataFrame:
    def load_service(service: Service) -> DataFrame:
        if months := loader.published_months(service):
            loader.load_months(service, months)
            loader.load_month(service, months[-1])
        return loader.read(service)

    return union_services(inputs.run_per_service(loader.spark, load_service))
