"""Jobs that build and maintain the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.functions.times import Period
from meterhouse.loading.refresh import reload_good_lines
from meterhouse.operators.relational import columns_first
from meterhouse.plans import inputs
from meterhouse.services import GREEN, STAGING_TYPES, YELLOW, Service
from meterhouse.session import create_small_dataframe
from meterhouse.sources.lookups import load_zone_lookup
from meterhouse.sources.trip_files import list_trip_files
from meterhouse.sources.typed_csv import CsvReadOptions
from meterhouse.tables import Warehouse
from meterhouse.warehouse import models
from meterhouse.warehouse.incremental import IncrementalFacts
from meterhouse.warehouse.published import SUMMARY_SCHEMA
from meterhouse.warehouse.staging import TRY_CAST_COLUMNS, stage_services, stage_trips
from meterhouse.warehouse.stored_revenue import (
    refresh_revenue,
    revenue_table,
    store_revenue,
)


def stg_green_tripdata(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage the green trips. Invalid codes become null, or fail the job if ``strict`` is set."""
    return stage_trips(inputs.dataset(spark, data_dir).raw(GREEN), GREEN, strict=strict)


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the yellow trips, filling the two green-only columns with constants."""
    return stage_trips(inputs.dataset(spark, data_dir).raw(YELLOW), YELLOW)


def int_trips_unioned(
    spark: SparkSession, data_dir: str, by_name: bool = True
) -> DataFrame:
    """Union the staged green and yellow trips, matching columns by name by default."""
    green_df = stg_green_tripdata(spark, data_dir)
    yellow_df = stg_yellow_tripdata(spark, data_dir)
    return models.int_trips_unioned(green_df, yellow_df, by_name=by_name)


def union_trips_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged trips by column position, for compatibility with tables built that way."""
    return int_trips_unioned(spark, data_dir, by_name=False)


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendors that have trips, with their names."""
    return models.dim_vendors(int_trips_unioned(spark, data_dir))


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup CSV into a table and build the zone dimension from it."""
    with inputs.zone_file(spark, data_dir) as path:
        lookup = load_zone_lookup(
            Warehouse.fresh(spark).table("taxi_zone_lookup"), path
        )
    return models.dim_zones(lookup)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both services' deduplicated trips to the fact table, with trip IDs and code labels."""
    return (
        Warehouse.fresh(spark)
        .table("fact_trips")
        .replace(inputs.trips(spark, data_dir))
    )


@inputs.in_small_tasks
def monthly_revenue_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue per pickup month, pickup zone and service."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return models.monthly_revenue_per_location(trips, zones)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the full star schema for the prod target and summarize each relation."""
    with inputs.warehouse_build(spark, data_dir, "prod") as build:
        build.run()
        return create_small_dataframe(spark, build.summarise(), SUMMARY_SCHEMA)


def build_warehouse_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema for the dev target and return its one-month fact table."""
    with inputs.warehouse_build(spark, data_dir, "dev") as build:
        build.run()
        build.check()
        return build.warehouse.read("fact_trips")


def materialize(
    spark: SparkSession, data_dir: str, model: str = "dim_vendors"
) -> DataFrame:
    """Materialize one model and its upstream dependencies, then read it from the catalog."""
    with inputs.warehouse_build(spark, data_dir, "prod") as build:
        build.run(model, upstream=True)
        return build.warehouse.read(model)


def warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the published files, rejecting only malformed lines."""
    warehouse = Warehouse.fresh(spark)
    with inputs.published_files(spark, data_dir) as source:

        def load_service(service: Service) -> DataFrame:
            read_options = CsvReadOptions(
                service, STAGING_TYPES, lenient=TRY_CAST_COLUMNS[service]
            )
            files = list_trip_files(spark, source, [service])
            return reload_good_lines(
                warehouse.table(service.table_name), files, read_options
            ).rows

        raw_by_service = inputs.run_per_service(spark, load_service)
    return warehouse.table("fact_trips").replace(
        models.fact_trips(stage_services(raw_by_service))
    )


def incremental_fact_trips(
    spark: SparkSession, data_dir: str, period: Period = "month"
) -> DataFrame:
    """Merge first-year deliveries into the fact table, then the rest, and return change counts."""
    facts = IncrementalFacts(Warehouse.fresh(spark), period)
    staged_df = stage_services(
        inputs.dataset(spark, data_dir).raw_by_service(), keep=["file_month"]
    )
    facts.merge_deliveries(staged_df.filter(inputs.DELIVERED_IN_FIRST_YEAR))
    return facts.merge_deliveries(staged_df)


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue report without the latest delivery, then add it by incremental refresh."""
    dataset = inputs.dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    raw_by_service = dataset.raw_by_service()
    zones = inputs.zones(spark, data_dir)
    (latest_month,) = dataset.deliveries().selectExpr("string(max(file_month))").first()
    is_new = col("file_month") == latest_month

    store_revenue(
        warehouse, {s: df.filter(~is_new) for s, df in raw_by_service.items()}, zones
    )
    latest_delivery = {
        service: df.filter(is_new) for service, df in raw_by_service.items()
    }
    refresh_revenue(warehouse, raw_by_service, latest_delivery, zones)
    report = revenue_table(warehouse).read()
    return columns_first(report, "revenue_month", "pickup_location_id", "service_type")
