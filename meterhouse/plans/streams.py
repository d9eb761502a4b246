"""Jobs that replay the raw tables through streaming queries and return the output tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse import folders
from meterhouse.functions.times import Period
from meterhouse.loading.monthly import APPEND_ONLY, MonthlyLoader
from meterhouse.operators.relational import columns_first
from meterhouse.plans import inputs
from meterhouse.services import SERVICES, YELLOW, Service, union_services
from meterhouse.sources.archive import restore_files
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.streaming import aggregates, trips
from meterhouse.streaming.catalog import ProductCatalog
from meterhouse.streaming.files import watch_trip_files
from meterhouse.streaming.running import replay_table
from meterhouse.tables import Warehouse
from meterhouse.warehouse.incremental import IncrementalFacts


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files in arrival order, restarting the streams after the first year's files."""
    dataset = inputs.dataset(spark, data_dir)
    files = dataset.read("trip_files")
    lines = dataset.read("trip_file_lines")
    is_first_year = f"arrived_at < TIMESTAMP_NTZ '{inputs.SECOND_YEAR_START}'"
    with folders.scratch_folder(spark, "watched") as source_dir:
        loader = MonthlyLoader(Warehouse.fresh(spark), source_dir, APPEND_ONLY)
        for file_batch in (
            files.filter(is_first_year),
            files.filter(f"NOT ({is_first_year})"),
        ):
            restore_files(file_batch, lines, source_dir)
            for query in [
                watch_trip_files(loader, service, files) for service in SERVICES
            ]:
                query.awaitTermination()
    return union_services({service: loader.read(service) for service in SERVICES})


def stream_fact_trips(
    spark: SparkSession, data_dir: str, period: Period = "month"
) -> DataFrame:
    """Incrementally update the fact table from both services' raw trip streams."""
    facts = IncrementalFacts(Warehouse.fresh(spark), period)
    trips.track_fact_trips(facts, _read_raw_streams(spark, data_dir)).awaitTermination()
    return facts.read()


def stream_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming reversals to their original charges, regardless of arrival order."""
    warehouse = Warehouse.fresh(spark)
    deliveries = union_services(_read_raw_streams(spark, data_dir))
    trips.track_payments(warehouse, deliveries).awaitTermination()
    return trips.reversal_matches(warehouse)


def stream_daily_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily dropoff statistics per zone from the yellow trip stream."""
    warehouse = Warehouse.fresh(spark)
    raw_stream = _read_stream(spark, data_dir, YELLOW.table_name)
    aggregates.track_daily_zone_stats(warehouse, YELLOW, raw_stream).awaitTermination()
    return warehouse.read("yellow_daily_zone_stats").drop("month")


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming yellow pickups per zone with a 30-minute inactivity gap."""
    warehouse = Warehouse.fresh(spark)
    raw_stream = _read_stream(spark, data_dir, YELLOW.table_name)
    aggregates.track_busy_periods(warehouse, YELLOW, raw_stream).awaitTermination()
    return aggregates.busy_periods(warehouse, YELLOW)


def stream_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming pickups and revenue per borough over one-hour sliding windows."""
    warehouse = Warehouse.fresh(spark)
    zones = inputs.zones(spark, data_dir)
    deliveries = union_services(_read_raw_streams(spark, data_dir))
    aggregates.track_borough_demand(warehouse, deliveries, zones).awaitTermination()
    return warehouse.read("borough_demand").drop("month")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level data quality violations per delivery from the trip streams."""
    warehouse = Warehouse.fresh(spark)
    zones = inputs.zones(spark, data_dir)
    deliveries = union_services(_read_raw_streams(spark, data_dir))
    aggregates.track_delivery_quality(warehouse, deliveries, zones).awaitTermination()
    return columns_first(warehouse.read("delivery_quality"), "service")


def stream_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's latest brand and price from the response stream."""
    catalog = ProductCatalog(Warehouse.fresh(spark))
    catalog.track(_read_stream(spark, data_dir, "product_responses")).awaitTermination()
    return catalog.read()


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_table(
        spark, inputs.dataset(spark, data_dir).path(table_name), SCHEMAS[table_name]
    )


def _read_raw_streams(spark: SparkSession, data_dir: str) -> dict[Service, DataFrame]:
    return inputs.run_per_service(
        spark, lambda service: _read_stream(spark, data_dir, service.table_name)
    )
