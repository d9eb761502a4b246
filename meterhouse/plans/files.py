"""Jobs that land, read, inspect and convert the published trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse import folders
from meterhouse.loading import conversion, quarantine, refresh
from meterhouse.months import months_in_range
from meterhouse.operators.profile import COLUMN_TOTALS_SCHEMA, column_totals
from meterhouse.operators.relational import union_all
from meterhouse.plans import inputs
from meterhouse.services import (
    SERVICES,
    TEXT_ID_TYPES,
    TIME_TYPE,
    Service,
    union_services,
)
from meterhouse.session import create_small_dataframe
from meterhouse.sources import external, inference, landing
from meterhouse.sources.trip_files import find_trip_files, list_trip_files
from meterhouse.sources.typed_csv import CsvReadOptions
from meterhouse.tables import Warehouse


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and decompress both services' files for the warehouse's months, and report on each."""
    months = months_in_range(inputs.FIRST_DAY, inputs.LAST_DAY)
    service_months = [(service, month) for month in months for service in SERVICES]
    with inputs.published_files(spark, data_dir) as source_dir:
        report = landing.land_files(
            spark,
            source_dir,
            folders.create_checkpoint_subdir(spark, "landing"),
            service_months,
        )
    return create_small_dataframe(spark, report, landing.LANDING_SCHEMA).drop("problem")


def scan_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file's valid lines, mapping columns by its header, and add the file name."""
    warehouse = Warehouse.fresh(spark)
    with inputs.published_files(spark, data_dir) as source_dir:

        def scan_service(service: Service) -> DataFrame:
            files = list_trip_files(spark, source_dir, [service])
            table = warehouse.table(service.table_name)
            return refresh.reload_good_lines(
                table, files, CsvReadOptions(service, TEXT_ID_TYPES)
            ).rows

        return union_services(inputs.run_per_service(spark, scan_service))


def external_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file, and read the valid ones via external tables that map columns by position."""
    warehouse = Warehouse.fresh(spark)
    landing_dir = folders.create_checkpoint_subdir(spark, "landing")
    with inputs.published_files(spark, data_dir) as source_dir:
        landing.land_files(
            spark, source_dir, landing_dir, find_trip_files(spark, source_dir)
        )

    def read_service(service: Service) -> DataFrame:
        files = list_trip_files(spark, landing_dir, [service])
        return external.read_external_tables(warehouse, service, files)

    return union_services(inputs.run_per_service(spark, read_service))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid rows, quarantine malformed lines, and return the latter with location and reason."""
    warehouse = Warehouse.fresh(spark)
    with inputs.published_files(spark, data_dir) as source_dir:

        def quarantine_for_service(service: Service) -> DataFrame:
            files = list_trip_files(spark, source_dir, [service])
            return quarantine.quarantine_bad_lines(warehouse, service, files)

        return union_all(inputs.run_per_service(spark, quarantine_for_service).values())


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types from a full scan."""
    with inputs.published_files(spark, data_dir) as source_dir:
        return inference.describe_files(spark, list_trip_files(spark, source_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file and the previous file of the same service."""
    files = inputs.dataset(spark, data_dir).read("trip_files")
    return inference.schema_drift(infer_csv_schemas(spark, data_dir), files)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every file to Parquet with inferred types, and report on each."""
    with inputs.published_files(spark, data_dir) as source_dir:
        report = conversion.convert_to_parquet(
            spark, source_dir, folders.create_checkpoint_subdir(spark, "parquet")
        )
    return create_small_dataframe(spark, report, conversion.CONVERSION_SCHEMA)


def build_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the files, union each service's months into a raw table, and return column stats."""
    warehouse = Warehouse.fresh(spark, "raw")
    parquet_dir = folders.create_checkpoint_subdir(spark, "parquet")
    with inputs.published_files(spark, data_dir) as source_dir:
        conversion.convert_to_parquet(spark, source_dir, parquet_dir)
    tables = conversion.build_raw_tables(warehouse, parquet_dir)
    if not tables:
        return create_small_dataframe(
            spark, [], f"service string, {COLUMN_TOTALS_SCHEMA}"
        )
    column_stats = union_services(
        {service: column_totals(df) for service, df in tables.items()}
    )
    normalized_type = expr(f"replace(data_type, '{TIME_TYPE}', 'timestamp')")
    return column_stats.filter("row_count > 0").withColumn("data_type", normalized_type)
