"""Typed external tables for querying landed CSV files in place."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.quoting import literal
from meterhouse.months import format_month
from meterhouse.operators.relational import union_all
from meterhouse.services import EXACT_TYPES, Service
from meterhouse.session import run_concurrently, create_small_dataframe
from meterhouse.sources.trip_files import TripFile
from meterhouse.sources.typed_csv import (
    CsvReadOptions,
    FileValidationResult,
    read_validated_rows,
    validate_files,
)
from meterhouse.tables import Warehouse

PLAIN_OPTIONS = r"quote '', lineSep '\n'"
QUOTED_OPTIONS = """escape '"', multiLine true"""
# Files may format integers as 2.0, which Spark's CSV reader accepts as decimal but not bigint.
DDL_TYPE_OVERRIDES = {"bigint": "decimal(19,0)"}


def external_table_name(file: TripFile) -> str:
    """Return a file's external table name, such as ``green_tripdata_2019_01_ext``."""
    return f"{file.service.table_name}_{format_month(file.month).replace('-', '_')}_ext"


def publish_external_tables(
    warehouse: Warehouse, validation_results: Mapping[TripFile, FileValidationResult]
) -> None:
    """Create or replace an external table for each valid file. No file is copied or deleted.

    Columns are matched by position. An invalid file is left without a table, since the CSV
    reader would silently convert its malformed values to nulls.
    """

    def publish_table(file: TripFile) -> None:
        table = warehouse.table(external_table_name(file))
        table.unregister()
        if validation_results[file].problem:
            return
        schema = file.service.schema(EXACT_TYPES)
        columns = (
            f"{name} {DDL_TYPE_OVERRIDES.get(data_type, data_type)}"
            for name, data_type in schema.items()
        )
        # Concatenated lines can have more trailing fields than the reader allows by default.
        max_columns = (
            max(
                validation_results[file].most_fields,
                len(file.column_names),
                len(schema),
            )
            + 1
        )
        dialect = QUOTED_OPTIONS if file.quoted else PLAIN_OPTIONS
        warehouse.spark.sql(
            f"CREATE TABLE {table.name} ({', '.join(columns)}) USING csv "
            f"OPTIONS (header true, maxColumns {max_columns}, {dialect}) LOCATION {literal(file.path)}"
        )

    run_concurrently(warehouse.spark, publish_table, validation_results)


def validate_and_publish_files(
    warehouse: Warehouse, service: Service, files: Sequence[TripFile]
) -> dict[TripFile, FileValidationResult]:
    """Validate landed files, publish an external table per valid file, and return all results."""
    spark = warehouse.spark
    read_options = CsvReadOptions(service, EXACT_TYPES, by_position=True)
    _, validation_results = validate_files(
        files,
        read_options,
        lambda batch: read_validated_rows(spark, batch, read_options),
    )
    publish_external_tables(warehouse, validation_results)
    return validation_results


def read_external_tables(
    warehouse: Warehouse, service: Service, files: Sequence[TripFile]
) -> DataFrame:
    """Publish external tables with :func:`validate_and_publish_files` and return their union."""
    spark = warehouse.spark
    read_options = CsvReadOptions(service, EXACT_TYPES, by_position=True)
    validation_results = validate_and_publish_files(warehouse, service, files)
    valid_files = [
        file for file, result in validation_results.items() if not result.problem
    ]
    columns = [f"{name} {data_type}" for name, data_type in read_options.schema.items()]
    if not valid_files:
        return create_small_dataframe(
            spark, [], ", ".join(["filename string", *columns])
        )
    combined_df = union_all(
        spark.table(warehouse.full_name(external_table_name(file))).selectExpr(
            f"{literal(file.csv_name)} AS filename", "*"
        )
        for file in valid_files
    )
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in read_options.schema.items()
    )
    return combined_df.selectExpr("filename", *cast_exprs)
