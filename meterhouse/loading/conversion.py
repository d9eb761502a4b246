"""Incrementally convert monthly CSV files to Parquet and build raw tables from the outputs."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from meterhouse import folders
from meterhouse.functions.quoting import quoted
from meterhouse.services import SERVICES, TIME_TYPE, Service
from meterhouse.session import run_concurrently
from meterhouse.sources.inference import infer_columns
from meterhouse.sources.parquet import scan_parquet_by_name
from meterhouse.sources.trip_files import (
    TripFile,
    fields_sql,
    find_trip_files,
    open_trip_files,
    unpack_lines,
)
from meterhouse.tables import Warehouse

log = logging.getLogger(__name__)

# Spark writes this file last, so an output without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"


class ConversionResult(NamedTuple):
    """The conversion outcome for one file: ``converted``, ``skipped`` or ``failed``."""

    file_name: str
    status: str
    row_count: int | None = None
    column_count: int | None = None


CONVERSION_SCHEMA = (
    "file_name string, status string, row_count bigint, column_count int"
)


def output_path(target_dir: str, service: Service, month: date) -> str:
    """Return the Parquet output path for a service and month."""
    return f"{target_dir}/{service.name}/{service.csv_name(month).removesuffix('.csv')}.parquet"


def list_complete_outputs(
    spark: SparkSession, target_dir: str, service: Service
) -> list[str]:
    """List a service's output paths that have a success marker."""
    markers = folders.list_glob_matches(
        spark, f"{target_dir}/{service.name}/*.parquet/{SUCCESS_MARKER}"
    )
    return [marker.path.rpartition("/")[0] for marker in markers]


def convert_to_parquet(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    months: Collection[date] | None = None,
    quoted_fields: bool = False,
) -> list[ConversionResult]:
    """Convert each file in ``source_dir`` that has no complete output in ``target_dir`` yet.

    Outputs preserve the source column names and order, with types inferred from all values. Each
    file is unpacked once, all schemas are inferred in a single scan, and the outputs are written
    concurrently. A file that is corrupt or has a line with the wrong field count fails and
    produces no output.
    """
    source_files = find_trip_files(spark, source_dir)
    output_paths = {
        entry: output_path(target_dir, service, month)
        for (service, month), entry in source_files.items()
        if months is None or month in months
    }
    pending = [
        e
        for e, path in output_paths.items()
        if not folders.exists(spark, f"{path}/{SUCCESS_MARKER}")
    ]
    opened_files = open_trip_files(spark, pending, quoted_fields)

    with folders.scratch_folder(spark, "unpacked") as staging_dir:
        unpack_succeeded = run_concurrently(
            spark,
            lambda file: unpack_lines(spark, file, f"{staging_dir}/{file.name}"),
            opened_files,
        )
        files_by_name = {
            file.name: file for file in compress(opened_files, unpack_succeeded)
        }
        columns_by_file = defaultdict(list)
        if files_by_name:
            lines_df = spark.read.parquet(
                *(f"{staging_dir}/{name}" for name in files_by_name)
            )
            inferred_columns = infer_columns(
                spark, list(files_by_name.values()), lines_df
            ).collect()
            for column in sorted(inferred_columns, key=lambda column: column.position):
                columns_by_file[column.file_name].append(column)

        def convert_file(entry: folders.FileEntry) -> ConversionResult:
            if entry not in pending:
                existing_df = spark.read.parquet(output_paths[entry])
                return ConversionResult(
                    entry.name, "skipped", existing_df.count(), len(existing_df.columns)
                )
            if (
                entry.name not in files_by_name
                or columns_by_file[entry.name][0].ragged_lines
            ):
                log.warning(
                    "Cannot convert %s, which is ragged or unreadable", entry.name
                )
                return ConversionResult(entry.name, "failed")
            file_columns = columns_by_file[entry.name]
            file_lines_df = spark.read.schema(lines_df.schema).parquet(
                f"{staging_dir}/{entry.name}"
            )
            typed_df = _cast_to_inferred_types(
                file_lines_df, files_by_name[entry.name], file_columns
            )
            folders.overwrite_parquet(typed_df, output_paths[entry])
            row_count = file_columns[0].value_count + file_columns[0].null_count
            return ConversionResult(
                entry.name, "converted", row_count, len(file_columns)
            )

        return run_concurrently(spark, convert_file, output_paths)


def build_raw_tables(
    warehouse: Warehouse, parquet_dir: str
) -> dict[Service, DataFrame]:
    """Overwrite each service's raw table with its outputs unioned by name, if it has any."""
    spark = warehouse.spark
    paths_by_service = {
        s: paths
        for s in SERVICES
        if (paths := list_complete_outputs(spark, parquet_dir, s))
    }

    def build_table(service: Service) -> DataFrame:
        df = scan_parquet_by_name(spark, paths_by_service[service])
        return warehouse.table(service.table_name).replace(df)

    return dict(
        zip(paths_by_service, run_concurrently(spark, build_table, paths_by_service))
    )


def _cast_to_inferred_types(
    lines_df: DataFrame, file: TripFile, columns: Sequence[Row]
) -> DataFrame:
    """Cast a file's fields to their inferred types, which are known to be valid for all values."""
    spark = lines_df.sparkSession
    lines_df = lines_df.filter(~col("line").isin("", file.header_line))
    records_df = lines_df.selectExpr(f"{fields_sql([file])} AS fields")
    if header_repeats := columns[0].header_repeats:
        records_df = records_df.union(
            spark.range(header_repeats).select(lit(file.column_names))
        )

    def build_cast_sql(column: Row) -> str:
        data_type = TIME_TYPE if column.data_type == "timestamp" else column.data_type
        field = f"nullif(fields[{column.position - 1}], '')"
        return f"CAST({field} AS {data_type}) AS {quoted(column.column_name)}"

    return records_df.selectExpr(*map(build_cast_sql, columns))
