"""Parse trip files into typed columns and validate every line.

Spark's CSV reader applies one schema to all files and accepts values that are invalid in trip
files. Instead, this module reads the lines of all files in one scan and joins them to a lookup
table that holds each file's column positions.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from meterhouse.functions.fields import parse_field_sql
from meterhouse.functions.quoting import string_array_literal
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import Service
from meterhouse.session import create_small_dataframe
from meterhouse.sources.trip_files import (
    TripFile,
    fields_sql,
    run_on_readable_files,
    read_lines,
)

log = logging.getLogger(__name__)

CHECK_COLUMNS = ("line_fields", "is_header", "is_good")
CHECK_SCHEMA = "line_fields int, is_header boolean, is_good boolean"


@dataclass(frozen=True)
class CsvReadOptions:
    """Options for reading a service's CSV files.

    ``types`` maps the canonical name of each column to read to its type. Columns are resolved by
    header name or, with ``by_position``, in standard order, ignoring the header and any trailing
    fields. Malformed values in ``lenient`` columns are treated as null. ``further_columns`` are
    extra, non-standard columns that are read by name as strings.
    """

    service: Service
    types: Mapping[str, str]
    by_position: bool = False
    lenient: Collection[str] = ()
    further_columns: Sequence[str] = ()

    @property
    def schema(self) -> dict[str, str]:
        return self.service.schema(self.types) | dict.fromkeys(
            self.further_columns, "string"
        )


class FileValidationResult(NamedTuple):
    """A file's row count, failure reason (if any) and maximum field count among valid lines."""

    row_count: int
    problem: str | None
    most_fields: int = 0


def read_validated_lines(
    spark: SparkSession, files: Sequence[TripFile], options: CsvReadOptions
) -> DataFrame:
    """Parse and validate every line of ``files``.

    In addition to the typed columns and those from :func:`read_lines`, each line has:

    - ``filename``: the source file name without ``.gz``;
    - ``line_fields``: the field count;
    - ``is_header``: whether it equals the first line of its file;
    - ``reason``: ``too_few_fields``, ``too_many_fields``, ``bad_value`` or null;
    - ``bad_column``: for ``bad_value``, the first malformed column in standard order;
    - ``is_good``: whether it is a valid data row (not empty, a header or malformed).
    """
    # Subexpression elimination evaluates the split once per projection, however often it is
    # referenced. Moving it to a separate projection would copy every field.
    split_expr = fields_sql(files)
    schema = options.schema
    fields = {
        name: f"get({split_expr}, positions[{index}])"
        for index, name in enumerate(schema)
    }
    values = {name: _value_sql(fields[name], schema[name]) for name in schema}
    strict_columns = [
        name
        for name in schema
        if schema[name] != "string" and name not in options.lenient
    ]
    parse_error_exprs = (
        f"if({values[name]} IS NULL AND {fields[name]} != '', {index}, NULL)"
        for index, name in enumerate(strict_columns)
    )
    too_many_fields = "false" if options.by_position else "surplus_fields > 0"
    field_count_error = f"""CASE WHEN surplus_fields < 0 THEN 'too_few_fields'
                         WHEN {too_many_fields} THEN 'too_many_fields' END"""
    source_columns = ("file_name", "block", "ordinal", "line", "filename")
    return (
        read_lines(spark, files)
        .join(_layouts(spark, files, options), "file_name")
        .selectExpr(
            *source_columns,
            "line = '' AS is_empty",
            "line = header AS is_header",
            f"size({split_expr}) AS line_fields",
            f"size({split_expr}) - field_count AS surplus_fields",
            f"least(NULL, {', '.join(parse_error_exprs)}) AS first_fault",
            *(f"{value} AS {name}" for name, value in values.items()),
        )
        .withColumn("bad_shape", expr(field_count_error))
        .selectExpr(
            *source_columns,
            "line_fields",
            "is_header",
            "coalesce(bad_shape, nvl2(first_fault, 'bad_value', NULL)) AS reason",
            f"if(bad_shape IS NULL, get({string_array_literal(strict_columns)}, first_fault), NULL) AS bad_column",
            "bad_shape IS NULL AND first_fault IS NULL AND NOT (is_header OR is_empty) AS is_good",
            *values,
        )
    )


def read_validated_rows(
    spark: SparkSession, files: Sequence[TripFile], options: CsvReadOptions
) -> DataFrame:
    """Parse non-empty lines into ``filename``, the typed columns and :data:`CHECK_COLUMNS`."""
    lines = read_validated_lines(spark, files, options).filter("line != ''")
    return lines.select("filename", *options.schema, *CHECK_COLUMNS)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the valid trip rows and drop the validation columns."""
    return validated_df.filter("is_good").drop(*CHECK_COLUMNS)


def bad_line_count() -> Column:
    """Count the invalid lines in one file's validated rows, including any repeated headers."""
    return expr("count_if(NOT is_good) - least(count_if(is_header), 1)")


def summarize_file_validation(
    validated_df: DataFrame, files: Sequence[TripFile], options: CsvReadOptions
) -> dict[TripFile, FileValidationResult]:
    """Summarize validation per file. Any invalid line or missing column fails the whole file."""
    max_fields_expr = expr("coalesce(max(line_fields) FILTER (WHERE is_good), 0)")
    stats_df = validated_df.groupBy("filename").agg(
        count_if("is_good"), bad_line_count(), max_fields_expr
    )
    stats_by_file = {filename: stats for filename, *stats in stats_df.collect()}

    def build_result(file: TripFile) -> FileValidationResult:
        good_count, bad_count, max_fields = stats_by_file.get(file.csv_name, (0, 0, 0))
        if not options.by_position and (missing := file.missing_columns()):
            return FileValidationResult(0, f"missing columns: {', '.join(missing)}")
        return (
            FileValidationResult(0, f"bad lines: {bad_count}")
            if bad_count
            else FileValidationResult(good_count, None, max_fields)
        )

    return {file: build_result(file) for file in files}


def validate_files(
    files: Sequence[TripFile],
    options: CsvReadOptions,
    read_rows: Callable[[list[TripFile]], DataFrame],
) -> tuple[DataFrame, dict[TripFile, FileValidationResult]]:
    """Apply ``read_rows`` to the readable files. Return the rows and a result for every file."""

    def validate(
        readable_files: list[TripFile],
    ) -> tuple[DataFrame, dict[TripFile, FileValidationResult]]:
        validated_df = read_rows(readable_files)
        return validated_df, summarize_file_validation(
            validated_df, readable_files, options
        )

    (validated_df, results), files = run_on_readable_files(files, validate)
    for file, result in results.items():
        if result.problem:
            log.warning("%s has %s", file.name, result.problem)
    return validated_df, {
        file: results.get(file) or corrupt_file_result(file) for file in files
    }


def corrupt_file_result(file: TripFile) -> FileValidationResult:
    """Return a failed result, with the cause, for a file that cannot be fully decompressed."""
    return FileValidationResult(0, f"unreadable content: {file.damage}")


def _value_sql(field: str, data_type: str) -> str:
    return f"if({field} != '', {parse_field_sql(field, data_type)}, NULL)"


def _layouts(
    spark: SparkSession, files: Sequence[TripFile], options: CsvReadOptions
) -> DataFrame:
    standard_columns = options.service.columns()

    def build_layout_row(file: TripFile) -> tuple:
        if options.by_position:
            layout = len(standard_columns), [
                standard_columns.index(name) for name in options.schema
            ]
        else:
            layout = len(file.column_names), file.positions(options.schema)
        return file.name, file.csv_name, file.header_line, *layout

    schema = "file_name string, filename string, header string, field_count int, positions array<int>"
    return broadcast_if_small(
        create_small_dataframe(spark, map(build_layout_row, files), schema)
    )
