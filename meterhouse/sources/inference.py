"""Schema inference and month-to-month schema drift detection for trip files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.fields import parse_field_sql
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import TIME_TYPE
from meterhouse.session import create_small_dataframe
from meterhouse.sources.trip_files import (
    TripFile,
    fields_sql,
    run_on_readable_files,
    read_lines,
)

FAILED = "failed"
# One bit flag per field type, so the types seen in a column can be combined with a bitwise OR.
INTEGER, FRACTION, MOMENT, TEXT = 1, 2, 4, 8

FIELD_KIND_SQL = f"""
    CASE WHEN field IS NULL OR field = '' THEN 0
         WHEN contains(field, ':') THEN nvl2({parse_field_sql("field", TIME_TYPE)}, {MOMENT}, {TEXT})
         WHEN NOT contains(field, '.') AND {parse_field_sql("field", "bigint")} IS NOT NULL
             THEN {INTEGER}
         ELSE nvl2({parse_field_sql("field", "double")}, {FRACTION}, {TEXT})
    END
"""
DATA_TYPE_SQL = f"""
    CASE WHEN kinds = {INTEGER} THEN 'bigint'
         WHEN kinds IN ({FRACTION}, {INTEGER | FRACTION}) THEN 'double'
         WHEN kinds = {MOMENT} THEN 'timestamp'
         ELSE 'string'
    END
"""


def infer_columns(
    spark: SparkSession, files: Sequence[TripFile], lines: DataFrame | None = None
) -> DataFrame:
    """Infer each file's column types from all its values in a single scan.

    Return one row per ``file_name`` and ``position``, with ``column_name``, ``value_count``,
    ``null_count`` and the narrowest compatible ``data_type``: ``bigint``, ``double``,
    ``timestamp`` or ``string``. Lines whose field count differs from the header's are excluded
    and counted in ``ragged_lines`` at position 1. Repeated header lines are treated as data
    and counted in ``header_repeats``. The files are not read if ``lines`` is provided.
    """
    file_headers = create_small_dataframe(
        spark,
        (
            (file.name, index, file.header_line, file.column_names)
            for index, file in enumerate(files)
        ),
        "file_name string, file int, header string, names array<string>",
    )
    if lines is None:
        lines = read_lines(spark, files)
    fields = (
        lines.filter("line != ''")
        .join(broadcast_if_small(file_headers), "file_name")
        .selectExpr(
            "file",
            "names",
            "line = header AS is_header",
            f"{fields_sql(files)} AS fields",
        )
        .selectExpr(
            "file",
            "is_header",
            "posexplode(if(size(fields) = size(names), fields, array(NULL))) AS (place, field)",
        )
    )
    field_stats = fields.groupBy("file", "place", "is_header").agg(
        expr(f"bit_or({FIELD_KIND_SQL}) AS kinds"),
        expr("greatest(count_if(field != '') - int(is_header), 0) AS value_count"),
        expr("greatest(count_if(field = '') - int(is_header), 0) AS null_count"),
        expr("count_if(field IS NULL) AS ragged_lines"),
    )
    columns = file_headers.selectExpr(
        "file", "file_name", "posexplode(names) AS (place, column_name)"
    )
    return (
        columns.join(field_stats, ["file", "place"], "left")
        .groupBy("file_name", "place", "column_name")
        .agg(
            expr("bit_or(if(value_count > 0, kinds, 0)) AS kinds"),
            expr("coalesce(sum(value_count), 0) AS value_count"),
            expr("coalesce(sum(null_count), 0) AS null_count"),
            expr("coalesce(sum(ragged_lines), 0) AS ragged_lines"),
            expr("sum(if(is_header, value_count + null_count, 0)) AS header_repeats"),
        )
        .selectExpr(
            "file_name",
            "place + 1 AS position",
            "column_name",
            f"{DATA_TYPE_SQL} AS data_type",
            "value_count",
            "null_count",
            "ragged_lines",
            "header_repeats",
        )
    )


def describe_files(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    """Checkpoint the result of :func:`infer_columns` and return it without the two line counts.

    A corrupt file produces a single row with a null position and ``data_type`` set to ``failed``.
    """
    columns, files = run_on_readable_files(
        files,
        lambda readable_files: checkpoint_to_storage(
            infer_columns(spark, readable_files)
        ),
    )
    failed_rows = ((file.name, FAILED) for file in files if file.damage)
    return columns.drop("ragged_lines", "header_repeats").unionByName(
        create_small_dataframe(
            spark, failed_rows, "file_name string, data_type string"
        ),
        allowMissingColumns=True,
    )


def schema_drift(columns: DataFrame, files: DataFrame) -> DataFrame:
    """List the columns added, dropped, moved or retyped since the service's previous file.

    ``columns`` comes from :func:`describe_files`, and ``files`` has ``file_name``, ``service`` and
    ``file_month``. An empty column has no inferable type, so it is never reported as retyped. A
    corrupt file produces one ``failed`` row and is never used as a comparison baseline.
    """
    failed_files = columns.filter(col("data_type") == FAILED).selectExpr(
        "file_name", "data_type change"
    )
    files = files.join(failed_files, "file_name", "left_anti")
    month_window = Window.partitionBy("service").orderBy("file_month")
    file_pairs = files.select(
        "file_name", lag("file_name").over(month_window).alias("previous_file")
    )
    file_pairs = file_pairs.filter("previous_file IS NOT NULL")

    def select_schema_version(prefix: str, file_column: str) -> DataFrame:
        return columns.selectExpr(
            f"file_name AS {file_column}",
            "lower(column_name) AS column_name",
            f"position AS {prefix}_position",
            f"data_type AS {prefix}_type",
            f"value_count AS {prefix}_values",
        ).join(file_pairs, file_column)

    changes_sql = """array_compact(array(
        if(old_position IS NULL, 'added', NULL),
        if(new_position IS NULL, 'dropped', NULL),
        if(old_position != new_position, 'moved', NULL),
        if(old_type != new_type AND old_values > 0 AND new_values > 0, 'retyped', NULL)
    ))"""
    return (
        select_schema_version("old", "previous_file")
        .join(
            select_schema_version("new", "file_name"),
            ["file_name", "previous_file", "column_name"],
            "full",
        )
        .selectExpr(
            "file_name",
            "column_name",
            f"explode({changes_sql}) AS change",
            "previous_file",
            "old_position",
            "new_position",
            "old_type",
            "new_type",
        )
        .unionByName(failed_files, allowMissingColumns=True)
    )
