"""Exact column profiles: null count, distinct count and min/max."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StructField, TimestampNTZType

from meterhouse.functions.quoting import literal, quoted
from meterhouse.operators.relational import union_all

COLUMN_TOTALS_SCHEMA = "column_name string, data_type string, row_count bigint, null_count bigint, value_sum double"


def profile_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group by the ``by`` columns and return one profile row per group and remaining column.

    Columns of the same type are unpivoted and counted per value, which distributes even a single
    huge group across all tasks. Each column is read once, and values keep their original type.
    """
    names_by_type: dict[DataType, list[str]] = defaultdict(list)
    for field in df.schema:
        if field.name not in by:
            names_by_type[field.dataType].append(quoted(field.name))

    def value_counts(data_type: DataType) -> DataFrame:
        number_sql = "value" if isinstance(data_type, NumericType) else "NULL"
        time_sql = "value" if isinstance(data_type, TimestampNTZType) else "NULL"
        return (
            df.unpivot(list(by), names_by_type[data_type], "column_name", "value")
            .groupBy(*by, "column_name", "value")
            .count()
            .selectExpr(
                *by,
                "column_name",
                "count",
                "value IS NULL AS is_null",
                f"CAST({number_sql} AS double) AS number",
                f"CAST({time_sql} AS timestamp_ntz) AS time",
            )
        )

    return (
        union_all(map(value_counts, names_by_type))
        .groupBy(*by, "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(is_null, count, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("min(number) AS min_number"),
            expr("max(number) AS max_number"),
            expr("min(time) AS min_time"),
            expr("max(time) AS max_time"),
        )
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count and, if numeric, sum, in one pass."""

    def build_totals_sql(field: StructField) -> str:
        name = quoted(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return f"""named_struct(
            'column_name', {literal(field.name)},
            'data_type', {literal(field.dataType.simpleString())},
            'row_count', count(*),
            'null_count', count(*) - count({name}),
            'value_sum', {f"sum(double({name}))" if is_numeric else "double(NULL)"}
        )"""

    return df.selectExpr(
        f"inline(array({', '.join(map(build_totals_sql, df.schema))}))"
    )
