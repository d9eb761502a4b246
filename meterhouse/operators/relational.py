"""Relational operators whose treatment of nulls, bounds or columns differs from Spark's default."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from meterhouse.functions.quoting import quoted


def union_all(dfs: Iterable[DataFrame], *, by_name: bool = True) -> DataFrame:
    """Union DataFrames by name or by position, keeping the first one's column names."""
    return reduce(DataFrame.unionByName if by_name else DataFrame.union, dfs)


def columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front, such as partition columns, which a table stores last."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def join_nulls_equal(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"right_{name}" for name in join_keys}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def time_range_sql(time_expr: str, start: datetime, end: datetime) -> str:
    """Build a SQL predicate for a wall-clock time from ``start`` inclusive to ``end`` exclusive."""
    return f"{time_expr} >= TIMESTAMP_NTZ '{start}' AND {time_expr} < TIMESTAMP_NTZ '{end}'"


def filter_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep the rows from ``start`` inclusive to ``end`` exclusive."""
    return df.filter(time_range_sql(quoted(column), start, end))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def sort_rows(df: DataFrame, *columns: str, descending: bool = False) -> DataFrame:
    """Sort by the given columns, with nulls last in either direction."""
    direction = desc_nulls_last if descending else asc_nulls_last
    return df.orderBy(*map(direction, columns))
