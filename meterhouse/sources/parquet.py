"""Read Parquet files with conflicting schemas that ``mergeSchema`` cannot reconcile."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.fields import INTEGER_TYPES, format_double_sql
from meterhouse.functions.quoting import quoted
from meterhouse.operators.relational import union_all
from meterhouse.session import run_concurrently

Layout = frozenset[tuple[str, str]]


def common_type(types: Collection[str]) -> str:
    """Widen ``types`` to a common type, falling back to string if no numeric type fits."""
    if len(set(types)) == 1:
        return next(iter(types))
    if set(types) <= set(INTEGER_TYPES):
        return "bigint"
    return "double" if set(types) <= {*INTEGER_TYPES, "float", "double"} else "string"


def scan_parquet_by_name(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union Parquet files or folders, aligning columns by lowercase name.

    Missing columns are filled with nulls. Empty inputs are ignored when resolving types,
    unless all inputs are empty. Paths with the same schema share one scan.
    """
    if not paths:
        raise ValueError("There are no Parquet files to read")

    def inspect_path(path: str) -> tuple[str, list[tuple[str, str]], bool]:
        df = spark.read.parquet(path)
        return (
            path,
            [(name.lower(), data_type) for name, data_type in df.dtypes],
            not df.isEmpty(),
        )

    path_metadata = run_concurrently(spark, inspect_path, sorted(paths))
    seen_types: dict[str, set[str]] = defaultdict(set)
    paths_by_layout: dict[Layout, list[str]] = defaultdict(list)
    for path, columns, _ in [
        entry for entry in path_metadata if entry[2]
    ] or path_metadata:
        paths_by_layout[frozenset(columns)].append(path)
        for name, data_type in columns:
            seen_types[name].add(data_type)
    target_types = {
        name: common_type(data_types) for name, data_types in seen_types.items()
    }

    def read_aligned(layout: Layout) -> DataFrame:
        source_types = dict(sorted(layout))
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in source_types.items()
        )
        df = spark.read.schema(schema).parquet(*paths_by_layout[layout])
        return df.selectExpr(
            *(
                _aligned_sql(name, source_types.get(name), target_types[name])
                for name in target_types
            )
        )

    return union_all(map(read_aligned, paths_by_layout), by_name=False)


def _aligned_sql(name: str, source_type: str | None, target_type: str) -> str:
    value_sql = "NULL" if source_type is None else quoted(name)
    if (source_type, target_type) == ("double", "string"):
        value_sql = format_double_sql(value_sql)
    return f"CAST({value_sql} AS {target_type}) AS {quoted(name)}"
