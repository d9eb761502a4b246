"""Parquet tables and views in the Spark catalog, stored under one warehouse folder.

Every table is an external table whose layout is stored in a sidecar file, so it outlives a session
even when the catalog does not. A table must have only one writer at a time.

Plain Parquet has no transactions, so changes are staged rather than made in place. A full
replacement is written to the inactive one of the table's two folders and is committed by writing
its layout marker. Rows to append or rewrite are first staged next to the table, and a marker
points to them until the change is applied. The next writer completes any interrupted change.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from meterhouse import folders
from meterhouse.functions.quoting import literal, quoted
from meterhouse.session import create_small_dataframe

Partition = Sequence[str | None]

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Optional column that assigns each rewritten row to an output file within its partition.
FILE_NUMBER = "_file_number"


def _validate_name(name: str) -> str:
    """Validate and lowercase a name, preventing path traversal out of the warehouse folder."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Invalid name {name!r}: use letters, digits and underscores")
    return name.lower()


class Warehouse:
    """A catalog namespace and the folder that holds its tables. Both are created if absent."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str):
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.namespace = _validate_name(namespace)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace} LOCATION {literal(self.folder)}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """Create an empty warehouse in a new subdirectory of the shared checkpoint folder."""
        folder = folders.create_checkpoint_subdir(spark, label)
        return cls(spark, folder, folder.rpartition("/")[2])

    def full_name(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{_validate_name(name)}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table, which need not exist yet."""
        base_path = f"{self.folder}/{_validate_name(name)}"
        return Table(self.spark, self.full_name(name), base_path, tuple(partition_by))

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.table(name).read()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view that other sessions on the same catalog can use."""
        self.register_view(name, query)
        folders.write_marker(self.spark, f"{self.table(name).base}.view", query)

    def register_view(self, name: str, query: str) -> None:
        """Register a view in the catalog without saving its query to the warehouse folder."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")

    def published_query(self, name: str) -> str:
        """Return a view's query as last published by any session, or an empty string if none."""
        return folders.read_marker(self.spark, f"{self.table(name).base}.view")

    def link(self, name: str, path: str, schema: StructType) -> Table:
        """Register existing Parquet files as an external table without copying them."""
        table = Table(
            self.spark, self.full_name(name), folders.qualify_path(self.spark, path)
        )
        table.unregister()
        table.register(schema)
        return table

    def split(self, df: DataFrame, name: str, condition: str) -> tuple[str, str]:
        """Overwrite folder ``name`` with two partitions: rows matching ``condition`` and the rest.

        A single write commits both, so each row is in exactly one. Returns their paths, which
        :meth:`link` can register as tables.
        """
        location = f"{self.folder}/{_validate_name(name)}"
        flagged_df = df.selectExpr("*", f"({condition}) IS TRUE AS passes")
        folders.overwrite_parquet(flagged_df, location, ["passes"])
        paths = f"{location}/passes=true", f"{location}/passes=false"
        for path in paths:
            folders.create(self.spark, path)
        return paths


class _TableVersion(NamedTuple):
    """A table's version as of its last replacement. ``layout`` is empty for unmanaged files."""

    number: int
    layout: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A stored Parquet table. Writes resolve columns by name.

    All its data folders and metadata files share the path prefix ``base``.
    """

    spark: SparkSession
    name: str
    base: str
    partition_by: tuple[str, ...] = ()

    @property
    def location(self) -> str:
        """The data folder of the current table version."""
        return version.folder if (version := self._version()) else self.base

    def exists(self) -> bool:
        """Return whether the table was created by this session or an earlier one."""
        return self._registered() or self._version() is not None

    def ensure(self, schema: StructType) -> None:
        """Create the table if absent. An existing one keeps its rows and must match ``schema``."""
        layout = self._layout_sql(schema)
        version = self._version()
        if version is None and folders.exists(self.spark, self.base):
            self.replace(self.spark.createDataFrame([], schema))
        elif version is None or not version.layout:
            folders.create(self.spark, self.base)
            folders.write_marker(
                self.spark, f"{self.base}.layout", json.dumps([0, layout])
            )
        elif version.layout != layout:
            raise ValueError(
                f"{self.name} exists with another layout: {version.layout}"
            )
        if not self._registered():
            self.register()
        self.finish_change()

    def register(self, schema: StructType | None = None) -> None:
        """Register the table using ``schema``, else its stored layout, else an inferred schema."""
        version = self._version() or _TableVersion(0, "", self.base)
        layout = (
            self._layout_sql(schema) if schema else version.layout or "USING parquet"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {layout} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {literal(version.folder)}"
        )
        self.rescan()

    def rescan(self) -> None:
        """Recover partitions from storage and refresh the cached file listing."""
        if folders.glob_exists(self.spark, f"{self.location}/*=*"):
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def read(self) -> DataFrame:
        """Read all rows."""
        if not self._registered():
            if not self.exists():
                raise ValueError(f"There is no table {self.name} at {self.base}")
            self.register()
        return self.spark.table(self.name)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions whose values occur in ``df``."""
        if not self.partition_by:
            return self.read()
        return self.read().filter(
            partition_filter_sql(self.partition_by, self.partitions_of(df))
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, cast to strings."""
        distinct_df = df.select(*self.partition_by).distinct()
        strings_df = distinct_df.selectExpr(
            *(f"CAST({name} AS string)" for name in self.partition_by)
        )
        return [tuple(partition) for partition in strings_df.collect()]

    def row_count(self) -> int:
        """Return the row count, which is cached in the table metadata and updated on append."""
        if (count := self._note("rows")) is None:
            self._write_note("rows", count := self.read().count())
        return count

    def replace(self, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Overwrite the schema and data with ``df`` plus ``extra_dfs``, and read the table back.

        The replacement is atomic: after a failure, the table has all old rows or all new rows. The
        old files are retained until the next replacement, so in-flight queries can finish.
        """
        old_version = self._version()
        target_path = self.base
        if old_version:
            folders.require_spark_output(self.spark, old_version.folder)
            (target_path,) = set(self._folders) - {old_version.folder}
        folders.write_marker(self.spark, f"{target_path}.layout")
        folders.overwrite_parquet(self.cluster(df), target_path, self.partition_by)
        for batch_df in extra_dfs:
            self.cluster(batch_df).write.parquet(
                target_path, "append", self.partition_by
            )
        self.unregister()
        new_version = [
            old_version.number + 1 if old_version else 0,
            self._layout_sql(df.schema),
        ]
        folders.write_marker(
            self.spark, f"{target_path}.layout", json.dumps(new_version)
        )
        return self.read()

    def append(self, df: DataFrame, *, clustered: bool = True) -> int:
        """Append ``df`` without deduplicating it, and return the number of rows added.

        The data is written once. An interrupted append either adds nothing or is completed by the
        next writer. With ``clustered=False``, the DataFrame keeps its current partitioning.
        """
        self.finish_change()
        columns = (
            col(quoted(name)).cast(dtype).alias(name)
            for name, dtype in self.read().dtypes
        )
        df = df.select(*columns)
        observation = Observation()
        df = self.cluster(df) if clustered else df
        observed_df = df.observe(observation, expr("count(*) AS row_count"))
        with self._saving() as staging_path:
            observed_df.write.parquet(staging_path, partitionBy=self.partition_by)
            old_count = self._note("rows")
            added_count = observation.get.get("row_count", 0)
            if added_count:
                self._change(
                    appended=staging_path,
                    rows=None if old_count is None else old_count + added_count,
                )
        return added_count

    def replace_partitions(self, df: DataFrame, *, clustered: bool = True) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched.

        This must be rerun if interrupted. When writing only a few partitions, pass
        ``clustered=False`` to avoid a shuffle.
        """
        self.finish_change()
        self._write_note("rows", None)
        self._overwrite(self.cluster(df) if clustered else df)

    def rewrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        added: Sequence[DataFrame] = (),
    ) -> None:
        """Overwrite partitions with ``df``, which was derived from those same partitions.

        Spark deletes an old partition before moving the new one in, so a failure in between would
        lose the only copy. The data is therefore staged first. Any of ``partitions`` with no rows
        in ``df`` are truncated.

        The same change then appends the ``added`` DataFrames without repartitioning them. They are
        written once and ``df`` twice, so pass the bulk of a partition in ``added``.
        """
        with self._saving() as staging_path:
            paths, partitions = {"rewritten": f"{staging_path}/rows"}, set(
                map(tuple, partitions)
            )
            df = folders.checkpoint_to_storage(df, paths["rewritten"])
            for batch_df in added:
                paths["appended"] = f"{staging_path}/added"
                batch_df.write.parquet(paths["appended"], "append", self.partition_by)
            empty_partitions = list(
                partitions and partitions - set(self.partitions_of(df))
            )
            self._change(**paths, emptied=empty_partitions)

    def finish_change(self) -> None:
        """Complete an interrupted append or rewrite, if there is one."""
        if change := self._note("change"):
            self.read()
            self.rescan()
            self._change(**change)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the table's partition columns to avoid small files.

        Rebalancing also splits a partition that is too large for one task.
        """
        if FILE_NUMBER in df.columns:
            return df.repartition(*self.partition_by, FILE_NUMBER)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def describe(self) -> DataFrame:
        """Return one row per column: ``position``, ``column_name`` and ``data_type``."""
        columns = (
            (position, *column)
            for position, column in enumerate(self.read().dtypes, start=1)
        )
        schema = "position int, column_name string, data_type string"
        return create_small_dataframe(self.spark, columns, schema)

    def definition(self) -> str:
        """Return the ``CREATE TABLE`` statement of the table."""
        return self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]

    def _layout_sql(self, schema: StructType) -> str:
        fields = sorted(schema, key=lambda field: field.name in self.partition_by)
        columns = (
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
        )
        layout = f"({', '.join(columns)}) USING parquet"
        if self.partition_by:
            layout += f" PARTITIONED BY ({', '.join(self.partition_by)})"
        return layout

    @property
    def _folders(self) -> tuple[str, str]:
        return self.base, f"{self.base}.other"

    def _version(self) -> _TableVersion | None:
        markers = {
            folder: self._read_json(f"{folder}.layout") for folder in self._folders
        }
        if versions := [
            _TableVersion(*marker, folder)
            for folder, marker in markers.items()
            if marker
        ]:
            return max(versions)
        has_layout_marker = folders.exists(self.spark, f"{self.base}.layout")
        is_unmanaged = not has_layout_marker and folders.exists(self.spark, self.base)
        return _TableVersion(0, "", self.base) if is_unmanaged else None

    def _read_json(self, marker_path: str) -> Any:
        """Read a JSON marker, returning None if it is missing, empty or partially written."""
        try:
            return json.loads(folders.read_marker(self.spark, marker_path))
        except json.JSONDecodeError:
            return None

    def _note(self, key: str) -> Any:
        """Return the metadata value for ``key`` if it was written for the current table version."""
        version_number, value = self._read_json(f"{self.base}.{key}") or (None, None)
        return (
            value
            if value is not None and version_number == self._version().number
            else None
        )

    def _write_note(self, key: str, value: Any) -> None:
        marker_path = f"{self.base}.{key}"
        if value is not None or folders.exists(self.spark, marker_path):
            folders.write_marker(
                self.spark, marker_path, json.dumps([self._version().number, value])
            )

    def _saving(self) -> AbstractContextManager[str]:
        return folders.recovery_folder(
            self.spark, f"{self.base}.changes", f"{self.base}.change"
        )

    def _change(self, **change: Any) -> None:
        """Record a staged change in a write-ahead marker, then apply it. This is idempotent."""
        self._write_note("rows", None)
        self._write_note("change", change)
        if "rewritten" in change:
            self._rewrite_once(change["rewritten"], change["emptied"])
        if "appended" in change:
            self._move_in(change["appended"])
        self._write_note("rows", change.get("rows"))
        self._write_note("change", None)

    def _rewrite_once(
        self, staging_path: str, empty_partitions: Iterable[Partition]
    ) -> None:
        """Overwrite partitions unless already done, as a rerun could drop files appended since."""
        if not folders.exists(self.spark, done_marker := f"{staging_path}/_IN_PLACE"):
            self._overwrite(self.cluster(self.spark.read.parquet(staging_path)))
            for partition in empty_partitions:
                self._empty(partition)
            folders.write_marker(self.spark, done_marker)

    def _move_in(self, staging_path: str) -> None:
        depth = len(self.partition_by)
        leaf_dirs = (
            folders.list_glob_matches(self.spark, staging_path + "/*=*" * depth)
            if depth
            else []
        )
        folders.move_data_files(self.spark, staging_path, self.location)
        if specs := [
            self._spec(map(_parse_partition_value, leaf.path.split("/")[-depth:]))
            for leaf in leaf_dirs
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _empty(self, partition: Partition) -> None:
        dtypes = (
            dtype for name, dtype in self.read().dtypes if name not in self.partition_by
        )
        empty_query = f"SELECT {', '.join(f'CAST(NULL AS {dtype})' for dtype in dtypes)} WHERE false"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._spec(partition)} {empty_query}"
        )

    def _spec(self, partition: Iterable[str | None]) -> str:
        values = ("NULL" if value is None else literal(value) for value in partition)
        return (
            f"PARTITION ({', '.join(map(' = '.join, zip(self.partition_by, values)))})"
        )

    def _registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _overwrite(self, df: DataFrame) -> None:
        df.selectExpr(*map(quoted, self.read().columns)).write.insertInto(
            self.name, True
        )
        # Streaming writes use their own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)


def _parse_partition_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == NULL_PARTITION else unquote(value)


def partition_filter_sql(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> str:
    """Build a SQL predicate matching ``columns`` against any of the given partition values."""
    *leading_cols, last_col = columns
    values_by_prefix: dict[tuple, list] = {}
    for *prefix, value in partitions:
        values_by_prefix.setdefault(tuple(prefix), []).append(value)

    def isin_sql(name: str, values: Sequence[str | None]) -> str:
        literals = ", ".join(literal(value) for value in values if value is not None)
        predicates = [f"{name} IN ({literals})"] if literals else []
        if None in values:
            predicates.append(f"{name} IS NULL")
        return f"({' OR '.join(predicates)})"

    clauses = (
        " AND ".join(
            [
                *(isin_sql(n, [v]) for n, v in zip(leading_cols, prefix)),
                isin_sql(last_col, values),
            ]
        )
        for prefix, values in values_by_prefix.items()
    )
    return " OR ".join(clauses) or "false"
