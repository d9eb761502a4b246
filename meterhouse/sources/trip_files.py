"""Discover monthly trip files and read them as lines."""

import csv
import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse import folders
from meterhouse.months import as_month
from meterhouse.operators.relational import union_all
from meterhouse.services import SERVICES, Service, service_named
from meterhouse.session import MAX_SHUFFLE_PARTITIONS

log = logging.getLogger(__name__)

Result = TypeVar("Result")

FILE_NAME_PATTERN = re.compile(
    r"(green|yellow)_tripdata_((?!0000)\d{4}-(?:0[1-9]|1[0-2]))\.csv(?:\.gz)?"
)
# Gzip size is a poor proxy for line count: repeated lines compress several hundredfold. So even
# the minimum justifies a core, while the maximum gives a task about a million typical lines.
MIN_COMPRESSED_BYTES_PER_TASK = 64 << 10
MAX_PACKED_BYTES_PER_TASK = 16 << 20
# Repartition in runs of consecutive lines, so a task does not write a fragment of every file.
LINES_PER_RUN = 2048
LINES_PER_UNCOMPRESSED_FILE = 1 << 20
# Spark's CSV reader preallocates this many fields and fails on a record with more.
MAX_QUOTED_FIELDS = 1 << 20


@dataclass(frozen=True)
class TripFile:
    """A service's monthly CSV file, optionally gzip-compressed.

    ``damage`` is the reason the file is unreadable, if known. In a ``quoted`` file, double-quoted
    fields may contain commas, doubled quotes and line breaks, and records may end in CRLF.
    Otherwise, every comma is a field delimiter and every line feed ends a record.
    """

    service: Service
    month: date
    path: str
    size: int
    header: str
    damage: str | None = None
    quoted: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def csv_name(self) -> str:
        return self.name.removesuffix(".gz")

    @property
    def column_names(self) -> list[str]:
        if self.quoted:
            return next(csv.reader([self.header])) or [""]
        return self.header.split(",")

    @property
    def header_line(self) -> str:
        """The header as returned by :func:`read_lines`."""
        return ",".join(self.column_names)

    def positions(self, columns: Iterable[str]) -> list[int]:
        """Return each column's zero-based index in the lowercased header, or -1 if absent."""
        index_by_name = {
            name.lower(): index for index, name in enumerate(self.column_names)
        }
        return [index_by_name.get(name, -1) for name in columns]

    def missing_columns(self) -> list[str]:
        """List the service's standard columns that are missing from the header."""
        expected = self.service.columns()
        return [
            name for name, index in zip(expected, self.positions(expected)) if index < 0
        ]


def parse_file_name(file_name: str) -> tuple[Service, date] | None:
    """Return the service and month in a file name, or ``None`` if it is not a trip file."""
    match = FILE_NAME_PATTERN.fullmatch(file_name)
    return (service_named(match[1]), as_month(match[2])) if match else None


def find_trip_files(
    spark: SparkSession, folder: str, services: Iterable[Service] = SERVICES
) -> dict[tuple[Service, date], folders.FileEntry]:
    """List the trip files in ``folder/SERVICE/`` by ascending month, without opening them."""
    entries: dict[tuple[Service, date], folders.FileEntry] = {}
    for service in services:
        for entry in folders.list_glob_matches(
            spark, f"{folder}/{service.name}/{service.table_name}_*"
        ):
            if service_month := parse_file_name(entry.name):
                entries.setdefault(service_month, entry)
    return entries


def open_trip_files(
    spark: SparkSession, entries: Iterable[folders.FileEntry], quoted: bool = False
) -> list[TripFile]:
    """Read the headers of the trip files in ``entries``, preserving their order."""
    entries = [entry for entry in entries if parse_file_name(entry.name)]
    headers = folders.read_first_lines(spark, [entry.path for entry in entries])
    return [
        TripFile(
            *parse_file_name(entry.name),
            entry.path,
            entry.size,
            header,
            corruption,
            quoted,
        )
        for entry, (header, corruption) in zip(entries, headers)
    ]


def list_trip_files(
    spark: SparkSession,
    folder: str,
    services: Iterable[Service] = SERVICES,
    months: Collection[date] | None = None,
    quoted: bool = False,
) -> list[TripFile]:
    """Find the files for the given services and months (all by default) and read their headers."""
    available = find_trip_files(spark, folder, services).items()
    selected = (
        entry for (_, month), entry in available if months is None or month in months
    )
    return open_trip_files(spark, selected, quoted)


def read_lines(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    """Read every record, headers included, as ``file_name``, ``block``, ``ordinal`` and ``line``.

    ``ordinal`` increments by one per line within a ``block``, the file split read by one task.
    :func:`fields_sql` extracts a record's fields, and ``line`` is those fields joined by commas.
    Gzip is not splittable, so one task must decompress a whole file. That is only a tenth of the
    cost of parsing it, so the lines are repartitioned to be parsed in parallel.
    """
    lines = _scan_lines(spark, files)
    unsplittable_bytes = sum(
        file.size for file in files if file.quoted or file.name.endswith(".gz")
    )
    num_tasks = max(
        min(
            unsplittable_bytes // MIN_COMPRESSED_BYTES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        ),
        min(unsplittable_bytes // MAX_PACKED_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS),
    )
    return (
        lines.repartition(num_tasks, expr(f"ordinal DIV {LINES_PER_RUN}"))
        if num_tasks > 1
        else lines
    )


def unpack_lines(spark: SparkSession, file: TripFile, folder: str) -> bool:
    """Write a file's :func:`read_lines` output to a new Parquet ``folder``, unless it is corrupt.

    Intended for jobs that need the lines twice: the folder can be read in parallel without a
    shuffle. Returns whether the whole file could be read.
    """

    def write_lines(readable_files: list[TripFile]) -> bool:
        if readable_files:
            lines = _scan_lines(spark, readable_files)
            lines.write.option(
                "maxRecordsPerFile", LINES_PER_UNCOMPRESSED_FILE
            ).parquet(folder)
        return bool(readable_files)

    return run_on_readable_files([file], write_lines)[0]


def fields_sql(files: Sequence[TripFile]) -> str:
    """Return the SQL expression for the array of fields in a :func:`read_lines` record."""
    return "quoted_fields" if _are_quoted(files) else "split(line, ',')"


def run_on_readable_files(
    files: Iterable[TripFile], job: Callable[[list[TripFile]], Result]
) -> tuple[Result, list[TripFile]]:
    """Run an idempotent job on the readable files. Return its result and the updated file list.

    A truncated gzip file is only detected when a task reaches the truncation. Its ``damage`` is
    then set and the job is rerun without it, so no partial data is used. Any other read error is
    re-raised, because the file may be intact and must not be skipped.
    """
    files = {file.name: file for file in files}
    while True:
        readable_files = {name: file for name, file in files.items() if not file.damage}
        try:
            result = job(list(readable_files.values()))
        except (Py4JJavaError, PySparkException) as error:
            file_match = re.search(
                rf"FAILED_READ_FILE.*?({FILE_NAME_PATTERN.pattern})", str(error)
            )
            corruption = folders.get_corruption_reason(error)
            if not (file_match and corruption and file_match[1] in readable_files):
                raise
            files[file_match[1]] = replace(files[file_match[1]], damage=corruption)
        else:
            for name in files.keys() - readable_files.keys():
                log.warning("Cannot read %s: %s", name, files[name].damage)
            return result, list(files.values())


def _scan_lines(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    position_exprs = (
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS ordinal",
    )
    if _are_quoted(files):
        by_width = groupby(sorted(files, key=_column_count), _column_count)
        return union_all(
            _read_quoted(spark, list(group), position_exprs) for _, group in by_width
        )
    text_df = spark.read.text([file.path for file in files], lineSep="\n")
    return text_df.selectExpr(*position_exprs, "value AS line")


def _are_quoted(files: Sequence[TripFile]) -> bool:
    dialects = {file.quoted for file in files}
    if len(dialects) > 1:
        raise ValueError("Quoted and plain files cannot be read in one scan")
    return any(dialects)


def _column_count(file: TripFile) -> int:
    return len(file.column_names)


def _read_quoted(
    spark: SparkSession, files: Sequence[TripFile], place: Sequence[str]
) -> DataFrame:
    """Read quoted files with N columns each. Short records get N - 1 fields, long ones N + 1."""
    columns = [f"field_{index}" for index in range(_column_count(files[0]))]
    records = spark.read.csv(
        [file.path for file in files],
        schema=", ".join(f"{name} string" for name in [*columns, "ragged"]),
        columnNameOfCorruptRecord="ragged",
        multiLine=True,
        escape='"',
        maxColumns=MAX_QUOTED_FIELDS,
    )
    comma_count = """regexp_count(regexp_replace(ragged, '"[^"]*+"', ''), ',')"""
    width_delta = f"CASE WHEN ragged IS NULL THEN 0 WHEN {comma_count} < {len(columns)} THEN -1 ELSE 1 END"
    padded_fields = ", ".join([*(f"coalesce({name}, '')" for name in columns), "''"])
    fields_expr = f"slice(array({padded_fields}), 1, {len(columns)} + {width_delta}) AS quoted_fields"
    return records.selectExpr(*place, "ragged", fields_expr).selectExpr(
        "* EXCEPT (ragged)", "coalesce(ragged, array_join(quoted_fields, ',')) AS line"
    )
