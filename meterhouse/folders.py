"""Directory listing and marker file helpers for any file system Spark is configured to use.

Only paths, sizes and small marker files pass through the driver. Executors read and write the rows.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Entries that identify a Spark output directory, whether or not the write completed.
SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,.spark-staging-*,part-*,*=*}"
MAX_FIRST_LINE_BYTES = 1 << 20
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Hadoop gzip and zlib error messages that indicate corrupt data rather than an I/O failure.
CORRUPTION_PATTERN = re.compile(
    r"(?:IO|EOF|Zip)Exception: ("
    r"Unexpected end of (?:ZLIB )?input stream|not a gzip file|gzip data not compressed.*"
    r"|unknown (?:gzip format.*|compression method|header flags set)"
    r"|gzip (?:header|stream) CRC failure|stored gzip size.*|incorrect (?:header|data|length) check"
    r"|invalid (?:block|stored|code|bit|literal|distance).*|too many length or distance symbols)"
)


class FileEntry(NamedTuple):
    """A file or directory returned by a listing."""

    path: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` with its scheme so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it is missing and return its path, resolved through any mount table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def list_glob_matches(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(
        FileEntry(status.getPath().toString(), status.getLen()) for status in statuses
    )


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file that records a job's progress."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_marker`, or return an empty string if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_corruption_reason(error: Exception) -> str | None:
    """Return the reason if a read error was caused by a corrupt file, otherwise ``None``."""
    match = CORRUPTION_PATTERN.search(str(error))
    return match[1] if match else None


def read_first_lines(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[tuple[str, str | None]]:
    """Read the first line of each text file, decompressing only as much as needed.

    Yields ``(line, corruption_reason)``, where the reason is ``None`` on success. Read errors other
    than corruption are raised, because they say nothing about the file and may be transient.
    """
    hadoop = spark._jvm.org.apache.hadoop
    codec_factory = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    line_reader_cls = hadoop.util.LineReader
    line = hadoop.io.Text()
    max_bytes = MAX_FIRST_LINE_BYTES
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        codec = codec_factory.getCodec(hadoop_path)
        try:
            with closing(fs.open(hadoop_path)) as raw_stream:
                stream = codec.createInputStream(raw_stream) if codec else raw_stream
                with closing(line_reader_cls(stream, b"\n")) as reader:
                    reader.readLine(line, max_bytes + 1, max_bytes + 1)
        except Py4JJavaError as error:
            if not (corruption_reason := get_corruption_reason(error)):
                raise
            yield "", corruption_reason
        else:
            if line.getLength() > max_bytes:
                raise ValueError(
                    f"The first line of {path} is longer than {max_bytes} bytes"
                )
            yield line.toString().removeprefix(BYTE_ORDER_MARK), None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    is_local = sc.master.startswith("local")
    if checkpoint_dir:
        checkpoint_dir = qualify_path(spark, checkpoint_dir)
        if checkpoint_dir.startswith("file:") and not is_local:
            _warn_once(
                f"{checkpoint_dir} is a local path: it must be one mount that all machines share"
            )
        return checkpoint_dir
    if not is_local:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


@cache
def _warn_once(message: str) -> None:
    log.warning(message)


def create_checkpoint_subdir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named subdirectory of the checkpoint directory."""
    return create(spark, f"{get_checkpoint_dir(spark)}/{label}_{uuid.uuid4().hex[:16]}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary checkpoint subdirectory and delete it on exit."""
    folder = create_checkpoint_subdir(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def recovery_folder(spark: SparkSession, parent: str, marker: str) -> Iterator[str]:
    """Yield a unique path under ``parent``, deleting it on exit unless ``marker`` references it."""
    name = uuid.uuid4().hex[:16]
    try:
        yield f"{parent}/{name}"
    finally:
        if name not in read_marker(spark, marker):
            fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
            fs.delete(hadoop_path, True)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark data files from ``source`` to ``target``, preserving their relative paths.

    Nothing is overwritten, and a rerun resumes an interrupted move.
    """
    fs, source_path = _resolve_hadoop_path(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path

    def move_recursively(source_dir, target_dir) -> None:
        for status in fs.listStatus(source_dir):
            path = status.getPath()
            if (name := path.getName()).startswith(("_", ".")):
                continue
            target_path = path_cls(target_dir, name)
            if status.isDirectory() and fs.exists(target_path):
                move_recursively(path, target_path)
            elif not fs.rename(path, target_path):
                raise OSError(
                    f"Cannot move {path.toString()} to {target_path.toString()}"
                )

    move_recursively(source_path, path_cls(target))


def require_spark_output(spark: SparkSession, folder: str) -> None:
    """Raise ``ValueError`` if ``folder`` is non-empty and does not look like Spark output."""
    if glob_exists(spark, f"{folder}/*") and not glob_exists(
        spark, f"{folder}/{SPARK_OUTPUT_GLOB}"
    ):
        raise ValueError(f"Refusing to replace {folder}, which Spark did not write")


def overwrite_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as Parquet, overwriting existing contents only if they are Spark output."""
    require_spark_output(rows.sparkSession, folder)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)


def checkpoint_to_storage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate the lineage.

    Losing an executor then costs a re-read instead of a full recomputation, and the planner gets
    accurate size statistics. ``path`` must not exist; it defaults to a new checkpoint subdirectory.
    """
    spark = rows.sparkSession
    path = path or f"{create_checkpoint_subdir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
