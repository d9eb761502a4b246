"""Block-by-block file transfers that run inside executor tasks.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import gzip
import http.client
import sys
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
WEB_TIMEOUT_SECONDS = 600
WEB_SCHEMES = ("http://", "https://")
CORRUPTION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
TRANSFER_ERRORS = (OSError, http.client.HTTPException)
# Backoff delay before each retry of a failed transfer. Corruption errors are not retried.
RETRY_PAUSES_SECONDS = (1, 4)


def file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("/", "file:")):
        return arrow_fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{rest}"
    )


def open_source(uri: str) -> BinaryIO:
    """Open a file or HTTP(S) URL, raising ``FileNotFoundError`` if it does not exist."""
    if not uri.startswith(WEB_SCHEMES):
        fs, path = file_system(uri)
        return fs.open_input_stream(path, compression=None)
    try:
        return urllib.request.urlopen(uri, timeout=WEB_TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error:
        if error.code == http.HTTPStatus.NOT_FOUND:
            raise FileNotFoundError(uri) from error
        raise


def write_atomically(uri: str, blocks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size in bytes.

    Each attempt uses a unique hidden temp file, so retried and speculative tasks cannot collide.
    """
    fs, path = file_system(uri)
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    output = fs.open_output_stream(temp_path, compression=None)
    try:
        with output:
            size = sum(output.write(block) for block in blocks)
        fs.move(temp_path, path)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    return size


def fetch_and_decompress(source: str, target: str) -> dict:
    """Decompress the gzip file at ``source`` to ``target`` and return a status record."""
    retry_delays = iter(RETRY_PAUSES_SECONDS)
    while True:
        try:
            return _decompress(source, target)
        except FileNotFoundError:
            return {"status": "missing"}
        except (*CORRUPTION_ERRORS, *TRANSFER_ERRORS) as error:
            if (
                isinstance(error, CORRUPTION_ERRORS)
                or (delay := next(retry_delays, None)) is None
            ):
                return {"status": "failed", "problem": repr(error)}
        time.sleep(delay)


def _decompress(source: str, target: str) -> dict:
    newline_count, last_byte = 0, b"\n"

    def read_blocks(stream: BinaryIO) -> Iterator[bytes]:
        nonlocal newline_count, last_byte
        while block := stream.read(BLOCK_BYTES):
            newline_count, last_byte = newline_count + block.count(b"\n"), block[-1:]
            yield block

    with open_source(source) as compressed, gzip.GzipFile(
        fileobj=compressed, mode="rb"
    ) as stream:
        size = write_atomically(target, read_blocks(stream))
    return {
        "status": "landed",
        "csv_bytes": size,
        "line_count": newline_count + (last_byte != b"\n"),
    }


FETCH_RESULT_SCHEMA = (
    "target string, status string, csv_bytes bigint, line_count bigint, problem string"
)


def fetch_files(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch each ``source`` to its ``target``, yielding :data:`FETCH_RESULT_SCHEMA` batches."""
    string, int64 = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "target": string,
            "status": string,
            "csv_bytes": int64,
            "line_count": int64,
            "problem": string,
        }
    )
    for batch in requests:
        results = [
            request | fetch_and_decompress(**request) for request in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, schema)


def copy_files(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each ``source`` to its ``target`` unchanged and yield the input batches."""
    for batch in requests:
        for request in batch.to_pylist():
            with open_source(request["source"]) as stream:
                write_atomically(
                    request["target"], iter(partial(stream.read, BLOCK_BYTES), b"")
                )
        yield batch


COMPRESSED_LINES_SCHEMA = "file_name string, line_id bigint, packed binary"


def pack_lines(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each batch's sorted lines by file, yielding :data:`COMPRESSED_LINES_SCHEMA` batches."""
    for batch in lines:
        runs = pc.run_end_encode(batch["file_name"])
        offsets = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), "")
        compressed = [
            gzip.compress(chunk.as_buffer(), compresslevel=1, mtime=0)
            for chunk in chunks
        ]
        first_ids = batch["line_id"].take(offsets[:-1])
        yield pa.record_batch(
            {"file_name": runs.values, "line_id": first_ids, "packed": compressed}
        )


def write_packed(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the sorted gzip chunks in ``packed`` into one file per ``target``."""
    rows = (
        row
        for batch in pieces
        for row in zip(batch["target"].to_pylist(), batch["packed"])
    )
    for target, target_rows in groupby(rows, itemgetter(0)):
        write_atomically(target, (chunk.as_buffer() for _, chunk in target_rows))
        yield pa.record_batch({"target": [target]})
