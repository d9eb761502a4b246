"""Restore published trip files from the file and line archive tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from meterhouse import folders
from meterhouse.functions.quoting import literal, full_match_sql
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.sources import transfer

SAFE_PATH_PATTERN = r"\w+/\w[\w.-]*"


def restore_files(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Restore each file listed in ``files`` to ``folder/SERVICE/FILE_NAME`` as gzipped text.

    ``files`` has ``service``, ``file_name`` and ``header_line``; ``lines`` has ``file_name``,
    ``line_id`` and ``line_text``. Concatenated gzip members form a valid gzip file, so a large
    file is sorted and compressed in parallel, and its writer only receives compressed chunks.
    """
    path_sql = "concat(service, '/', file_name)"
    validated_path_sql = f"if({full_match_sql(path_sql, SAFE_PATH_PATTERN)}, {path_sql}, raise_error('Bad name ' || {path_sql}))"
    root = literal(folders.create(files.sparkSession, folder))
    targets = files.selectExpr(
        "file_name", f"concat({root}, '/', {validated_path_sql}) AS target"
    )

    headers = files.selectExpr(
        "file_name", "bigint(NULL) AS line_id", "header_line AS text"
    )
    matched_lines = lines.join(
        broadcast_if_small(files.select("file_name")), "file_name", "left_semi"
    )
    compressed_chunks = (
        headers.union(matched_lines.select("file_name", "line_id", "line_text"))
        .repartitionByRange("file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .withColumn("text", concat("text", lit("\n")))
        .mapInArrow(transfer.pack_lines, transfer.COMPRESSED_LINES_SCHEMA)
    )
    written_files = (
        compressed_chunks.join(broadcast_if_small(targets), "file_name")
        .repartition("target")
        .sortWithinPartitions("target", "line_id")
        .mapInArrow(transfer.write_packed, "target string")
    )
    written_files.write.format("noop").mode("append").save()
