"""Exact deduplication using counting quotient filters.

Each partition counts short text fingerprints in one filter per fingerprint shard, and the filters
are then merged by shard. A text whose fingerprint occurs once is guaranteed to be unique, so only
the remaining candidates are compared byte by byte.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from meterhouse.llm.quotient_filter import QuotientFilter
from meterhouse.llm.support.arrays import run_bounds
from meterhouse.llm.support.rows import (
    filter_by_row_keys,
    row_key,
    get_shuffle_partitions,
)
from meterhouse.llm.support.steps import broadcast_if_small, scratch_steps, materialize

Normaliser = Callable[[Column], Column]

WHITE_SPACE = " \t\n\v\f\r"
# Rows a task counts per batch, and the approximate maximum number of rows in a merged filter.
ROWS_PER_FILTER = 1 << 20


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace characters."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    fingerprint_bits: int = 48,
) -> DataFrame:
    """Group rows by normalised text and select one row to keep from each group.

    The row with the most characters before normalisation is kept, with ties broken by smallest id
    (nulls last). For every input row, returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    the SHA-256 ``digest`` of the normalised text, and ``row_key``. Null text is treated as empty.
    Identical rows each count towards ``group_size``, and exactly one row per group is kept. Other
    columns are ignored, and empty input returns an empty DataFrame.

    ``fingerprint_bits`` does not affect the result: fewer bits only cause more hash collisions
    and therefore more text comparisons.
    """
    if not 3 <= fingerprint_bits <= 62:
        raise ValueError("A fingerprint must have from 3 to 62 bits")
    texts = docs.select(row_key(), coalesce("text", lit("")).alias("text"))
    content = normalise(col("text")).cast("binary")
    high_bits = shiftrightunsigned(xxhash64("content"), 64 - fingerprint_bits)
    fingerprint = high_bits.alias("fingerprint")
    digest = unhex(sha2("content", 256)).alias("digest")
    # Once materialised, this id distinguishes otherwise identical rows.
    row_id = monotonically_increasing_id().alias("serial")
    normalised = texts.withColumn("content", content)
    hashes = materialize(normalised.select("row_key", fingerprint, digest, row_id))

    with scratch_steps(docs.sparkSession, "copies") as checkpoint:
        duplicates = broadcast_if_small(
            checkpoint(find_duplicate_fingerprints(hashes, fingerprint_bits))
        )
        by_row = hashes.join(duplicates, "fingerprint", "left_semi").groupBy(
            "row_key", "digest"
        )
        candidates = checkpoint(by_row.agg(F.min("serial").alias("kept_serial")))
        sort_key = struct(-length("text"), isnull("row_key.doc_id"), "row_key")
        groups = (
            texts.join(
                broadcast_if_small(candidates.select("row_key")), "row_key", "left_semi"
            )
            .withColumn("content", content)
            .groupBy(fingerprint, "content")
            .agg(
                F.min(sort_key).row_key.alias("row_key"), count("*").alias("group_size")
            )
            .filter("group_size > 1")
            .select("row_key", digest, "group_size")
            # An inner join would push a not-null filter on digest into the scan, hashing all texts.
            .join(candidates, ["row_key", "digest"], "left")
        )
        groups = materialize(groups.withColumnRenamed("row_key", "keeper"))

    return hashes.join(groups, "digest", "left").select(
        "row_key.doc_id",
        coalesce("keeper", "row_key").doc_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("kept_serial", "serial") == col("serial")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, normalise).filter("kept")
    )


def find_duplicate_fingerprints(df: DataFrame, num_bits: int) -> DataFrame:
    """Return each ``num_bits``-bit ``fingerprint`` found in multiple rows, with its ``count``."""
    num_shards = max(get_shuffle_partitions(df), -(-df.count() // ROWS_PER_FILTER))

    def build_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _coalesce_batches(batches):
            fingerprints = fingerprints[np.argsort(fingerprints % num_shards)]
            runs = run_bounds(fingerprints % num_shards)
            shards = (fingerprints[start:end] for start, end in pairwise(runs))
            filters = [
                QuotientFilter.of(shard, num_bits).to_bytes() for shard in shards
            ]
            yield pa.record_batch(
                {"shard": fingerprints[runs[:-1]] % num_shards, "filter": filters}
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        filters = map(QuotientFilter.from_bytes, shard["filter"].to_pylist())
        fingerprints, counts = QuotientFilter.merge(filters, num_bits).items()
        return pa.table(
            {"fingerprint": fingerprints[counts > 1], "count": counts[counts > 1]}
        )

    filters = df.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        row_count += batch.num_rows
        if row_count >= ROWS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer)
