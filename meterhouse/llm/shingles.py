"""Word shingling and exact candidate filters for set similarity joins.

Prefix filtering: under any global element ordering, two sets can only meet a Jaccard similarity
threshold if their prefixes overlap (Chaudhuri, Ganti and Kaushik, ICDE 2006).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    nullif,
)

from meterhouse.llm.support.arrays import (
    binary_array,
    sizes_to_bounds,
    list_array,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from meterhouse.llm.support.rows import doc_id, row_key
from meterhouse.llm.support.sightings import (
    OccurrenceTracker,
    filter_seen_in_other_docs,
)
from meterhouse.llm.support.steps import (
    Materializer,
    broadcast_if_small,
    ensure_deterministic_order,
)
from meterhouse.llm.support.tasks import Columns, map_chunks
from meterhouse.llm.support.words import Words, mix64, window_hashes

# Extending the prefix by this fraction of the set size lets the filter require a larger overlap.
EXTRA_PREFIX = Fraction(1, 10)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their bounds.

    A shingle is ``width`` consecutive words with A-Z lower-cased, or all words if there are fewer.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    hashes = window_hashes(padded, width)[concat_ranges(starts, counts)]
    bounds = sizes_to_bounds(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = run_bounds(hashes, parent_indices(bounds))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def build_candidate_sets(
    docs: DataFrame, width: int, similarity: Fraction, materialize: Materializer
) -> DataFrame:
    """Return ``row_key`` and ``n_shingles`` for every row, plus the shingle set for candidates.

    The set is returned as ``shingles`` with a 128-bit ``digest``. The digest is null for the many
    rows that share too few prefix hashes with other documents to be near-duplicate candidates.
    """
    texts = ensure_deterministic_order(
        docs.select(row_key(), doc_id(), col("text").cast("string")), materialize
    )
    emit_prefixes = partial(
        _emit_prefix_occurrences, OccurrenceTracker(), width, similarity
    )
    schema = "route long, settled boolean, doc_id long"
    occurrences = map_chunks(
        texts.select("doc_id", "text").dropna(), emit_prefixes, schema
    )
    shared_counts = (
        filter_seen_in_other_docs(occurrences, "route")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    shingle_sets = map_chunks(
        texts.join(broadcast_if_small(materialize(shared_counts)), "doc_id", "left"),
        partial(_apply_prefix_filter, width, similarity),
        "row_key struct<doc_id:long, version:int>, n_shingles long, digest binary, "
        "shingles array<long>",
    )
    return shingle_sets.withColumn("digest", nullif("digest", lit(b"")))


def assign_regions(
    shingle_sets: DataFrame, similarity: Fraction, materialize: Materializer
) -> DataFrame:
    """Assign each ``node`` to regions (blocking keys) so that every similar pair shares a region.

    The ``shingles`` are ordered by ascending frequency. A set is assigned to the region of each
    shingle in its prefix, where the region id is the smallest node containing that shingle. The
    shingles of near duplicates mostly map to the same few nodes, so each set gets few regions.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = shingle_sets.select("node", size, explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        expr("count(*) AS n"), expr("min(node) region")
    )
    frequency_bucket = floor(log2("n")).cast("byte").alias("commonness")
    shared_shingles = materialize(
        shingle_stats.filter("n > 1").select("shingle", frequency_bucket, "region")
    )

    by_region = postings.join(shared_shingles, "shingle").groupBy(
        "node", "size", "commonness", "region"
    )
    suffix_window = Window.partitionBy("node").orderBy(
        desc("commonness"), desc("region")
    )
    overlaps = by_region.count().withColumn(
        "overlap", F.sum("count").over(suffix_window)
    )
    numerator, denominator = similarity.as_integer_ratio()
    in_prefix = overlaps.filter(col("overlap") * denominator >= col("size") * numerator)
    members = materialize(
        in_prefix.groupBy("node", "size", "region").agg(
            F.max("overlap").alias("overlap")
        )
    )

    # Drop singleton regions, and members whose overlap is too low even for the region's smallest set.
    region_stats = members.groupBy("region").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    has_min_overlap = (
        col("overlap") * (numerator + denominator)
        >= (col("size") + col("smallest")) * numerator
    )
    candidates = members.join(
        broadcast_if_small(materialize(region_stats.filter("n > 1"))), "region"
    )
    return materialize(candidates.filter(has_min_overlap)["region", "node"])


def _multiply_ceil(counts: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``ceil(counts * fraction)`` using exact integer arithmetic."""
    return -(-counts * fraction.numerator // fraction.denominator)


def _emit_prefix_occurrences(
    lookout: OccurrenceTracker, width: int, similarity: Fraction, chunk: pa.RecordBatch
) -> Columns:
    hashes, bounds = build_shingle_sets(chunk["text"], width)
    sizes = np.diff(bounds)
    prefix_lengths = np.minimum(
        sizes - _multiply_ceil(sizes, similarity) + _multiply_ceil(sizes, EXTRA_PREFIX),
        sizes,
    )
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), prefix_lengths)
    local_matches = lookout.look(
        hashes[concat_ranges(bounds[:-1], prefix_lengths)], doc_ids
    )
    return {
        "route": local_matches.route,
        "settled": local_matches.has_other,
        "doc_id": doc_ids,
    }


def _apply_prefix_filter(
    width: int, similarity: Fraction, chunk: pa.RecordBatch
) -> Columns:
    hashes, bounds = build_shingle_sets(chunk["text"], width)
    sizes = np.diff(bounds)
    # The prefixes of two similar sets overlap by at least the smaller set's prefix extension.
    min_overlap = _multiply_ceil(_multiply_ceil(sizes, similarity), EXTRA_PREFIX)
    is_candidate = (sizes > 0) & (
        chunk["shared"].fill_null(0).to_numpy() >= min_overlap
    )
    hashes, bounds = hashes[np.repeat(is_candidate, sizes)], sizes_to_bounds(
        sizes * is_candidate
    )
    sums = [
        np.add.reduceat(lane, bounds[:-1][is_candidate])
        for lane in (hashes, mix64(hashes.copy()))
    ]
    return {
        "row_key": chunk["row_key"],
        "n_shingles": sizes,
        "digest": binary_array(
            np.column_stack(sums).ravel(), sizes_to_bounds(is_candidate * len(sums))
        ),
        "shingles": list_array(hashes.view(np.int64), bounds),
    }
