"""Exact score-at-a-time top-k search by inner product (Anh and Moffat, SIGIR 2006).

The index is partitioned into shards of bounded size. Within a shard, each dimension's postings are
grouped into segments of equal quantised impact. A search accumulates scores one segment at a time,
highest impact first. The shard stores each vector's residual norm, which bounds the score not yet
accumulated. A query terminates early once these bounds leave only a few top-k candidates, which
are then rescored exactly.
"""

import io
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from meterhouse.llm.support.arrays import (
    flatten_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from meterhouse.llm.support.rows import get_shuffle_partitions
from meterhouse.llm.support.steps import materialize

IMPACT_LEVELS = 31
# Check for early termination after accumulating all segments down to each of these impacts.
PROOF_LEVELS = (16, 8, 4, 3, 2, 1)
# A query can terminate once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 8
# Number of queries whose partial scores against one shard are held in memory at a time.
QUERIES_PER_BATCH = 256
MIN_SHARD_ROWS = 1024
# Conservative bound on rounding error in the partial scores, relative to a vector's norm.
ROUNDING_MARGIN = 1e-9
MAX_SQUARED_LENGTH = float(1 << 62)


@dataclass(frozen=True)
class ImpactShard:
    """Integer vectors sorted by id, with their impact-ordered postings.

    Segment ``s`` lists the vectors ``postings[bounds[s]:bounds[s + 1]]``, whose value in
    ``dimensions[s]`` is approximately ``impacts[s] * step``. ``missing[p]`` holds each vector's
    residual norm after accumulating the segments down to ``PROOF_LEVELS[p]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    step: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray
    missing: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        """Build a shard from the rows of ``vectors``."""
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        max_abs = int(np.abs(vectors).max(initial=0))
        step = np.array(max(max_abs / IMPACT_LEVELS, 1.0))
        levels = np.rint(vectors / step).astype(np.int8)

        rows, dimensions = np.nonzero(levels)
        impacts = levels[rows, dimensions]
        order = np.lexsort([dimensions, impacts, -np.abs(impacts)])
        impacts = impacts[order]
        dimensions = dimensions[order]
        bounds = run_bounds(impacts, dimensions)
        approximations = (
            np.where(np.abs(levels) >= level, levels * step, 0)
            for level in PROOF_LEVELS
        )
        residual_norms = np.array(
            [np.linalg.norm(vectors - approx, axis=1) for approx in approximations]
        )
        return cls(
            ids=ids,
            vectors=vectors.astype(np.min_scalar_type(-max_abs - 1)),
            step=step,
            impacts=impacts[bounds[:-1]],
            dimensions=dimensions[bounds[:-1]],
            bounds=bounds,
            postings=rows[order].astype(np.min_scalar_type(len(ids))),
            missing=residual_norms + ROUNDING_MARGIN * np.linalg.norm(vectors, axis=1),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "ImpactShard":
        """Deserialise a shard written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialise the shard as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` as (query id, vector id, score), excluding self-matches."""
        queries = _pad_or_truncate(queries, self.vectors.shape[1])
        results = [np.zeros((0, 3), np.int64)]
        for query_index, candidates in self.possible_members(
            query_ids, queries, k
        ).items():
            scores = self.vectors[candidates].astype(np.int64) @ queries[query_index]
            top_k = np.argsort(-scores, kind="stable")[:k]
            repeated_query_id = np.full(len(top_k), query_ids[query_index])
            results.append(
                np.column_stack(
                    [repeated_query_id, self.ids[candidates[top_k]], scores[top_k]]
                )
            )
        return np.concatenate(results)

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> dict[int, np.ndarray]:
        """Map each query index to the indices of the vectors that survive score-bound pruning."""
        active, candidates = np.arange(len(queries)), {}
        scores = np.where(self.ids[:, None] == query_ids, -np.inf, 0.0)
        ends = np.searchsorted(
            -np.abs(self.impacts), np.negative(PROOF_LEVELS), "right"
        )
        for level_index, (start, end) in enumerate(zip([0, *ends], ends)):
            weights = np.ascontiguousarray(queries[active].T * self.step)
            for segment in range(start, end):
                rows = self.postings[self.bounds[segment] : self.bounds[segment + 1]]
                scores[rows] += (
                    self.impacts[segment] * weights[self.dimensions[segment]]
                )

            max_error = np.outer(
                self.missing[level_index], np.linalg.norm(queries[active], axis=1)
            )
            kth_index = max(len(self.ids) - k, 0)
            kth_lower_bound = np.partition(scores - max_error, kth_index, axis=0)[
                kth_index
            ]
            is_candidate = (scores + max_error >= kth_lower_bound) & np.isfinite(scores)
            done = is_candidate.sum(axis=0) <= RESCORED_PER_RESULT * k
            done |= level_index == len(PROOF_LEVELS) - 1
            candidates.update(
                zip(active[done].tolist(), map(np.flatnonzero, is_candidate.T[done]))
            )
            if done.all():
                break
            active = active[~done]
            scores = np.ascontiguousarray(scores[:, ~done])
        return candidates


def quantize_embeddings(
    embeddings: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with each component as ``floor(scale * x)``.

    A row is dropped if its id, vector or any component is null, if a component is not finite, or
    if the scaled norm is at least 2^31, which could overflow a score. Rows with the same id are
    deduplicated by taking the maximum vector. Other columns are ignored.
    """
    scaled = transform(column, lambda component: component.cast("double") * scale)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    scaled_df = embeddings.select(col("vec_id").cast("long"), scaled.alias("vector"))
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
    )
    floored = transform("vector", lambda x: floor(x))
    return valid_df.groupBy("vec_id").agg(F.max(floored).alias("vector"))


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, path: str | None = None
) -> DataFrame:
    """Index the ``vec_id`` and integer ``vector`` rows returned by :func:`quantize_embeddings`.

    Returns ``shard`` and its serialised ``index``, with up to about ``shard_rows`` vectors per
    shard. The table is written to ``path``, or to shared storage, for reuse across searches.
    """
    num_vectors = vectors.count()
    parallelism = min(get_shuffle_partitions(vectors), num_vectors // MIN_SHARD_ROWS)
    num_shards = max(-(-num_vectors // shard_rows), parallelism, 1)

    def build_shard(table: pa.Table) -> pa.Table:
        shard = ImpactShard.of(table["vec_id"].to_numpy(), _to_matrix(table["vector"]))
        return pa.table({"shard": table["shard"][:1], "index": [shard.to_bytes()]})

    grouped = vectors.select(
        "vec_id", "vector", _hash_partition_id(num_shards).alias("shard")
    ).groupBy("shard")
    return materialize(
        grouped.applyInArrow(build_shard, "shard long, index binary"), path
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 65_536
) -> DataFrame:
    """Return each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    ``queries`` has ``vec_id`` and ``vector`` columns. Self-matches are excluded, ties go to the
    smaller id, and shorter vectors are zero-padded. The result is empty if either input is empty.
    Queries are cogrouped with each shard in blocks of about ``block_rows``, so neither side is
    broadcast or fully loaded into memory.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_blocks = max(-(-queries.count() // block_rows), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ["shard", "block"]
    replicated_shards = index.select(
        "shard", _explode_partition_ids(num_blocks).alias("block"), "index"
    )
    replicated_queries = queries.select(
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
        "vec_id",
        "vector",
    )
    candidates = (
        replicated_shards.groupBy(group_keys)
        .cogroup(replicated_queries.groupBy(group_keys))
        .applyInArrow(_make_cell_search(k), "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _make_cell_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.zeros((0, 3), np.int64)]
        for shard in map(ImpactShard.from_bytes, shards["index"].to_pylist()):
            for start in range(0, query_block.num_rows, QUERIES_PER_BATCH):
                batch = query_block.slice(start, QUERIES_PER_BATCH)
                results.append(
                    shard.search(
                        batch["vec_id"].to_numpy(), _to_matrix(batch["vector"]), k
                    )
                )
        return pa.table(
            list(np.concatenate(results).T), ["query_id", "vec_id", "score"]
        )

    return search_block


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, bounds = flatten_lists(vectors.combine_chunks())
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[parent_indices(bounds), concat_ranges(0, sizes)] = values
    return matrix


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))
