"""Near-duplicate clustering using an exact Jaccard similarity join on shingle sets.

Unrelated documents are all at distance 1 from each other, so pivots cannot separate them. Prefix
filtering therefore first assigns candidate documents to regions of related documents. Pivots then
recursively partition each region into Voronoi cells that overlap at their boundaries. Spark runs
partitioning rounds until a region fits in a task, which then continues locally. Regions that
pivots cannot split fall back to a block nested-loop join, so no similar pair is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.shingles import assign_regions, build_candidate_sets
from meterhouse.llm.support.arrays import (
    sizes_to_bounds,
    flatten_lists,
    list_array,
    struct_array,
)
from meterhouse.llm.support.components import find_connected_components
from meterhouse.llm.support.rows import filter_by_row_keys
from meterhouse.llm.support.steps import (
    Materializer,
    broadcast_if_small,
    scratch_steps,
    materialize,
)
from meterhouse.llm.support.tasks import Columns, map_groups
from meterhouse.llm.voronoi import NUM_PIVOTS, WORTHWHILE_SHARE, Region

RegionFactory = Callable[[pa.RecordBatch], Region]

EDGE_FIELDS = "a long, b long, similarity double"
BLOCK_SHINGLES = 1 << 18
# Fixed cost added to each set's shingle count, so the block size also limits the number of sets.
SET_OVERHEAD = 128
# An unsplit region gets another round if its non-core weight has shrunk to this fraction.
SHRINK_RATIO = 0.75


class JaccardJoinResult(NamedTuple):
    """Materialized join result. Documents with equal sets form a class keyed by its smallest id.

    ``rows`` holds each row's ``doc_id``, ``n_shingles`` and ``row_key``. ``copies`` maps every
    ``doc_id`` except the smallest in its class to its ``class_id``. ``links`` holds the edges
    between similar classes ``a`` and ``b``, where ``a < b``, with their exact ``similarity``.
    """

    rows: DataFrame
    copies: DataFrame
    links: DataFrame


def join_similar_documents(
    docs: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
    every_link: bool = True,
) -> JaccardJoinResult:
    """Find document pairs whose Jaccard similarity is greater than or equal to ``similarity``.

    Each text is represented by the 64-bit hashes of its distinct ``width``-word shingles; a shorter
    text is a single shingle. If ``every_link`` is false, already connected pairs are skipped, which
    keeps the output linear for very large clusters. Each task holds about two blocks of
    ``block_shingles`` shingles.

    Rows with a null id, null text or no words match nothing. Rows that share an id, identical or
    not, count as one document with the edges of all its texts. Other columns are ignored, and empty
    input produces no rows.
    """
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and the width positive"
        )
    spark = docs.sparkSession
    threshold = Fraction(similarity).limit_denominator(1_000_000)

    def make_region(sets: pa.RecordBatch) -> Region:
        return Region(
            *flatten_lists(sets["shingles"]),
            sets["label"].to_numpy(),
            threshold,
            every_link,
        )

    with scratch_steps(spark, "join") as store:
        with scratch_steps(spark, "shingles") as store_temp:
            candidates = store_temp(
                build_candidate_sets(docs, width, threshold, store_temp)
            )
            rows = materialize(
                candidates.select("row_key.doc_id", "n_shingles", "row_key", "digest")
            )
            by_digest = candidates.filter("digest IS NOT NULL").groupBy("digest")
            node = F.min("row_key.doc_id").alias("node")
            sets = store(by_digest.agg(node, first("shingles").alias("shingles")))

        assignments = broadcast_if_small(assign_regions(sets, threshold, store))
        members = sets["node", "shingles"].join(assignments, "node")
        edges = reduce(
            DataFrame.union, _join_regions(members, make_region, block_shingles, store)
        )
        duplicates = rows.join(sets["digest", "node"], "digest").filter(
            "doc_id != node"
        )
        return JaccardJoinResult(
            rows.drop("digest"),
            materialize(duplicates.selectExpr("doc_id", "node AS class_id")),
            materialize(edges.filter("a != b").distinct()),
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``row_key``.

    ``component_id`` is the smallest id in the row's connected component, or null for a null id.
    See :func:`join_similar_documents` for how documents are matched and edge cases are handled.
    """
    rows, duplicates, edges = join_similar_documents(
        docs, similarity, width, block_shingles, every_link=False
    )
    with scratch_steps(docs.sparkSession, "components") as store:
        labeled_nodes = find_connected_components(
            edges["a", "b"].union(duplicates), store
        )
        components = materialize(labeled_nodes.toDF("doc_id", "component_id"))
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return rows.join(components, "doc_id", "left")[
        "doc_id", "n_shingles", component_id, "row_key"
    ]


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component.

    Rows are returned unchanged, and rows with a null id are also kept. Rows with the same id and
    text are deduplicated.
    """
    components = find_near_duplicates(docs, similarity, width)
    return filter_by_row_keys(docs, components.filter("doc_id <=> component_id"))


def _join_regions(
    members: DataFrame, region_of: RegionFactory, block_size: int, store: Materializer
) -> Iterator[DataFrame]:
    """Yield the edges found within each ``region`` in successive partitioning rounds.

    Nodes with the same ``label`` are already connected. Those with a region's highest-weight label
    form its core, and the ``stray_*`` columns refer to its non-core nodes. Only pairs that include
    a non-core node still need to be compared.
    """
    weight = least(size("shingles") + SET_OVERHEAD, lit(block_size))
    initial_columns = {
        "label": col("node"),
        "weight": weight,
        "stray_limit": lit(float("inf")),
    }
    members = members.withColumns(initial_columns)
    for round_number in count():
        members = store(members)
        regions = store(_compute_region_weights(members, block_size))
        with_stats = members.drop("stray_limit").join(
            broadcast_if_small(regions), "region"
        )
        yield store(
            _join_blocks(with_stats.filter("NOT needs_pivots"), region_of, block_size)
        )
        if regions.filter("needs_pivots").isEmpty():
            return
        placed = store(
            _partition_by_pivots(
                with_stats.filter("needs_pivots"), region_of, block_size, round_number
            )
        )
        yield placed.select(inline("links"))
        members = _divide(placed, round_number, store)


def _compute_region_weights(members: DataFrame, block_size: int) -> DataFrame:
    """Compute the core and non-core weights of each region that has both kinds of node."""
    by_label = members.groupBy("region", "label").agg(
        F.sum("weight").alias("weight"), F.min("stray_limit").alias("stray_limit")
    )
    regions = by_label.groupBy("region").agg(
        F.max(struct("weight", "label")).label.alias("core"),
        F.max("weight").alias("core_weight"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
        F.min("stray_limit").alias("stray_limit"),
    )
    needs_pivots = col("stray_weight").between(block_size + 1, col("stray_limit"))
    return regions.filter("stray_weight > 0").withColumn("needs_pivots", needs_pivots)


def _block_count(weight: Column, block_size: int) -> Column:
    return ceil(weight / block_size)


def _join_blocks(
    members: DataFrame, region_of: RegionFactory, block_size: int
) -> DataFrame:
    """Join each non-core block with every other block. Most regions have only one block pair."""
    non_core_blocks = _block_count(col("stray_weight"), block_size)
    core_blocks = _block_count(col("core_weight"), block_size)
    in_core = col("label") == col("core")
    node_hash = xxhash64("node")
    block_id = when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, non_core_blocks)
    )
    other_block_ids = sequence(
        lit(0),
        when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    replicated = members.withColumns(
        {"own": block_id, "other": explode(other_block_ids)}
    ).filter("own != other")
    task_id = xxhash64("region", least("own", "other"), greatest("own", "other"))
    tasks = replicated.select(task_id.alias("task"), "node", "label", "shingles")
    return map_groups(tasks, "task", partial(_join_task, region_of), EDGE_FIELDS)


def _join_task(region_of: RegionFactory, sets: pa.RecordBatch) -> Columns:
    sets = sets.sort_by("node")
    region = region_of(sets)
    region.join()
    return _links(region, sets)


def _links(region: Region, sets: pa.RecordBatch) -> Columns:
    *endpoints, similarity = region.links()
    min_ids, max_ids = np.sort(sets["node"].to_numpy()[endpoints], axis=0)
    return {"a": min_ids, "b": max_ids, "similarity": similarity}


def _partition_by_pivots(
    members: DataFrame, region_of: RegionFactory, block_size: int, round_number: int
) -> DataFrame:
    """Assign members to Voronoi cells around their region's pivots, one block at a time.

    Returns each member with its updated ``label`` and its ``cells``. The first row of each block
    holds that block's edges in ``links``.
    """
    is_non_core = col("label") != col("core")
    sample_key = xxhash64("node", lit(round_number))
    sample_rank = row_number().over(
        Window.partitionBy("region", is_non_core).orderBy(sample_key, "node")
    )
    num_slices = _block_count(col("core_weight") + col("stray_weight"), block_size)
    pivots = members.withColumn("pivot", sample_rank).filter(col("pivot") <= NUM_PIVOTS)
    pivots = pivots.withColumns(
        {
            # Order core pivots first so that nodes merged into the core inherit its label.
            "pivot": col("pivot") + NUM_PIVOTS * is_non_core.cast("int"),
            "slice": explode(sequence(lit(0), num_slices - 1)),
        }
    )
    sliced = members.withColumn("slice", pmod(xxhash64("node"), num_slices))
    tasks = sliced.unionByName(pivots, allowMissingColumns=True)
    return map_groups(
        tasks.withColumn("task", xxhash64("region", "slice")),
        "task",
        partial(_assign_cells, region_of),
        "region long, node long, weight int, shingles array<long>, stray_weight long, "
        f"label long, cells array<long>, links array<struct<{EDGE_FIELDS}>>",
    )


def _assign_cells(region_of: RegionFactory, sets: pa.RecordBatch) -> Columns:
    sets = sets.sort_by([("pivot", "ascending"), ("node", "ascending")])
    num_pivots = sets.num_rows - sets["pivot"].null_count
    region = region_of(sets)
    membership = region.cells(
        np.arange(num_pivots), np.arange(num_pivots, sets.num_rows)
    )
    edges = struct_array(**_links(region, sets))
    return {
        **{name: sets[name][num_pivots:] for name in sets.schema.names},
        "label": region.labels[num_pivots:],
        "cells": list_array(
            np.nonzero(membership.T)[1], sizes_to_bounds(membership.sum(axis=0))
        ),
        "links": list_array(
            edges, np.append(0, np.full(membership.shape[1], len(edges)))
        ),
    }


def _divide(placed: DataFrame, round_number: int, store: Materializer) -> DataFrame:
    """Split a region into one region per cell only if that cuts the estimated join cost enough."""
    weight_per_cell = col("weight") / size("cells")
    cell_members = placed.select(
        "region", "weight", weight_per_cell.alias("share"), explode("cells")
    )
    cells = cell_members.groupBy("region", "col").agg(
        F.sum("weight").alias("weight"), F.sum("share").alias("share")
    )
    should_split = F.sum(F.pow("weight", 2)) <= WORTHWHILE_SHARE * F.pow(
        F.sum("share"), 2
    )
    split_decisions = store(cells.groupBy("region").agg(should_split.alias("divided")))

    is_split = col("divided")
    cell = explode(when(is_split, col("cells")).otherwise(array(lit(-1).cast("long"))))
    limit = when(is_split, float("inf")).otherwise(SHRINK_RATIO * col("stray_weight"))
    return (
        placed.join(broadcast_if_small(split_decisions), "region")
        .withColumn("cell", cell)
        .withColumn("region", xxhash64("region", "cell", lit(round_number)))
        .select(
            "region", "node", "shingles", "label", "weight", limit.alias("stray_limit")
        )
    )
