"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key is assigned
to the highest-scoring shard. Scores depend on nothing else, so adding a shard or increasing its
weight only moves records to that shard, and removing a shard only moves that shard's records.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    expr,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from meterhouse.llm.support.rows import with_row_number

Shards = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: Shards) -> Column:
    """Return the shard id for ``key``. Null is treated like any other key.

    ``shards`` is either a count of equally weighted shards numbered from 0, or a mapping of shard
    id to weight. A shard's expected fraction of the keys is proportional to its weight. Keys are
    hashed as strings, so widening an integer key's type does not change the assignment.
    """
    weights = _get_shard_weights(shards)
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))
    shards_sql = ", ".join(
        f"struct({shard_id} AS shard, {weight!r}D AS weight)"
        for shard_id, weight in weights
    )

    def score_shard(candidate: Column, hashed_key: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(hashed_key, candidate.shard), 12)
        uniform = (hash_bits + 0.5) / float(1 << 52)
        return struct(
            (-candidate.weight / log(uniform)).alias("bid"),
            candidate.shard.alias("shard"),
        )

    scores = zip_with(
        expr(f"array({shards_sql})"), array_repeat(key_hash, len(weights)), score_shard
    )
    return array_max(scores).shard


def assign_shards(
    records: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its zero-based row number within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving each shard a deterministic
    pseudo-random order. Records with equal or null keys share a shard but get distinct slots. The
    text is not used. Existing output columns are overwritten and all others are preserved. Empty
    input produces empty output.
    """
    sharded = records.withColumn("shard", shard_for_key(key, shards))
    return with_row_number(sharded, "shard", [key, *tie_breakers], "slot")


def find_moved_records(
    records: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records reassigned by resharding, with ``old_shard`` and ``shard`` columns."""
    shard_cols = {
        "old_shard": shard_for_key(key, old_shards),
        "shard": shard_for_key(key, new_shards),
    }
    return records.withColumns(shard_cols).filter("old_shard != shard")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new ``output_dir`` as Parquet, partitioned by shard.

    Multiple tasks can write one shard, so shards may be any size. Reading a shard's files in
    filename order returns its records in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _get_shard_weights(shards: Shards) -> list[tuple[int, float]]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )
    return [(int(shard), float(weight)) for shard, weight in weights.items()]
