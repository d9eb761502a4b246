"""Duplicate detection and deduplication.

The operators use aggregations rather than windows, so duplicates are combined before the shuffle
and a record with a billion duplicates shuffles only one row per input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.keys import fingerprint
from meterhouse.functions.quoting import quoted
from meterhouse.operators.bloom import build_filter, probe_filter
from meterhouse.operators.sizes import broadcast_if_small, is_small

# A Bloom filter sized for this many keys can be broadcast. More keys only add false positives.
MAX_FILTER_KEYS = 4_000_000


def order_time_columns_first(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Order the key columns for grouping, with timestamps first.

    Windows and aggregates over strings or structs sort by the key. The sort is several times
    faster when the leading column has high cardinality, as a timestamp does.
    """
    timestamp_cols = {
        name for name, data_type in rows.dtypes if data_type.startswith("timestamp")
    }
    return sorted(key, key=lambda name: name not in timestamp_cols)


def find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once, treating nulls as equal.

    Most keys are unique and are filtered out by shuffling only an eight-byte hash per row, so
    expensive duplicate analysis runs on few rows. A row with a unique key is also returned if its
    hash collides with another key's. When there are too many duplicate hashes to broadcast, a
    Bloom filter removes most other rows before the join's shuffle.
    """
    hashed_df = rows.withColumn("_hash", fingerprint(key))
    dup_hashes_df = checkpoint_to_storage(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    if not is_small(dup_hashes_df):
        expected_keys = min(dup_hashes_df.count(), MAX_FILTER_KEYS)
        bloom_df = checkpoint_to_storage(
            build_filter(dup_hashes_df, ["_hash"], expected_keys)
        )
        if is_small(bloom_df):
            candidates_df = probe_filter(
                hashed_df, ["_hash"], bloom_df, "_is_likely"
            ).filter("_is_likely")
            # Use an inner join because Spark would push a semi join below the filter.
            return candidates_df.join(dup_hashes_df, "_hash").drop(
                "_hash", "_is_likely"
            )
    return hashed_df.join(broadcast_if_small(dup_hashes_df), "_hash", "left_semi").drop(
        "_hash"
    )


def dedup_min(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with the minimum of each non-key column, treating null keys as equal.

    The result is independent of row order, and merging in more rows incrementally gives the same
    result as a full recompute.
    """
    min_exprs = [
        expr(f"min({quoted(name)}) AS {quoted(name)}")
        for name in rows.columns
        if name not in key
    ]
    if not min_exprs:
        return rows.distinct()
    grouped = rows.groupBy(*order_time_columns_first(rows, key))
    return grouped.agg(*min_exprs).selectExpr(*map(quoted, rows.columns))


def dedup_by_order(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls lowest.

    The remaining columns break ties, so the result is deterministic. Each of ``aggregates`` is
    computed over all rows for the key, and adds or replaces the column with that name.
    """
    other_cols = [
        name for name in rows.columns if name not in (*key, *order_by, *aggregates)
    ]
    max_struct = expr(
        f"max(struct({', '.join(map(quoted, [*order_by, *other_cols]))})) AS greatest"
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = rows.groupBy(*order_time_columns_first(rows, key))
    return grouped.agg(max_struct, *agg_exprs).select(*key, "greatest.*", *aggregates)
