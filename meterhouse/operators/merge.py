"""Insert-only merges and upserts of a batch into a stored table."""

import operator
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
)

from meterhouse import folders
from meterhouse.functions.keys import fingerprint
from meterhouse.functions.quoting import quoted
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small, estimated_bytes, is_small
from meterhouse.session import run_concurrently, create_small_dataframe
from meterhouse.tables import NULL_PARTITION, Partition, Table, partition_filter_sql

STORED_SEQUENCE = -1
# Maximum number of rows a task can combine and write without spilling.
ROWS_PER_TASK = 400_000
# Number of hash buckets per partition used to detect hot keys.
KEY_BUCKETS = 64
# A rewrite compacts files that are smaller than this on average, and copies larger ones one by one.
SMALL_FILE_BYTES = 1 << 20


class MergeAudit(NamedTuple):
    """A table's row counts before and after a merge."""

    rows_before: int
    rows_inserted: int
    rows_after: int


class PartitionCount(NamedTuple):
    """A batch's row count for one partition and one ``group``."""

    partition: Partition
    group: tuple
    rows: int
    fullest_bucket: int


class MergeLookup(NamedTuple):
    """Precomputed results of comparing an uncombined batch with the table.

    ``sent`` (from the batch) and ``stored`` (from the table) contain at least the rows whose key
    hash occurs on both sides. Duplicates in ``sent`` may already have been combined.
    """

    portions: Sequence[PartitionCount]
    sent: DataFrame
    stored: DataFrame


def find_overlapping_keys(
    batch: DataFrame, existing: DataFrame, key: Sequence[str], turn: str = "0"
) -> DataFrame:
    """Return the keys that occur under multiple sequence numbers, with the lowest as ``first_turn``.

    A batch may hold several deliveries, which the expression ``turn`` numbers from 0. Existing
    rows come first, and nulls compare equal. Only keys are shuffled, after partial aggregation.
    """
    key_cols = [quoted(name) for name in key]
    occurrences = batch.selectExpr(*key_cols, f"{turn} AS turn").union(
        existing.selectExpr(*key_cols, f"{STORED_SEQUENCE} AS turn")
    )
    return (
        occurrences.groupBy(*key_cols)
        .agg(expr("min(turn) AS first_turn"), expr("max(turn) AS last_turn"))
        .filter("first_turn < last_turn")
        .drop("last_turn")
    )


def filter_new_rows(
    batch: DataFrame, overlapping_keys: DataFrame, key: Sequence[str], turn: str = "0"
) -> DataFrame:
    """Keep the batch rows whose key has no earlier sequence number, including duplicates.

    ``overlapping_keys`` is the materialized result of :func:`find_overlapping_keys`. It is usually
    small enough to broadcast, which avoids shuffling the batch. The result does not read the
    target table, so it stays stable while being appended to it, even if tasks are retried.
    """
    joined = join_nulls_equal(batch, broadcast_if_small(overlapping_keys), key, "left")
    return joined.filter(f"first_turn IS NULL OR first_turn = {turn}").drop(
        "first_turn"
    )


def insert_new_rows(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    *,
    places: DataFrame | None = None,
    turn: str = "0",
    inspect: Callable[[DataFrame], None] = lambda _: None,
) -> MergeAudit:
    """Append the batch rows whose key is not in the table. Nothing is updated or deleted.

    ``places`` enables partition pruning: its rows must cover every partition that can hold a
    batch key, and only those partitions are read. If the key determines the partition, pass the
    batch itself. ``turn`` is as in :func:`find_overlapping_keys`, and ``inspect`` is called on the
    new rows concurrently with the write. An interrupted merge is completed first; otherwise one
    committed row of a key would prevent its remaining duplicates from being inserted.
    """
    if not table.exists():
        table.ensure(batch.schema)
    table.finish_change()
    rows_before = table.row_count()
    existing = (
        table.read_partitions_of(places)
        if rows_before and places is not None
        else table.read()
    )
    with folders.scratch_folder(table.spark, "merge") as temp_dir:
        overlapping_keys = find_overlapping_keys(batch, existing, key, turn)
        new_rows = filter_new_rows(
            batch,
            folders.checkpoint_to_storage(overlapping_keys, f"{temp_dir}/keys"),
            key,
            turn,
        )
        jobs = partial(table.append, new_rows), partial(inspect, new_rows)
        rows_inserted, _ = run_concurrently(table.spark, operator.call, jobs)
    return MergeAudit(rows_before, rows_inserted, rows_before + rows_inserted)


def count_by_partition(
    table: Table, batch: DataFrame, key: Sequence[str], group_by: Sequence[str] = ()
) -> list[PartitionCount]:
    """Count a batch's rows per partition and per value of ``group_by``, in a single scan."""
    columns = [*table.partition_by, *group_by]
    buckets = batch.groupBy(*columns, pmod(fingerprint(key), KEY_BUCKETS)).count()
    # A null grouping key would cost each aggregation task an extra memory page.
    string_cols = {
        c: expr(f"coalesce(string({c}), '{NULL_PARTITION}')")
        for c in table.partition_by
    }
    groups = buckets.withColumns(string_cols).groupBy(*columns)
    sizes = groups.agg(expr("sum(count) AS size"), expr("max(count) AS most"))
    partition = array(*(nullif(name, lit(NULL_PARTITION)) for name in string_cols))
    counts = sizes.select(partition, *group_by, "size", "most").collect()
    return [
        PartitionCount(tuple(values), tuple(group), size, max_bucket_size)
        for values, *group, size, max_bucket_size in counts
    ]


def read_partitions(
    table: Table, partition_counts: Sequence[PartitionCount]
) -> DataFrame:
    """Read the partitions listed in ``partition_counts``, without rescanning the batch."""
    if not table.partition_by:
        return table.read()
    schema = ", ".join(f"{name} string" for name in table.partition_by)
    partitions_df = create_small_dataframe(
        table.spark, {count.partition for count in partition_counts}, schema
    )
    return table.read_partitions_of(partitions_df)


def upsert(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    combine: Callable[..., DataFrame] | None = None,
    *,
    uncombined: bool = False,
    lookup: MergeLookup | None = None,
) -> None:
    """Upsert a batch with one row per key, at a cost that scales with the data changed.

    New keys are appended, and only partitions in which an existing row changes are rewritten.
    ``combine`` merges a key's existing and incoming rows; by default the incoming row replaces the
    existing one. The key must determine a row's partition. The upsert is idempotent, and an
    interruption loses no existing rows.

    Key hashes identify the rows that may already exist, and only those are compared.
    An ``uncombined`` batch may have duplicate keys and lack the columns that ``combine`` derives.
    It is recomputed rather than checkpointed, so it must be deterministic, and ``combine`` must
    accept an extra grouping column as its second argument. Only its hashes are persisted, on
    the executors' disks. Given a ``lookup``, such a batch is read only for the write.
    """
    schema = (combine(batch) if uncombined else batch).schema
    table.ensure(schema)
    with folders.scratch_folder(
        table.spark, "upsert"
    ) as temp_dir, ExitStack() as cleanup:
        if lookup:
            partition_counts, incoming, existing = lookup
            hashes = _select_key_hashes(incoming, key)
        elif uncombined:
            hashes = _select_key_hashes(batch, key, *table.partition_by).persist(
                StorageLevel.DISK_ONLY
            )
            cleanup.callback(hashes.unpersist)
            partition_counts = count_by_partition(table, hashes, ["key_hash"])
            incoming, existing = batch, read_partitions(table, partition_counts)
        else:
            incoming = batch = folders.checkpoint_to_storage(batch, f"{temp_dir}/batch")
            hashes, existing = _select_key_hashes(batch, key), table.read_partitions_of(
                batch
            )
        prepare_for_write = (
            _build_combiner(table, partition_counts, key, combine)
            if uncombined
            else table.cluster
        )
        incoming, existing = incoming.select(*batch.columns), existing.select(
            *schema.names
        )
        existing_hashes = _select_key_hashes(existing, key)
        # Unlike isEmpty(), first() stops at the first non-empty file.
        if existing_hashes.first() is None:
            table.append(prepare_for_write(batch), clustered=False)
            return

        shared_hashes = find_overlapping_keys(hashes, existing_hashes, ["key_hash"])
        shared_hashes = folders.checkpoint_to_storage(
            shared_hashes.select("key_hash"), f"{temp_dir}/shared"
        )
        new_rows = prepare_for_write(
            _join_on_key_hash(batch, shared_hashes, key, "left_anti")
        )
        if shared_hashes.first() is not None:
            matched_existing = folders.checkpoint_to_storage(
                _join_on_key_hash(existing, shared_hashes, key), f"{temp_dir}/known"
            )
            matched_incoming = _join_on_key_hash(incoming, shared_hashes, key)
            merged = (
                combine(matched_existing.select(*batch.columns).union(matched_incoming))
                if combine
                else matched_incoming
            )
            changed_rows = merged.select(*schema.names).subtract(matched_existing)
            changed_rows = folders.checkpoint_to_storage(
                changed_rows, f"{temp_dir}/changed"
            )
            if partitions := table.partitions_of(changed_rows):
                _rewrite_partitions(
                    table, partitions, key, matched_existing, changed_rows, new_rows
                )
                return
        table.append(new_rows, clustered=False)


def _select_key_hashes(rows: DataFrame, key: Sequence[str], *keep: str) -> DataFrame:
    return rows.select(fingerprint(key).alias("key_hash"), *keep)


def _join_on_key_hash(
    rows: DataFrame, hashes: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    hash_lookup = broadcast_if_small(hashes.toDF("_listed_hash"))
    return rows.join(hash_lookup, fingerprint(key) == col("_listed_hash"), how)


def _rewrite_partitions(
    table: Table,
    partitions: Sequence[Partition],
    key: Sequence[str],
    matched_existing: DataFrame,
    changed_rows: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Apply the changed rows and insert the new ones, copying unchanged rows only once.

    ``partitions`` are those of the changed rows. ``matched_existing`` holds all existing rows that
    share a key hash with a changed row. Hash collisions with a different key are preserved.
    """
    partition_cols = table.partition_by
    partition_filter = (
        partition_filter_sql(partition_cols, partitions) if partition_cols else "true"
    )
    affected = table.read().filter(partition_filter)
    hashes = _select_key_hashes(changed_rows, key)
    unchanged_rows = _join_on_key_hash(affected, hashes, key, "left_anti")
    has_small_files = estimated_bytes(affected) < SMALL_FILE_BYTES * len(
        affected.inputFiles()
    )
    if has_small_files or not is_small(hashes):
        unchanged_rows = table.cluster(unchanged_rows)
    hash_matches = _join_on_key_hash(
        matched_existing.filter(partition_filter), hashes, key
    )
    collisions = join_nulls_equal(
        hash_matches, changed_rows.select(*key), key, "left_anti"
    )
    table.rewrite_partitions(
        changed_rows.union(collisions), added=[unchanged_rows, new_rows]
    )


def _build_combiner(
    table: Table,
    partition_counts: Sequence[PartitionCount],
    key: Sequence[str],
    combine: Callable[..., DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that combines a batch's rows and clusters them for writing in one shuffle.

    The batch's partitions map to consecutive row ranges, which are split into equal-sized tasks.
    A row's key hash gives its offset within its partition. If a hot key has enough duplicates to
    overload a task, the rows are also pre-aggregated.
    """
    partition_label = concat_ws(
        "/", *(col(name).cast("string") for name in table.partition_by)
    )
    sizes, skew = Counter(), Counter()
    for partition, _, row_count, max_bucket_size in partition_counts:
        name = "/".join(value for value in partition if value is not None)
        sizes[name] += row_count
        skew[name] += max_bucket_size - row_count / KEY_BUCKETS
    names = sorted(sizes)
    *offsets, total_rows = accumulate((sizes[name] for name in names), initial=0)
    ranges = ((name, offset, sizes[name]) for name, offset in zip(names, offsets))
    ranges = create_small_dataframe(
        table.spark, ranges, "_label string, _start bigint, _size bigint"
    )
    has_hot_key = any(excess_rows > ROWS_PER_TASK for excess_rows in skew.values())
    task_size = min(
        ROWS_PER_TASK, total_rows // table.spark.sparkContext.defaultParallelism + 1
    )

    def combine_and_cluster(rows: DataFrame) -> DataFrame:
        rows = combine(rows).select(*rows.columns) if has_hot_key else rows
        with_ranges = rows.join(
            broadcast(ranges), partition_label == col("_label"), "left"
        )
        task_id = (col("_start") + pmod(fingerprint(key), col("_size"))) / task_size
        with_task_id = with_ranges.select(
            *rows.columns, task_id.cast("int").alias("_task")
        )
        return combine(
            with_task_id.repartitionById(total_rows // task_size + 1, "_task"), "_task"
        )

    return combine_and_cluster
