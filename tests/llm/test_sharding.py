"""Tests for rendezvous sharding: weighted distribution, rebalancing, slots and output files."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from meterhouse.llm import sharding
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    add_conflicting_columns,
    documents,
    generate_long_text,
)

COUNT = 40_000


@pytest.fixture
def records(spark):
    return spark.range(COUNT).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = collect_multiset(
        records.select(sharding.shard_for_key("doc_id", {0: 1, 5: 3, 9: 0.5, 11: 5.5}))
    )
    shares = {shard: size / COUNT for (shard,), size in sizes.items()}
    assert shares == pytest.approx({0: 0.1, 5: 0.3, 9: 0.05, 11: 0.55}, abs=0.01)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "shard", 4, 1 / 5),
        ({0: 1, 1: 1, 3: 1}, "old_shard", 2, 1 / 4),
        ({0: 1, 1: 3, 2: 1, 3: 1}, "shard", 1, 1 / 2 - 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_rebalancing_minimises_moved_records(records, after, side, shard, share):
    moves = collect_multiset(sharding.find_moved_records(records, 4, after), side)
    assert moves == {(shard,): pytest.approx(share * COUNT, rel=0.05)}


def test_int_and_long_keys_map_to_same_shard(records):
    int_shard, long_shard = (
        sharding.shard_for_key(records.doc_id.cast(dtype), 8)
        for dtype in ("int", "long")
    )
    assert records.filter(int_shard != long_shard).isEmpty()


def test_edge_case_rows_get_contiguous_slots_and_preserve_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_long_text()),
        *((n, "tie") for n in range(100)),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    assigned = sharding.assign_shards(docs, 3).collect()
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in assigned:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        set(slots_by_shard),
        {len(shards) for shards in shards_by_doc.values()},
    ) == ({0, 1, 2}, {1})
    assert_preserves_columns(docs, assigned, "shard", "slot")


def test_shard_files_are_written_in_slot_order(records, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharding.write_shards(sharding.assign_shards(records, 2), str(tmp_path / "shards"))
    slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, slots)) == COUNT
    assert all(
        [slot.as_py() for slot in shard] == list(range(len(shard))) for shard in slots
    )


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, []), 8).isEmpty()


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0}, {0: float("inf")}, {0: float("nan")}]
)
def test_weights_must_be_positive(shards):
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_for_key("doc_id", shards)
