"""Tests for upsert I/O and shuffle costs, and for correctness of the optimized paths."""

from datetime import date

import pytest
from pyspark.sql.functions import broadcast, col, expr

from meterhouse import folders
from meterhouse.operators import dedup, merge, sizes
from meterhouse.operators.dedup import find_duplicate_candidates
from meterhouse.services import YELLOW
from meterhouse.session import create_small_dataframe
from meterhouse.warehouse import models
from meterhouse.warehouse.incremental import IncrementalFacts
from meterhouse.warehouse.staging import stage_services
from tests.builders import (
    Stop,
    collect_multiset,
    list_data_files,
    clear_catalog,
    make_raw_df,
    stop,
    make_trip,
    values,
)
from tests.costs import measured

TRIP_COUNT = 20_000
SCHEMA = "id int, note string, day date"
MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)
JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
ROWS = [(1, "a", MONDAY), (2, "b", MONDAY), (3, "c", TUESDAY), (None, "d", None)]


def staged_trips(spark, start, end, minute_offset_expr="id", **overrides):
    """Return one synthetic staged trip per ID in [start, end), a minute apart by default."""
    template_df = stage_services(
        {YELLOW: make_raw_df(spark, [make_trip(**overrides)])}, keep=["file_month"]
    )
    pickup_col = expr(f"pickup_datetime + INTERVAL '1' MINUTE * ({minute_offset_expr})")
    trips_df = spark.range(start, end, numPartitions=8).crossJoin(
        broadcast(template_df)
    )
    return folders.checkpoint_to_storage(
        trips_df.withColumn("pickup_datetime", pickup_col).drop("id")
    )


def test_upsert_writes_new_and_retained_trips_once(spark, warehouse):
    facts = IncrementalFacts(warehouse)
    first_df = staged_trips(spark, 0, TRIP_COUNT)
    second_df = staged_trips(spark, TRIP_COUNT - 10, 2 * TRIP_COUNT, tip_amount=0.0)
    facts.upsert(first_df)
    with measured(spark) as metrics:
        facts.upsert(second_df)
    assert 2 * TRIP_COUNT <= metrics.written < 2.01 * TRIP_COUNT
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(first_df.union(second_df))
    )


def test_upsert_shares_one_scan_for_batch_sizing_and_lookup(spark, warehouse):
    facts = IncrementalFacts(warehouse)
    first_df = staged_trips(spark, 0, TRIP_COUNT)
    second_df = staged_trips(spark, TRIP_COUNT - 10, 2 * TRIP_COUNT, tip_amount=0.0)
    with measured(spark) as metrics:
        facts.upsert(first_df)
    assert metrics.read < 2.1 * TRIP_COUNT
    with measured(spark) as metrics:
        facts.upsert(second_df)
    # Three scans of the batch and three of the affected partition.
    assert metrics.read < 6.3 * TRIP_COUNT


def test_upsert_handles_null_keys_duplicates_and_empty_batches(spark, warehouse):
    null_key_trip = make_trip(pickup_datetime=None, passenger_count=None, extra=None)
    batches = [
        [],
        [null_key_trip, null_key_trip, make_trip()],
        [],
        [null_key_trip | {"extra": 1.0}, null_key_trip, make_trip(vendorid=2)],
    ]
    facts, all_trips = IncrementalFacts(warehouse), []
    for batch in batches:
        facts.upsert(stage_services({YELLOW: make_raw_df(spark, batch)}))
        all_trips += batch
    staged_df = stage_services({YELLOW: make_raw_df(spark, all_trips)})
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(staged_df)
    )


def test_interrupted_upsert_unpersists_cached_hashes(spark, warehouse, monkeypatch):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    monkeypatch.setattr(merge.Table, "append", stop)
    with pytest.raises(Stop):
        IncrementalFacts(warehouse).upsert(staged_trips(spark, 0, 10))
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_upserting_unchanged_rows_does_not_rewrite_unpartitioned_table(
    spark, warehouse
):
    table = warehouse.table("notes")
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    table.replace(df)
    files_before = list_data_files(table)
    merge.upsert(table, df, ["id"])
    assert list_data_files(table) == files_before


def test_merge_deliveries_writes_new_and_retained_trips_once(spark, warehouse):
    facts = IncrementalFacts(warehouse)
    first_df = staged_trips(spark, 0, TRIP_COUNT)
    second_df = staged_trips(
        spark,
        TRIP_COUNT - 10,
        2 * TRIP_COUNT,
        tip_amount=0.0,
        file_month=date(2019, 2, 1),
    )
    facts.merge_deliveries(first_df)
    with measured(spark) as metrics:
        report_df = facts.merge_deliveries(first_df.union(second_df))
    assert 2 * TRIP_COUNT <= metrics.written < 2.01 * TRIP_COUNT
    assert collect_multiset(report_df, "inserted", "updated") == {
        (TRIP_COUNT, 0): 1,
        (TRIP_COUNT, 10): 1,
    }


def test_merge_deliveries_shares_scans_between_counting_and_merging(spark, warehouse):
    facts = IncrementalFacts(warehouse)
    first_df = staged_trips(spark, 0, TRIP_COUNT)
    second_df = staged_trips(
        spark, TRIP_COUNT - 10, 2 * TRIP_COUNT, tip_amount=0.0, file_month=FEBRUARY
    )
    with measured(spark) as metrics:
        facts.merge_deliveries(first_df)
    assert metrics.read < 4.1 * TRIP_COUNT
    with measured(spark) as metrics:
        facts.merge_deliveries(second_df)
    # Four scans of the delivery and three of the affected partition.
    assert metrics.read < 7.1 * TRIP_COUNT
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(first_df.union(second_df))
    )


def test_already_merged_deliveries_are_scanned_at_most_once(spark, warehouse):
    month_col = expr("make_date(2018, 1 + minute(pickup_datetime) % 12, 1)")
    history_df = folders.checkpoint_to_storage(
        staged_trips(spark, 0, TRIP_COUNT).withColumn("file_month", month_col)
    )
    facts = IncrementalFacts(warehouse)
    latest_df = staged_trips(spark, 3 * TRIP_COUNT, 3 * TRIP_COUNT + 10)
    facts.merge_deliveries(history_df)
    with measured(spark) as metrics:
        report_df = facts.merge_deliveries(history_df.union(latest_df))
    assert metrics.read < 1.1 * TRIP_COUNT
    assert values(report_df, "fact_rows")[-2:] == [TRIP_COUNT, TRIP_COUNT + 10]


@pytest.mark.parametrize("hash_alike", [False, True])
def test_merge_deliveries_handles_null_keys_and_duplicates(
    spark, warehouse, monkeypatch, hash_alike
):
    for module in (dedup, merge) if hash_alike else ():
        monkeypatch.setattr(module, "fingerprint", lambda _: col("vendor_id") % 2)
    null_key_trip = make_trip(
        pickup_datetime=None, passenger_count=None, fare_amount=None, extra=None
    )
    deliveries = {
        JANUARY: [
            null_key_trip,
            null_key_trip,
            make_trip(),
            make_trip(vendorid=3),
            make_trip(vendorid=None),
        ],
        FEBRUARY: [
            null_key_trip | {"extra": 2.0},
            null_key_trip | {"extra": 1.0},
            make_trip(),
            make_trip(vendorid=5),
        ],
        MARCH: [
            null_key_trip,
            make_trip(tip_amount=0.0),
            make_trip(vendorid=2),
            make_trip(vendorid=2),
        ],
    }
    rows = [
        trip | {"file_month": month}
        for month, trips in deliveries.items()
        for trip in trips
    ]
    staged_df = stage_services({YELLOW: make_raw_df(spark, rows)}, keep=["file_month"])
    facts = IncrementalFacts(warehouse)
    assert not collect_multiset(facts.merge_deliveries(staged_df.limit(0)))
    facts.merge_deliveries(staged_df.filter(staged_df.file_month == JANUARY))
    assert set(
        collect_multiset(facts.merge_deliveries(staged_df).drop("service_type"))
    ) == {
        (JANUARY, 4, 3, 0, 0, 3),
        (FEBRUARY, 4, 1, 1, 1, 4),
        (MARCH, 4, 1, 1, 1, 5),
    }
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(staged_df)
    )


def test_row_with_null_file_month_is_not_treated_as_existing(spark, warehouse):
    facts = IncrementalFacts(warehouse)
    facts.upsert(staged_trips(spark, 0, 1))
    report_df = facts.merge_deliveries(
        staged_trips(spark, 0, 2, tip_amount=0.0, file_month=None)
    )
    assert collect_multiset(report_df, "file_month", "staged_rows") == {(None, 2): 1}
    assert values(facts.read(), "tip_amount") == [0, 0]


def test_hot_key_is_detected_across_deliveries(
    spark, warehouse, monkeypatch, configure
):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", TRIP_COUNT // 10)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    month_col = expr("make_date(2018, 1 + int(monotonically_increasing_id() % 11), 1)")
    staged_df = staged_trips(spark, 0, TRIP_COUNT, "id * (id % 2)").withColumn(
        "file_month", month_col
    )
    facts = IncrementalFacts(warehouse)
    staged_df = folders.checkpoint_to_storage(staged_df)
    with measured(spark) as metrics:
        facts.merge_deliveries(staged_df)
    assert metrics.largest_partition < TRIP_COUNT // 2
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(staged_df)
    )


def test_unique_rows_are_not_shuffled_when_many_keys_are_duplicated(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 50_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids_df = spark.range(200_000, numPartitions=8)
    df = ids_df.selectExpr(
        "nullif(id % 190000, 0) AS ride", "sha2(string(id), 512) AS text"
    )
    df = folders.checkpoint_to_storage(df)
    with measured(spark) as metrics:
        candidates = collect_multiset(find_duplicate_candidates(df, ["ride"]))
    assert candidates == collect_multiset(df.filter("ride IS NULL OR ride < 10000"))
    assert metrics.shuffled_bytes < 200_000 * 128 / 3


def test_hot_key_duplicates_are_spread_across_tasks(
    spark, warehouse, monkeypatch, configure
):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", TRIP_COUNT // 10)
    configure({"spark.sql.files.minPartitionNum": "8"})
    facts = IncrementalFacts(warehouse)
    staged_df = staged_trips(spark, 0, TRIP_COUNT, "id * (id % 2)")
    with measured(spark) as metrics:
        facts.upsert(staged_df)
    assert metrics.largest_task < TRIP_COUNT // 2
    assert collect_multiset(facts.read()) == collect_multiset(
        models.fact_trips(staged_df)
    )


@pytest.mark.parametrize("partition_by", [["day"], []])
@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_hash_collisions_do_not_merge_distinct_keys(
    spark, warehouse, monkeypatch, partition_by, broadcast_bytes
):
    monkeypatch.setattr(merge, "fingerprint", lambda _: expr("bigint(id <=> 5)"))
    monkeypatch.setattr(merge, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table = warehouse.table("notes", partition_by)
    table.replace(create_small_dataframe(spark, [*ROWS, (5, "f", MONDAY)], SCHEMA))
    batch = [(1, "A", MONDAY), (3, "c", TUESDAY), (4, "e", MONDAY)]
    merge.upsert(table, create_small_dataframe(spark, batch, SCHEMA), ["id"])
    assert values(table.read(), "note") == ["A", "b", "c", "d", "e", "f"]


@pytest.mark.parametrize("moved", [False, True])
def test_interruption_after_overwrite_preserves_retained_rows(
    spark, warehouse, monkeypatch, moved
):
    table = warehouse.table("notes", ["day"])
    original_move = folders.move_data_files
    table.replace(create_small_dataframe(spark, ROWS, SCHEMA))
    batch_df = create_small_dataframe(
        spark, [(1, "A", MONDAY), (4, "e", date(2020, 1, 8))], SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            folders,
            "move_data_files",
            lambda *paths: stop(moved and original_move(*paths)),
        )
        merge.upsert(table, batch_df, ["id"])
    clear_catalog(warehouse)
    table.finish_change()
    assert values(table.read(), "note") == ["A", "b", "c", "d", "e"]
