"""Tests for the query plan properties that jobs need to scale on a cluster."""

import re
from datetime import datetime

import pytest

from meterhouse import folders
from meterhouse.loading.daily_partitions import (
    filter_by_pickup_range,
    store_by_pickup_date,
)
from meterhouse.operators import sizes
from meterhouse.operators.merge import find_overlapping_keys, filter_new_rows
from meterhouse.operators.timeline import with_next_event
from meterhouse.plans import audits, inputs, inspection, reports
from meterhouse.quality.duplicates import dropped_corrections
from meterhouse.services import YELLOW
from tests.builders import collect_multiset, make_raw_df, make_timed_trip, make_trip

SHUFFLE_PATTERN = r"Exchange (hash|range)partitioning"


def get_final_plan(df):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def data_dir(datasets):
    return datasets["tiny"]


def test_fact_table_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_final_plan(inputs.trips(spark, data_dir))
    assert len(re.findall(SHUFFLE_PATTERN, plan)) == 1
    assert "partial_min" in plan
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_final_plan(reports.quarterly_revenue_growth(spark, data_dir))
    assert "tip_amount" not in plan
    assert "SortAggregate" not in plan


def test_zone_enrichment_uses_broadcast_joins_without_shuffle(
    spark, data_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(reports.trips_with_zones(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(SHUFFLE_PATTERN, plan)


def test_oversized_lookup_is_not_broadcast(spark, data_dir, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_final_plan(reports.trips_with_zones(spark, data_dir))


def test_model_checks_share_one_scan(spark, data_dir):
    assert (
        get_final_plan(audits.check_accepted_values(spark, data_dir)).count(
            "yellow_tripdata"
        )
        == 1
    )


def test_time_range_filter_is_pushed_down(spark, data_dir):
    plan = get_final_plan(inspection.filter_time_range(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(tpep_pickup_datetime", plan)


def test_pickup_range_filter_prunes_partitions(spark, warehouse):
    trips = [
        make_trip(pickup_datetime=None),
        *(make_timed_trip(datetime(2019, 1, day)) for day in (1, 2, 3, 4)),
    ]
    stored_df = store_by_pickup_date(warehouse, YELLOW, make_raw_df(spark, trips))
    filtered_df = filter_by_pickup_range(
        stored_df, YELLOW, datetime(2019, 1, 2), datetime(2019, 1, 4)
    )
    scanned_dates = sorted(
        re.findall(r"pickup_date=([^/]+)", " ".join(filtered_df.inputFiles()))
    )
    assert scanned_dates == ["2019-01-02", "2019-01-03"]


@pytest.fixture
def hot_rows(spark, configure, monkeypatch):
    """Return skewed rows, half of which share one trip key, and disable broadcast joins."""
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    timestamp_expr = (
        "TIMESTAMP_NTZ '2019-01-01' + INTERVAL '1' MINUTE * (id * (id % 2))"
    )
    skewed_df = spark.range(60000, numPartitions=8).selectExpr(
        "'yellow' AS service",
        "1L AS vendorid",
        "1L AS pulocationid",
        "1L AS dolocationid",
        f"{timestamp_expr} AS pickup_datetime",
        f"{timestamp_expr} AS dropoff_datetime",
        "add_months(DATE '2019-01-01', int(id % 3)) AS file_month",
        "sqrt(id) AS total_amount",
    )
    return folders.checkpoint_to_storage(skewed_df)


def test_merge_uses_skew_join(hot_rows):
    existing_df = hot_rows.filter("month(file_month) = 1")
    key_columns = ["pickup_datetime"]
    overlapping_keys_df = folders.checkpoint_to_storage(
        find_overlapping_keys(hot_rows, existing_df, key_columns)
    )
    assert "skew=true" in get_final_plan(
        filter_new_rows(hot_rows, overlapping_keys_df, key_columns)
    )


def test_dropped_corrections_uses_skew_join(hot_rows):
    assert "skew=true" in get_final_plan(dropped_corrections(hot_rows))


def test_next_event_lookup_uses_skew_join(hot_rows):
    events_df = hot_rows.select("pulocationid", "pickup_datetime")
    result_df = with_next_event(
        hot_rows, "dolocationid", "dropoff_datetime", events_df, "next"
    )
    assert "skew=true" in get_final_plan(result_df)


def test_skewed_partition_is_written_by_multiple_tasks(warehouse, hot_rows):
    dated_df = hot_rows.selectExpr("*", "to_date(pickup_datetime) AS day")
    table = warehouse.table("dated", partition_by=["day"])
    table.ensure(dated_df.schema)
    assert table.append(dated_df) == 60000
    rows_per_file = collect_multiset(
        table.read().filter("day = '2019-01-01'"), "input_file_name()"
    )
    assert max(rows_per_file.values()) < rows_per_file.total() / 4
