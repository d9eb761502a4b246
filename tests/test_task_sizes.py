"""Tests that the number of trips per task stays bounded as the input tables grow."""

import pytest
from pyspark.sql.functions import broadcast, expr

from meterhouse import session
from meterhouse.plans import audits, inspection, reports
from meterhouse.services import SERVICES
from meterhouse.session import (
    configure_shuffle_partitions,
    create_small_dataframe,
    small_task_session,
)
from meterhouse.sources import dataset
from tests.builders import ZONES, collect_multiset, make_raw_df, make_trip
from tests.costs import measured

TRIPS_PER_SERVICE, FILES_PER_SERVICE = 12_000, 24
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
INITIAL_SHUFFLE_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
JOBS = [
    audits.screen_implausible_trips,
    reports.peak_concurrent_trips,
    audits.quality_report,
    audits.check_unique,
    inspection.distinct_rows,
]
GROUPING_JOBS = [
    reports.peak_concurrent_trips,
    audits.quality_report,
    audits.check_unique,
    inspection.distinct_rows,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write synthetic trips spanning two years, since a single task processes each day's events."""
    output_dir = tmp_path_factory.mktemp("trips")
    ids_df = spark.range(TRIPS_PER_SERVICE, numPartitions=FILES_PER_SERVICE)
    for service in SERVICES:
        timestamp_columns = service.columns(["pickup_datetime", "dropoff_datetime"])
        shifted_timestamps = {
            name: expr(f"{name} + INTERVAL '87' MINUTE * id")
            for name in timestamp_columns
        }
        trips_df = ids_df.crossJoin(
            broadcast(make_raw_df(spark, [make_trip()], service))
        )
        trips_df.withColumns(shifted_timestamps).drop("id").write.parquet(
            f"{output_dir}/{service.table_name}.parquet"
        )
    zones_df = create_small_dataframe(spark, ZONES, dataset.SCHEMAS["taxi_zone_lookup"])
    zones_df.write.parquet(f"{output_dir}/taxi_zone_lookup.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_task_count_scales_with_input_despite_few_shuffle_partitions(
    spark, data_dir, monkeypatch, job
):
    num_tasks = max(FILES_PER_SERVICE, spark.sparkContext.defaultParallelism + 1)
    monkeypatch.setattr(dataset.Dataset, "_bytes_of", lambda *_: num_tasks * (8 << 20))
    new_session = spark.newSession()
    new_session.conf.set(session.SHUFFLE_PARTITIONS_SETTING, 2)
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    new_session.conf.set(ADVISORY_PARTITION_SIZE_CONF, "1k")
    with measured(new_session) as metrics:
        job(new_session, data_dir).write.save(format="noop", mode="overwrite")
    assert metrics.largest_task < TRIPS_PER_SERVICE / 4


def test_tasks_are_sized_per_job_unless_set_explicitly(spark):
    def configure_and_get_settings(parquet_bytes, bytes_per_task=None):
        configure_shuffle_partitions(new_session, lambda: parquet_bytes, bytes_per_task)
        return [
            new_session.conf.get(key, None)
            for key in (
                MIN_SCAN_PARTITIONS_CONF,
                INITIAL_SHUFFLE_PARTITIONS_CONF,
                ADVISORY_PARTITION_SIZE_CONF,
            )
        ]

    new_session = spark.newSession()
    assert configure_and_get_settings(10_000, 10) == ["1000", "1000", "16m"]
    assert configure_and_get_settings(10, 10) == [None, None, None]
    assert configure_and_get_settings(10**6, 10) == ["4096", "4096", "16m"]
    assert configure_and_get_settings(10**6) == [None, None, None]
    new_session.conf.set(session.SHUFFLE_PARTITIONS_SETTING, 2000)
    new_session.conf.set(ADVISORY_PARTITION_SIZE_CONF, "8m")
    assert configure_and_get_settings(10_000, 10) == ["1000", "2000", "8m"]
    assert configure_and_get_settings(10_000) == [None, None, "8m"]


@pytest.mark.parametrize("job", GROUPING_JOBS, ids=lambda job: job.__name__)
def test_tasks_stay_small_if_another_job_starts_before_result_is_collected(
    spark, data_dir, monkeypatch, job
):
    expected = collect_multiset(job(spark, data_dir))
    monkeypatch.setattr(
        dataset.Dataset, "_bytes_of", lambda *_: FILES_PER_SERVICE * (8 << 20)
    )
    new_session = spark.newSession()
    new_session.conf.set(session.SHUFFLE_PARTITIONS_SETTING, 2)
    new_session.conf.set(ADVISORY_PARTITION_SIZE_CONF, "1g")
    with measured(new_session) as metrics:
        result_df = job(new_session, data_dir)
        dataset.Dataset(new_session, data_dir).path("product_responses")
        assert collect_multiset(result_df) == expected
    assert 0 < metrics.largest_partition < TRIPS_PER_SERVICE / 4
    assert result_df.sparkSession is new_session


@pytest.mark.parametrize(
    ("parquet_bytes", "tasks"), [(8 << 30, 1024), (64 << 30, 4096), (1 << 40, 16384)]
)
def test_large_job_uses_tuned_session_copy(spark, parquet_bytes, tasks):
    base_session = spark.newSession()
    base_session.conf.unset(session.SHUFFLE_PARTITIONS_SETTING)
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    tuned_session = small_task_session(base_session, parquet_bytes, 8 << 20)
    configure_shuffle_partitions(tuned_session, lambda: parquet_bytes, 8 << 20)
    assert small_task_session(base_session, 1, 8 << 20) is base_session
    assert (
        tuned_session.conf.get(MIN_SCAN_PARTITIONS_CONF)
        == tuned_session.conf.get(session.SHUFFLE_PARTITIONS_SETTING)
        == str(tasks)
    )
    assert tuned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (
        base_session.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
