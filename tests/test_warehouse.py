"""Tests for staging, the fact table, data quality checks, builds and incremental updates."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from meterhouse.quality import checks
from meterhouse.quality.screening import TripLimits, screen_trips
from meterhouse.services import GREEN, YELLOW
from meterhouse.session import create_small_dataframe
from meterhouse.warehouse import models, stored_revenue
from meterhouse.warehouse.build import WarehouseBuild
from meterhouse.warehouse.incremental import IncrementalFacts
from meterhouse.warehouse.published import (
    MODEL_DEPENDENCIES,
    check_selections,
    check_warehouse,
    select_relations,
)
from meterhouse.warehouse.staging import stage_services, stage_trips
from tests.builders import (
    Stop,
    collect_multiset,
    list_data_files,
    make_fact_df,
    clear_catalog,
    local_path,
    make_raw_df,
    make_raw_dfs,
    stop,
    make_timed_trip,
    make_trip,
    values,
    make_zones_df,
)
from tests.costs import measured

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


def test_invalid_codes_become_null_only_in_non_strict_green_staging(spark):
    invalid_trips = [make_trip(payment_type=2**40)]
    green_df = make_raw_df(spark, invalid_trips, GREEN)
    assert values(stage_trips(green_df, GREEN), "payment_type") == [None]
    yellow_df = make_raw_df(spark, invalid_trips, YELLOW)
    for staged_df in (
        stage_trips(green_df, GREEN, strict=True),
        stage_trips(yellow_df, YELLOW),
    ):
        with pytest.raises(
            SparkRuntimeException, match="payment_type does not fit int"
        ):
            staged_df.collect()


def test_staging_drops_null_vendor_rows_without_raising(spark):
    raw_df = make_raw_df(spark, [make_trip(vendorid=None, fare_amount=float("nan"))])
    assert stage_trips(raw_df, YELLOW).collect() == []


def test_duplicates_are_merged_per_column_within_each_service(spark):
    duplicate_trips = [
        make_trip(passenger_count=None, tip_amount=1.0, payment_type=2, extra=None),
        make_trip(passenger_count=None, tip_amount=2.0, payment_type=1),
    ]
    fact_df = make_fact_df(spark, yellow=duplicate_trips, green=duplicate_trips[:1])
    assert collect_multiset(
        fact_df, "service_type", "tip_amount", "payment_type_name", "extra"
    ) == {
        ("yellow", 1, "Credit card", Decimal("0.5")): 1,
        ("green", 1, "Cash", None): 1,
    }


def test_quality_report_counts_failures_for_each_check_type(spark):
    rows = [
        (1, "a"),
        (1, ""),
        (2, ""),
        (2, "A"),
        (2, None),
        (None, None),
        (None, "a"),
        (3, "a"),
    ]
    tables = {
        "child": create_small_dataframe(spark, rows, "id int, code string"),
        "parent": create_small_dataframe(spark, [(1.0,), (1.0,), (None,)], "id double"),
    }
    quality_checks = [
        checks.Unique("child", "id"),
        checks.NotNull("child", "absent"),
        checks.NotNull("child", "code"),
        checks.AcceptedValues("child", "code", ("a",)),
        checks.AcceptedValues("child", "id", (1, 2, 3)),
        checks.Relationship("child", "id", "parent", "id"),
    ]
    assert set(
        collect_multiset(checks.quality_report(tables, quality_checks).drop("model"))
    ) == {
        ("id", "unique", 2, False),
        ("absent", "not_null", None, False),
        ("code", "not_null", 2, False),
        ("code", "accepted_values", 2, False),
        ("id", "accepted_values", 0, True),
        ("id", "relationships", 4, False),
    }


def test_screening_routes_each_trip_to_exactly_one_table(spark, warehouse):
    trips = [
        make_trip(),
        make_trip(fare_amount=7.5),
        make_trip(pulocationid=9, trip_distance=None),
    ]
    fact_df = make_fact_df(spark, trips)
    valid_df, rejected_df = screen_trips(
        warehouse, fact_df, make_zones_df(spark), TripLimits(max_fare=7)
    )
    assert values(rejected_df, "reasons") == ["distance,zone", "fare"]
    assert collect_multiset(valid_df) + collect_multiset(
        rejected_df.drop("reasons")
    ) == collect_multiset(fact_df)


@pytest.fixture
def build(spark, warehouse, tmp_path):
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text("locationid,borough,zone,service_zone\n1,North,Quay,Core\n")
    boundary_trips = [
        make_timed_trip(datetime(2019, 1, 1), file_month=MARCH),
        make_timed_trip(datetime(2019, 2, 1)),
    ]
    tables = {}
    for service, raw_df in make_raw_dfs(
        spark, yellow=boundary_trips, green=[make_trip(pickup_datetime=None)]
    ).items():
        tables[service] = warehouse.table(service.table_name)
        tables[service].replace(raw_df)
    return WarehouseBuild(warehouse, tables, str(zones_path))


def test_build_publishes_views_visible_to_other_sessions(spark, build):
    assert build.run() == list(MODEL_DEPENDENCIES)
    other_session = spark.newSession()
    for summary in build.summarise():
        full_name = build.warehouse.full_name(summary.relation)
        assert other_session.table(full_name).count() == summary.row_count
        assert (other_session.catalog.getTable(full_name).tableType == "VIEW") == (
            summary.kind == "view"
        )
        assert summary.checks_failed == (2 if summary.relation == "fact_trips" else 0)


def test_dev_date_range_includes_start_and_excludes_end(build):
    replace(build, target="dev").run("fact_trips", upstream=True)
    assert values(build.warehouse.read("fact_trips"), "pickup_datetime") == [
        datetime(2019, 1, 1)
    ]
    assert not build.warehouse.table("dim_zones").exists()


def test_model_selection(build):
    assert select_relations("dim_zones") == ["dim_zones"]
    assert select_relations("dim_zones", upstream=True) == [
        "taxi_zone_lookup",
        "dim_zones",
    ]
    with pytest.raises(ValueError, match="taxi_zone_lookup has not been built"):
        build.run("dim_zones")
    with pytest.raises(ValueError, match="Unknown model"):
        build.run("dim_drinks")
    with pytest.raises(ValueError, match="Unknown target"):
        replace(build, target="staging")


def test_model_can_be_checked_when_referenced_dimension_is_missing(build):
    build.run("fact_trips", upstream=True)
    unevaluated_checks = [
        result for result in build.check(["fact_trips"]) if result.failures is None
    ]
    assert [result.check_name for result in unevaluated_checks] == ["relationships"] * 2


def test_standalone_checks_read_stored_rows_without_writing(build):
    def get_modification_times():
        return {
            path: path.stat().st_mtime_ns
            for path in local_path(warehouse.folder).rglob("*")
        }

    warehouse = build.warehouse
    fact_table = build.warehouse.table("fact_trips")
    with pytest.raises(ValueError, match="stg_green_tripdata has not been built"):
        check_warehouse(warehouse, "stg_green_tripdata")
    replace(build, target="dev").run()
    fact_table.append(fact_table.read())
    clear_catalog(warehouse)
    mtimes_before = get_modification_times()

    results = check_warehouse(warehouse)
    assert len(results) == 14
    failures = {result[1:4] for result in results if not result.passed}
    assert failures == {
        ("trip_id", "unique", 1),
        ("dropoff_location_id", "relationships", 2),
    }
    fact_results = {result for result in results if result.model == "fact_trips"}
    assert set(check_warehouse(warehouse, "fact_trips")) == fact_results
    assert check_warehouse(warehouse, "stg_green_tripdata") == []
    assert warehouse.read("stg_yellow_tripdata").count() == 1
    assert mtimes_before == get_modification_times()


def test_overlapping_selections_run_shared_checks_once_per_call(spark, build):
    warehouse = build.warehouse
    fact_table = build.warehouse.table("fact_trips")
    with pytest.raises(ValueError, match="has not been built"):
        check_selections(warehouse, ["stg_green_tripdata"])
    build.run()
    fact_results, all_results = check_selections(warehouse, ["fact_trips", None])
    assert (len(fact_results), len(all_results)) == (10, 14) and set(
        fact_results
    ) < set(all_results)

    fact_table.append(fact_table.read())
    with measured(spark) as baseline_metrics:
        expected = check_warehouse(warehouse)
    with measured(spark) as combined_metrics:
        reports = check_selections(
            warehouse, [None, "fact_trips", "stg_green_tripdata"]
        )
    assert combined_metrics.read == baseline_metrics.read
    assert sorted(reports[0]) == sorted(expected) != sorted(all_results)
    assert sorted(reports[1]) == sorted(check_warehouse(warehouse, "fact_trips"))
    assert reports[2] == []
    with pytest.raises(ValueError, match="Unknown model"):
        check_selections(warehouse, ["stg_green_tripdata", "dim_drinks"])


def test_retry_builds_only_remaining_models(build, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(models, "fact_trips", stop)
        build.run()
    clear_catalog(build.warehouse)
    assert build.retry() == ["fact_trips", "monthly_revenue_per_location"]
    assert build.retry() == []
    assert [summary.row_count for summary in build.summarise()] == [
        1,
        1,
        2,
        3,
        1,
        1,
        3,
        3,
    ]


@pytest.mark.parametrize("period", ["month", "day"])
def test_merge_deliveries_is_idempotent_after_interruption(
    spark, warehouse, monkeypatch, period
):
    february_trip = make_timed_trip(datetime(2019, 2, 2), extra=None)
    trips = [
        make_trip(),
        make_trip(),
        february_trip | {"file_month": FEBRUARY},
        make_trip(file_month=FEBRUARY, tip_amount=9.0),
        make_trip(file_month=MARCH, tip_amount=0.0),
        february_trip | {"file_month": MARCH, "extra": 1.0},
        make_trip(file_month=MARCH, pickup_datetime=None),
    ]
    staged_df = stage_services(make_raw_dfs(spark, trips), keep=["file_month"])
    facts = IncrementalFacts(warehouse, period)
    original_upsert = IncrementalFacts.upsert

    facts.merge_deliveries(staged_df.filter(staged_df.file_month == JANUARY))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            IncrementalFacts, "upsert", lambda *args: stop(original_upsert(*args))
        )
        facts.merge_deliveries(staged_df.filter(staged_df.file_month <= FEBRUARY))
    for _ in range(2):
        report_df = facts.merge_deliveries(staged_df)
        assert collect_multiset(report_df.drop("service_type")) == {
            (JANUARY, 2, 1, 0, 0, 1): 1,
            (FEBRUARY, 2, 1, 0, 1, 2): 1,
            (MARCH, 3, 1, 2, 0, 3): 1,
        }
        assert collect_multiset(facts.read()) == collect_multiset(
            models.fact_trips(staged_df)
        )


def test_upsert_rewrites_only_partitions_with_updated_trips(spark, warehouse):
    def upsert_and_list_files(*trips):
        facts.upsert(stage_services(make_raw_dfs(spark, trips)))
        return list_data_files(facts.table)

    facts = IncrementalFacts(warehouse)
    february_trip = make_timed_trip(datetime(2019, 2, 2))
    initial_files = upsert_and_list_files(make_trip(), february_trip)
    files_after_insert = upsert_and_list_files(
        make_trip(), make_trip(tip_amount=9.0), make_trip(vendorid=2), february_trip
    )
    assert initial_files < files_after_insert
    rewritten_files = files_after_insert - upsert_and_list_files(
        make_trip(), february_trip | {"tip_amount": 0.0}
    )
    assert [file.parent.name for file in rewritten_files] == ["pickup_month=2019-02-01"]
    assert values(facts.read(), "tip_amount") == [0, 1, 1]


def test_revenue_refresh_writes_only_affected_partitions(spark, warehouse):
    zones_df = make_zones_df(spark)
    february_trip = make_timed_trip(datetime(2019, 2, 1))
    existing_trips = [make_trip(), february_trip]
    incoming_trips = [
        february_trip,
        make_trip(pickup_datetime=None),
        make_trip(vendorid=None),
    ]
    stored_revenue.store_revenue(
        warehouse, make_raw_dfs(spark, existing_trips), zones_df
    )
    table = stored_revenue.revenue_table(warehouse)
    unaffected_partition = (
        local_path(table.location) / "service_type=yellow" / f"revenue_month={JANUARY}"
    )
    files_before = set(unaffected_partition.iterdir())

    for _ in range(2):
        raw_dfs = make_raw_dfs(spark, existing_trips + incoming_trips)
        stored_revenue.refresh_revenue(
            warehouse, raw_dfs, make_raw_dfs(spark, incoming_trips), zones_df
        )
        assert collect_multiset(
            table.read(), "revenue_month", "trip_count", "refreshed"
        ) == {
            (JANUARY, 1, False): 1,
            (FEBRUARY, 1, True): 1,
            (None, 1, True): 1,
        }
    assert set(unaffected_partition.iterdir()) == files_before
