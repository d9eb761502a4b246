"""Tests for audits and reports on small datasets with hand-calculated expected results."""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterhouse.loading.corrections import build_version_history
from meterhouse.loading.monthly import PARTITIONED, MonthlyLoader
from meterhouse.loading.requests import run_requests
from meterhouse.quality import deliveries, duplicates
from meterhouse.reports import demand, revenue
from meterhouse.services import GREEN, YELLOW, union_services
from meterhouse.session import create_small_dataframe
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.sources.inference import describe_files, schema_drift
from meterhouse.sources.trip_files import list_trip_files
from meterhouse.warehouse.models import int_trips_unioned
from meterhouse.warehouse.staging import stage_services, stage_trips
from tests.builders import (
    DEFAULT_PICKUP_TIME,
    collect_multiset,
    make_fact_df,
    write_source_file,
    make_raw_dfs,
    make_timed_trip,
    make_trip,
    make_zones_df,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2019, month, 1) for month in (1, 2, 3, 4))


def delivered(spark, yellow_trips, green_trips=()):
    return union_services(make_raw_dfs(spark, yellow_trips, green_trips))


def to_distinct_multiset(*rows):
    return dict.fromkeys(rows, 1)


def test_backfill_requests_run_in_order_and_load_files_idempotently(
    spark, warehouse, tmp_path
):
    write_source_file(tmp_path, JANUARY, [make_trip(), make_trip(vendorid=2)])
    write_source_file(tmp_path, FEBRUARY, [make_trip(), make_trip()])
    write_source_file(tmp_path, MARCH, ["a bad line"])
    earlier_time = datetime(2021, 1, 1)
    later_time = datetime(2021, 1, 2)
    requests = [
        (1, later_time, "yellow", "2019-1", "2019-04"),
        (2, earlier_time, "yellow", "2019-02", "2019-02"),
        (3, earlier_time, "yellow", "2019-02", "2019-01"),
        (4, earlier_time, "green", " 2019-01", "2019-02"),
    ]
    loader = MonthlyLoader(warehouse, str(tmp_path), PARTITIONED)
    report_df = run_requests(
        loader, create_small_dataframe(spark, requests, SCHEMAS["backfill_requests"])
    )
    assert collect_multiset(report_df) == to_distinct_multiset(
        (2, FEBRUARY, "yellow", "loaded", 2),
        (3, None, "yellow", "empty", 0),
        (4, None, "green", "invalid", 0),
        (1, JANUARY, "yellow", "loaded", 1),
        (1, FEBRUARY, "yellow", "loaded", 0),
        (1, MARCH, "yellow", "failed", 0),
        (1, APRIL, "yellow", "missing", 0),
    )


def test_schema_drift_ignores_case_empty_columns_and_corrupt_files(spark, tmp_path):
    write_source_file(tmp_path, JANUARY, ["1,2,x"], header="a,b,c")
    write_source_file(tmp_path, FEBRUARY, ["1,,x"], header="A,B,C")
    write_source_file(tmp_path, MARCH, []).write_text("not gzip at all")
    write_source_file(tmp_path, APRIL, ["y,2,1.5"], header="d,b,a")
    files = list_trip_files(spark, str(tmp_path))
    listing_rows = [(file.name, "yellow", file.month) for file in files]
    listing_df = create_small_dataframe(
        spark, listing_rows, "file_name string, service string, file_month date"
    )
    _, february_file, march_file, april_file = (file.name for file in files)
    assert collect_multiset(
        schema_drift(describe_files(spark, files), listing_df)
    ) == to_distinct_multiset(
        (march_file, None, "failed", None, None, None, None, None),
        (april_file, "a", "moved", february_file, 1, 3, "bigint", "double"),
        (april_file, "a", "retyped", february_file, 1, 3, "bigint", "double"),
        (april_file, "c", "dropped", february_file, 3, None, "string", None),
        (april_file, "d", "added", february_file, None, 1, None, "string"),
    )


CORRECTIONS = [
    make_trip(total_amount=9.0),
    make_trip(total_amount=5.0),
    make_trip(file_month=FEBRUARY, total_amount=9.0),
    make_trip(file_month=MARCH, total_amount=None),
    make_trip(file_month=MARCH, total_amount=None),
    make_trip(file_month=APRIL, total_amount=5.0),
    make_trip(file_month=APRIL, vendorid=None, total_amount=1.0),
]


def test_version_history_tracks_total_changes_and_ignores_duplicates(spark):
    history_df = build_version_history(delivered(spark, CORRECTIONS * 2))
    columns = "vendorid", "version", "total_amount", "valid_from", "valid_to"
    assert collect_multiset(history_df, *columns) == to_distinct_multiset(
        (1, 1, 9, JANUARY, MARCH),
        (1, 2, None, MARCH, APRIL),
        (1, 3, 5, APRIL, None),
        (None, 1, 1, APRIL, None),
    )


def test_dropped_corrections_exclude_totals_found_in_retained_rows(spark):
    dropped_df = duplicates.dropped_corrections(delivered(spark, CORRECTIONS))
    columns = (
        "file_month",
        "total_amount",
        "first_file_month",
        "kept_total",
        "row_count",
    )
    assert collect_multiset(dropped_df, *columns) == to_distinct_multiset(
        (MARCH, None, JANUARY, 9, 2)
    )


def test_stricter_keys_yield_more_distinct_trips(spark):
    trips = [
        make_trip(),
        make_trip(file_month=MARCH),
        make_trip(tip_amount=2.0),
        make_trip(passenger_count=None),
    ]
    trips += [
        make_trip(fare_amount=8.0),
        make_trip(vendorid=None),
        make_trip(pickup_datetime=None),
    ]
    assert collect_multiset(
        duplicates.compare_trip_keys(delivered(spark, trips))
    ) == to_distinct_multiset(
        ("yellow", JANUARY, 6, 2, 3, 4, 5), ("yellow", None, 1, 1, 1, 1, 1)
    )


def test_hash_collisions_flag_concatenated_zone_ids_but_not_exact_duplicates(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    colliding_trip = make_trip(file_month=MARCH, pulocationid=12, dolocationid=3)
    raw_df = delivered(
        spark,
        [make_trip(), make_trip(), colliding_trip, make_trip(fare_amount=8.0)],
        [make_trip(), make_trip()],
    )
    assert collect_multiset(
        duplicates.row_hash_collisions(raw_df)
    ) == to_distinct_multiset(
        (
            "yellow",
            "key5",
            md5("12019-01-15 08:00:00+002019-01-15 08:12:30+00123"),
            2,
            4,
            JANUARY,
        ),
        (
            "yellow",
            "key7",
            md5("12019-01-15 08:00:002019-01-15 08:12:301237.01.5"),
            2,
            3,
            JANUARY,
        ),
    )


def test_duplicate_conflicts_flag_trips_where_no_row_has_all_column_minimums(spark):
    duplicate_trips = [
        make_trip(tip_amount=0.0),
        make_trip(extra=0.0),
        make_trip(vendorid=2),
        make_trip(vendorid=2, extra=None),
    ]
    staged_df = stage_services(
        make_raw_dfs(spark, duplicate_trips, [make_trip(), make_trip()])
    )
    assert collect_multiset(
        duplicates.duplicate_conflicts(staged_df).drop("trip_id")
    ) == to_distinct_multiset(
        ("yellow", 2, "extra,tip_amount", True), ("yellow", 2, "extra", False)
    )


def test_late_arrivals_report_calendar_month_lag_and_share_of_file(spark):
    march_trips = [
        make_trip(),
        make_trip(vendorid=2),
        make_timed_trip(datetime(2019, 4, 1)),
        make_trip(pickup_datetime=None),
    ]
    raw_df = delivered(
        spark, [make_trip(), *(trip | {"file_month": MARCH} for trip in march_trips)]
    )
    assert collect_multiset(
        deliveries.late_arrivals(raw_df).drop("service")
    ) == to_distinct_multiset(
        (JANUARY, 0, 1, 1, 1),
        (MARCH, 2, 2, 0.5, 1),
        (MARCH, -1, 1, 0.25, 1),
        (MARCH, None, 1, 0.25, 1),
    )


def test_raw_counts_and_totals_reconcile_to_filtered_duplicate_and_fact_rows(spark):
    trips = [make_trip(total_amount=10.0)] * 3 + [
        make_trip(vendorid=None, total_amount=0.0625)
    ]
    reconciliation_df = deliveries.reconcile_raw_to_fact(
        delivered(spark, [*trips, make_trip(total_amount=None)])
    )
    assert collect_multiset(reconciliation_df) == to_distinct_multiset(
        ("yellow", JANUARY, 5, 1, 2, 2, Decimal("30.063"), Decimal("0.063"), 20, 10)
    )


def test_fare_audit_compares_totals_with_sum_of_components(spark):
    yellow_trips = [make_trip(total_amount=total) for total in (9.3, 10.3, 6.3, None)]
    yellow_trips.append(make_trip(vendorid=None, total_amount=None))
    raw_df = delivered(spark, yellow_trips, [make_trip(ehail_fee=2.0)])
    assert collect_multiset(
        deliveries.fare_component_audit(raw_df).drop("file_month")
    ) == to_distinct_multiset(
        ("yellow", 1, 4, 1, 2, -2, 3),
        ("yellow", None, 1, 1, 0, None, None),
        ("green", 1, 1, 0, 1, -2, 2),
    )


def test_positional_union_swaps_only_two_yellow_columns(spark):
    raw_dfs = make_raw_dfs(
        spark,
        [make_trip(improvement_surcharge=1.0)],
        [make_trip(vendorid=2, ehail_fee=5.0)],
    )
    green_df, yellow_df = (
        stage_trips(raw_dfs[service], service) for service in (GREEN, YELLOW)
    )
    positional_df = int_trips_unioned(green_df, yellow_df, by_name=False)
    swapped_columns = "ehail_fee", "improvement_surcharge"
    assert collect_multiset(
        positional_df, "vendor_id", *swapped_columns
    ) == to_distinct_multiset((1, 1, 0), (2, 5, Decimal("0.3")))
    assert collect_multiset(positional_df.drop(*swapped_columns)) == collect_multiset(
        int_trips_unioned(green_df, yellow_df).drop(*swapped_columns)
    )


def test_each_rollup_level_sums_to_grand_total(spark):
    yellow_trips = [
        make_trip(total_amount=10.0),
        make_trip(pulocationid=3, total_amount=-4.0),
    ]
    green_trips = [make_trip(pickup_datetime=None, pulocationid=9, total_amount=None)]
    fact_df = make_fact_df(spark, yellow_trips, green_trips)
    assert collect_multiset(
        revenue.revenue_rollup(fact_df, make_zones_df(spark))
    ) == to_distinct_multiset(
        (0, None, None, None, None, 3, 6),
        (1, "yellow", None, None, None, 2, 6),
        (2, "yellow", 2019, None, None, 2, 6),
        (3, "yellow", 2019, "North", None, 2, 6),
        (4, "yellow", 2019, "North", 1, 1, 10),
        (4, "yellow", 2019, "North", 3, 1, -4),
        *((level, "green", None, None, None, 1, None) for level in (1, 2, 3)),
        (4, "green", None, None, 9, 1, None),
    )


def test_quarterly_growth_compares_with_same_quarter_of_previous_year(spark):
    totals_by_month = {
        (2017, 2): 1.0,
        (2019, 1): 8.0,
        (2020, 3): 10.0,
        (2019, 4): 0.0,
        (2020, 6): 5.0,
    }
    trips = [
        make_timed_trip(datetime(*month, 1), total_amount=total)
        for month, total in totals_by_month.items()
    ]
    fact_df = make_fact_df(spark, [*trips, make_trip(pickup_datetime=None)])
    assert collect_multiset(
        revenue.quarterly_revenue_growth(fact_df).drop("service_type")
    ) == to_distinct_multiset(
        (2017, 1, 1, 1, None, None),
        (2019, 1, 1, 8, None, None),
        (2020, 1, 1, 10, 8, 0.25),
        (2019, 2, 1, 0, None, None),
        (2020, 2, 1, 5, 0, None),
    )


def test_tip_rates_include_only_positive_fares_with_non_null_tips(spark):
    card_trips = [
        make_trip(fare_amount=8.0, tip_amount=2.0),
        make_trip(fare_amount=-8.0),
        make_trip(tip_amount=None),
    ]
    fact_df = make_fact_df(
        spark, [*card_trips, make_trip(vendorid=5, payment_type=None, fare_amount=0.0)]
    )
    assert collect_multiset(
        revenue.vendor_payment_mix(fact_df).drop("pickup_month", "service_type")
    ) == to_distinct_multiset(
        (1, 1, "Creative Mobile Technologies", "Credit card", 3, 0.75, 0.25),
        (5, None, None, None, 1, 0.25, None),
    )


def test_borough_flow_shares_are_relative_to_origin(spark):
    routes = [(1, 23), (3, 23), (1, 12), (1, 99)]
    yellow_trips = [
        make_trip(pulocationid=pickup_id, dolocationid=dropoff_id, total_amount=2.0)
        for pickup_id, dropoff_id in routes
    ]
    fact_df = make_fact_df(spark, yellow_trips, [make_trip(total_amount=None)])
    assert collect_multiset(
        revenue.borough_flow_matrix(fact_df, make_zones_df(spark))
    ) == to_distinct_multiset(
        ("North", "Süd", 1, 2, 4, 0.75), ("North", None, 0, 1, 2, 0.25)
    )


def test_top_routes_break_ties_by_zone_id(spark):
    trips = [make_trip(pulocationid=zone_id) for zone_id in (12, 3, 1, 99)]
    trips.append(make_trip(pulocationid=12, vendorid=2))
    top_routes_df = demand.top_routes_per_month(
        make_fact_df(spark, trips), make_zones_df(spark), count=2
    )
    assert collect_multiset(
        top_routes_df.drop("service_type", "pickup_month")
    ) == to_distinct_multiset(
        (1, 12, 23, ' / The "Old", Gate ', "Süd / ", 2),
        (2, 1, 23, "North / Quay", "Süd / ", 1),
    )


def test_hourly_demand_counts_pickups_and_dropoffs_in_their_own_zone_and_hour(spark):
    sunday_night_trip = make_timed_trip(datetime(2019, 1, 13, 23, 55))
    fact_df = make_fact_df(
        spark,
        [sunday_night_trip, make_trip(dolocationid=99)],
        [make_trip(dolocationid=1)],
    )
    profile_df = demand.hourly_demand_profile(fact_df, make_zones_df(spark))
    assert profile_df.count() == 5 * 7 * 24
    assert collect_multiset(
        profile_df.filter("pickups + dropoffs > 0")
    ) == to_distinct_multiset(
        (1, 7, 23, 1, 0, -1), (23, 1, 0, 0, 1, 1), (1, 2, 8, 2, 1, -1)
    )


def test_daily_demand_z_score_uses_previous_four_weeks(spark):
    later_pickup = DEFAULT_PICKUP_TIME + timedelta(days=14)
    trips = [
        make_trip(),
        make_timed_trip(later_pickup),
        make_timed_trip(later_pickup, vendorid=2),
        make_timed_trip(datetime(2018, 12, 31)),
    ]
    fact_df = make_fact_df(spark, trips)
    zones_df = make_zones_df(spark)
    demand_rows = demand.rolling_zone_demand(
        fact_df, zones_df, JANUARY, date(2019, 1, 29)
    ).collect()
    stats_by_zone_day = {(row.location_id, row.day.day): row[2:] for row in demand_rows}
    assert len(stats_by_zone_day) == 5 * 29
    assert [stats_by_zone_day[1, day] for day in (1, 15, 21, 22)] == [
        (0, 0, None, None),
        (1, 1, None, None),
        (0, 1, None, None),
        (0, 0, None, None),
    ]
    assert stats_by_zone_day[1, 29] == pytest.approx(
        (2, 2, 1 / 28, (2 - 1 / 28) * 28**0.5)
    )
    assert stats_by_zone_day[3, 29] == (0, 0, 0, None)
