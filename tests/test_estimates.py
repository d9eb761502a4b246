"""Tests for approximate and non-deterministic jobs against exact results and error tolerances."""

import math
from collections import Counter

import pytest

from meterhouse.plans import products, reports
from meterhouse.plans.statements import statement
from tests.builders import collect_multiset
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["small", "awkward"])
def data_dir(request, datasets):
    return datasets[request.param]


def test_distinct_trips_are_within_five_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT service, period, count(*), count(DISTINCT ride)
            FROM ({statement("rides")}),
                 unnest([strftime(file_month, '%Y-%m'), year(file_month)::TEXT, 'all']) p(period)
            GROUP BY ALL""",
    )
    estimated = sorted(reports.approx_distinct_trips(spark, data_dir).collect())
    for (*actual, estimate), (*expected, exact_count) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_fare_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = fetch_sql_rows(
        data_dir,
        f"""SELECT service_type, date_trunc('month', pickup_datetime)::DATE, list(fare_amount)
            FROM ({statement("fact_trips")})
            WHERE fare_amount > 0 AND pickup_datetime IS NOT NULL
            GROUP BY ALL""",
    )
    fares = {
        (service, month): sorted(group_fares) for service, month, group_fares in groups
    }
    quantiles = reports.approx_fare_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*group, percent) for group in fares for percent in (50, 90, 95, 99)
    )
    for service, month, percent, count, fare in quantiles:
        ranks = [
            n for n, value in enumerate(fares[service, month], start=1) if value == fare
        ]
        assert count == len(fares[service, month])
        assert any(
            abs(rank - count * percent / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_frequent_routes_match_exact_routes_above_threshold(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT service, pulocationid, dolocationid, count(*) AS n,
                   sum(n) OVER (PARTITION BY service)::BIGINT AS total
            FROM ({statement("delivered")})
            WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            GROUP BY service, pulocationid, dolocationid
            QUALIFY n > 0.002 * total""",
    )
    assert collect_multiset(reports.approx_frequent_routes(spark, data_dir)) == Counter(
        exact
    )


def test_already_loaded_has_no_false_negatives(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                  min(year(file_month)) < 2020
           FROM yellow_tripdata GROUP BY ALL HAVING max(year(file_month)) >= 2020""",
    )
    is_loaded = {row[:5]: row[5] for row in exact}
    actual = reports.approx_already_loaded(spark, data_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(is_loaded.keys())
    confusion_matrix = Counter((is_loaded[row[:5]], row.maybe_loaded) for row in actual)
    assert confusion_matrix[True, True] == sum(is_loaded.values())
    assert confusion_matrix[False, True] <= max(
        0.02 * confusion_matrix[False, False], 5
    )


def test_stratified_sample_is_proportional_to_stratum_sizes(spark, data_dir):
    trips = fetch_sql_rows(
        data_dir,
        f"""SELECT trip_id, service_type, date_trunc('month', pickup_datetime)::DATE,
                   pickup_datetime, total_amount
            FROM ({statement("fact_trips")})""",
    )
    sample = reports.stratified_trip_sample(spark, data_dir).collect()
    assert Counter(row[:5] for row in sample) <= Counter(trips)
    sizes = Counter(row[1:3] for row in trips)
    assert Counter(row[1:3] for row in sample) == {
        s: math.ceil(n / 100) for s, n in sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(trips))

    early_month_count = sum(1 for row in trips if row[3] and row[3].day <= 15)
    estimate = sum(row.weight for row in sample if row[3] and row[3].day <= 15)
    assert abs(estimate - early_month_count) / len(trips) <= 2.5 / math.sqrt(
        len(sample)
    )


def test_preview_is_subset_of_source_rows(spark, data_dir):
    preview = collect_multiset(reports.preview_trips(spark, data_dir))
    assert preview.total() == 100
    assert preview <= Counter(fetch_sql_rows(data_dir, statement("trips_with_zones")))


@pytest.mark.parametrize(
    ("job", "ordered_by"),
    [
        (reports.daily_zone_stats, slice(0, 2)),
        (products.product_price_report, slice(1, 2)),
    ],
)
def test_report_sort_order_matches_reference_sql(spark, data_dir, job, ordered_by):
    expected = [
        row[ordered_by] for row in fetch_sql_rows(data_dir, statement(job.__name__))
    ]
    assert [row[ordered_by] for row in job(spark, data_dir).collect()] == expected
