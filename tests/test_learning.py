"""Test models against reference solutions, held-out trips and injected anomalies."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import to_date

from meterhouse.learning import anomalies, forecast, tariff, trip_models, zone_rhythms
from meterhouse.plans import inputs, learning
from meterhouse.plans.statements import statement
from tests.builders import (
    DEFAULT_PICKUP_TIME,
    collect_multiset,
    make_fact_df,
    make_timed_trip,
    make_trip,
    values,
    make_zones_df,
)
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def data_dir(datasets):
    return datasets["small"]


@pytest.fixture(scope="module")
def trips(data_dir):
    query = f"""SELECT * REPLACE (trip_distance::DOUBLE AS trip_distance,
                                  fare_amount::DOUBLE AS fare_amount,
                                  in_known_zones IS TRUE AS in_known_zones),
                       seconds / 60 AS minutes, 5 * tip_amount >= fare_amount AS generous
                FROM ({statement("timed_trips")})"""
    return run_sql(data_dir, query).to_pandas().set_index("trip_id").sort_index()


@pytest.fixture(scope="module")
def zones(data_dir):
    lookup = run_sql(data_dir, statement("dim_zones")).to_pandas()
    return lookup.set_index("location_id").sort_index()


@pytest.fixture(scope="module")
def flows(trips, zones):
    known_zone_trips = trips[trips.in_known_zones]
    counts = pd.crosstab(
        known_zone_trips.pickup_location_id, known_zone_trips.dropoff_location_id
    )
    return counts.reindex(
        index=zones.index, columns=zones.index, fill_value=0
    ).to_numpy()


def to_indexed_pandas(df, *index_columns):
    return df.toArrow().to_pandas().set_index(list(index_columns)).sort_index()


def test_flow_ranks_match_stationary_distribution(spark, data_dir, flows):
    ranks = to_indexed_pandas(learning.zone_flow_rank(spark, data_dir), "location_id")
    assert list(ranks.trips_out) == list(flows.sum(axis=1))
    assert list(ranks.trips_in) == list(flows.sum(axis=0))
    transitions = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(flows)
    assert ranks.score.to_numpy() @ transitions == pytest.approx(
        ranks.score.to_numpy(), abs=1e-12
    )
    assert ranks.score.sum() == pytest.approx(1)


def test_no_node_move_merge_or_borough_grouping_improves_modularity(
    spark, data_dir, zones, flows
):
    communities = to_indexed_pandas(
        learning.zone_communities(spark, data_dir), "location_id"
    )
    weights = (flows + flows.T) * (1 - np.eye(len(flows)))
    has_edge = weights.any(axis=1)
    weights = weights[has_edge][:, has_edge]
    assert list(communities.index) == list(zones.index[has_edge])
    assert list(communities.trip_count) == list(weights.sum(axis=1))

    norm_weights = weights / weights.sum()
    modularity_matrix = norm_weights - np.outer(
        norm_weights.sum(axis=1), norm_weights.sum(axis=1)
    )

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = communities.community_id.to_numpy()
    zone_ids = communities.index.to_numpy()
    assert all(label == zone_ids[labels == label].min() for label in labels)
    assert communities.modularity.to_numpy() == pytest.approx(
        compute_modularity(labels)
    )
    candidate_labels = [pd.factorize(zones.borough[has_edge])[0]]
    for target in set(labels):
        candidate_labels += [
            np.where(zone_ids == zone, target, labels) for zone in zone_ids
        ]
        candidate_labels += [
            np.where(labels == source, target, labels) for source in set(labels)
        ]
    assert (
        max(map(compute_modularity, candidate_labels))
        <= compute_modularity(labels) + 1e-9
    )


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, trips, zones):
    clusters = to_indexed_pandas(
        learning.zone_profile_clusters(spark, data_dir), "location_id"
    )
    counts = pd.crosstab(trips.pickup_location_id, trips.pickup_datetime.dt.hour)
    counts = counts[counts.index.isin(zones.index) & (counts.sum(axis=1) >= 20)]
    assert clusters.trip_count.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster_id.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert all(
        label == members.index.min()
        for label, members in clusters.groupby("cluster_id")
    )
    assert len(centroids) == 4
    assert clusters.distance.to_numpy() == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize(
    ("hours", "ids"), [((8, 8, 8), [1, 1, 1]), ((8, 9, 8), [1, 1, 3])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, ids):
    records = [
        make_timed_trip(DEFAULT_PICKUP_TIME.replace(hour=h), pulocationid=zone)
        for h, zone in zip(hours, (1, 3, 12))
    ]
    fact_df = make_fact_df(spark, records)
    clusters_df = zone_rhythms.cluster_zone_profiles(
        fact_df, make_zones_df(spark), min_trips=1
    )
    assert values(clusters_df, "cluster_id") == ids


def test_fare_regression_matches_numpy_least_squares(spark, data_dir, trips):
    fits = to_indexed_pandas(learning.fare_regression(spark, data_dir), "service_type")
    metered_trips = trips.query(
        "rate_code_id == 1 and 0 < minutes <= 360 and 0 < trip_distance <= 100"
        " and 0 < fare_amount <= 500"
    )
    for service, rows in metered_trips.groupby("service_type"):
        design_matrix = np.column_stack(
            [np.ones(len(rows)), rows.trip_distance, rows.minutes]
        )
        coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(
            design_matrix, rows.fare_amount
        )
        expected = [len(rows), *coefficients, np.sqrt(sum_squared_errors / len(rows))]
        assert list(fits.loc[service]) == pytest.approx(expected, rel=1e-9)


def test_fare_regression_returns_nulls_for_collinear_features(spark):
    records = [
        make_timed_trip(
            DEFAULT_PICKUP_TIME, 70 * n, trip_distance=n / 10, fare_amount=3.0 + n
        )
        for n in range(1, 9)
    ]
    assert collect_multiset(tariff.fit_tariffs(make_fact_df(spark, records))) == {
        ("yellow", 8, *[None] * 4): 1
    }


def test_duration_model_mae_is_at_most_half_of_median_baseline(spark, data_dir, trips):
    predictions = to_indexed_pandas(
        learning.trip_duration_model(spark, data_dir), "trip_id"
    )
    valid_trips = trips.query("0 < minutes <= 360 and 0 < trip_distance <= 100")
    is_train = valid_trips.pickup_datetime < inputs.SECOND_YEAR_START
    holdout_minutes = valid_trips.minutes[~is_train]
    assert predictions.actual_minutes.to_dict() == pytest.approx(
        holdout_minutes.to_dict()
    )
    assert (predictions.predicted_minutes > 0).all()
    baseline_mae = (
        (holdout_minutes - valid_trips.minutes[is_train].median()).abs().mean()
    )
    assert (
        predictions.predicted_minutes - holdout_minutes
    ).abs().mean() <= baseline_mae / 2


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir, trips):
    predictions = to_indexed_pandas(
        learning.tip_propensity_model(spark, data_dir), "trip_id"
    )
    card_trips = trips.query("payment_type == 1 and fare_amount > 0").dropna(
        subset="tip_amount"
    )
    holdout_trips = card_trips[card_trips.pickup_datetime >= inputs.SECOND_YEAR_START]
    assert predictions.generous.to_dict() == holdout_trips.generous.to_dict()
    assert predictions.probability.between(0, 1).all()

    positive_count = predictions.generous.sum()
    negative_count = (~predictions.generous).sum()
    mean_rank = predictions.probability.rank()[predictions.generous].mean()
    assert (mean_rank - (positive_count + 1) / 2) / negative_count >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.generous.mean(), abs=0.08
    )


def test_tip_model_avoids_target_leakage_and_handles_unseen_values(spark):
    unseen_values = {"pulocationid": None, "dolocationid": 999, "passenger_count": None}
    records = [
        make_trip(tip_amount=0.0),
        make_trip(tip_amount=5.0, vendorid=2),
        make_trip(pulocationid=3),
    ]
    holdout_pickup = datetime(2020, 5, 2)
    records += [
        make_timed_trip(
            holdout_pickup, tip_amount=tip, total_amount=tip, **unseen_values
        )
        for tip in (0.0, 9.0)
    ]
    fact_df = make_fact_df(spark, records)
    zones_df = make_zones_df(spark)
    predictions_df = trip_models.predict_generous_tips(
        fact_df, zones_df, inputs.SECOND_YEAR_START
    )
    min_probability, max_probability = values(predictions_df, "probability")
    assert 0 < min_probability == max_probability < 1


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    forecasts = to_indexed_pandas(
        learning.zone_demand_forecast(spark, data_dir), "location_id", "day"
    )
    demand = run_sql(data_dir, statement("daily_zone_demand")).to_pandas()
    demand = demand.set_index(["location_id", "day"]).trip_count.to_dict()
    december_demand = {
        (zone, day): n for (zone, day), n in demand.items() if day >= date(2020, 12, 1)
    }
    assert forecasts.actual_trips.to_dict() == december_demand
    assert forecasts.naive_trips.to_dict() == {
        (zone, day): demand[zone, date(2020, 11, 24 + (day.day - 1) % 7)]
        for zone, day in december_demand
    }

    def compute_rmse(predictions):
        return np.sqrt(
            np.mean(np.square((predictions - forecasts.actual_trips).to_numpy()))
        )

    assert (forecasts.forecast_trips >= 0).all()
    assert compute_rmse(forecasts.forecast_trips) <= 0.9 * compute_rmse(
        forecasts.naive_trips
    )
    assert forecasts.forecast_trips.sum() == pytest.approx(
        forecasts.actual_trips.sum(), rel=0.4
    )


def test_forecast_does_not_leak_future_data(spark, data_dir):
    fact_df = inputs.trips(spark, data_dir)
    zones_df = inputs.zones(spark, data_dir)
    forecast_window = date(2020, 6, 1), date(2020, 6, 7)
    with_future, without_future = (
        to_indexed_pandas(
            forecast.forecast_zone_demand(input_df, zones_df, *forecast_window),
            "location_id",
            "day",
        )
        for input_df in (
            fact_df,
            fact_df.where(to_date("pickup_datetime") < forecast_window[0]),
        )
    )
    assert with_future.forecast_trips.to_numpy() == pytest.approx(
        without_future.forecast_trips.to_numpy()
    )


def test_every_trip_with_positive_distance_has_detour_score(spark, data_dir, trips):
    scores = to_indexed_pandas(learning.trip_anomaly_scores(spark, data_dir), "trip_id")
    assert scores.detour_score.notna().to_dict() == (trips.trip_distance > 0).to_dict()


def test_flags_injected_anomalies_but_not_rush_hour_trips(spark):
    rng = random.Random(5)

    def make_noisy_trip(
        day,
        hour,
        distance_factor=1.0,
        fare_factor=1.0,
        duration_factor=1.0,
        **overrides,
    ):
        distance = 3 * distance_factor * rng.uniform(0.9, 1.1)
        seconds = (
            distance
            * (600 if hour == 8 else 200)
            * duration_factor
            * rng.uniform(0.9, 1.1)
        )
        fare = distance * 4 * fare_factor * rng.uniform(0.9, 1.1)
        pickup = DEFAULT_PICKUP_TIME.replace(hour=hour) + timedelta(day)
        return make_timed_trip(
            pickup,
            round(seconds),
            trip_distance=distance,
            fare_amount=fare,
            **overrides,
        )

    records = [make_noisy_trip(day, hour) for day in range(40) for hour in (3, 8, 14)]
    records += [
        make_noisy_trip(0, 3, distance_factor=3, vendorid=11),
        make_noisy_trip(0, 3, fare_factor=2, vendorid=12),
    ]
    records += [
        make_noisy_trip(0, 3, duration_factor=3, vendorid=13),
        make_trip(vendorid=14, trip_distance=0.0),
    ]
    fact_df = make_fact_df(spark, records)
    scored_df = anomalies.score_trips(fact_df, make_zones_df(spark)).join(
        fact_df, "trip_id"
    )
    assert collect_multiset(
        scored_df, "vendor_id", "reason", "anomaly_score IS NULL"
    ) == {
        (1, None, False): 120,
        (11, "detour", False): 1,
        (12, "overcharge", False): 1,
        (13, "meter_fault", False): 1,
        (14, None, True): 1,
    }
