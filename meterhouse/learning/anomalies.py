"""Score trips for anomalies against the baseline for their route and hour.

A trip can pass every fixed threshold and still be anomalous: nine miles on a two-mile route, or
three times the typical fare per mile. Three signals are measured, each on a log scale:

- ``detour``: the distance;
- ``overcharge``: the fare per mile;
- ``meter_fault``: the time per mile, whether too long or too short.

Peer group medians are subtracted in turn, from coarse groups to fine ones: service, borough and
hour, distance band and rate code, borough pair, route, then route and rate code. Groups with too
few peers are skipped. The residual is scaled by the spread of the last group applied, so a route to
a catch-all zone, where distances vary widely, is not flagged. Medians and quartiles are used
because the training data itself contains the anomalies.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    percentile_approx,
    when,
    zeroifnull,
)

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.times import trip_seconds
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.warehouse.zones import ROUTE_COLUMNS, join_zone

ANOMALY_SIGNALS = {
    "detour": "ln(trip_distance)",
    "overcharge": "ln(fare_amount) - ln(trip_distance)",
    "meter_fault": "ln(seconds) - ln(trip_distance)",
}
PER_MILE_SIGNALS = ("overcharge", "meter_fault")

MIN_PEERS = 8
QUANTILE_ACCURACY = 200
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Floor on the standard deviation, so a 10% difference scores at most 1 in low-variance peer groups.
MIN_STDDEV = 0.1


def score_trips(
    trips: DataFrame, zones: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Compute each trip's robust z-score per signal, with the maximum as its anomaly score.

    ``reason`` names the top-scoring signal if it reaches ``threshold``. A score is null only if the
    trip lacks the positive distance, fare or duration it needs; the fixed thresholds catch those.
    """
    enriched_df = join_zone(
        trips, zones, "pickup_location_id", "left", borough="borough"
    )
    enriched_df = join_zone(
        enriched_df, zones, "dropoff_location_id", "left", to_borough="borough"
    )
    features_df = enriched_df.withColumn("seconds", trip_seconds()).selectExpr(
        "trip_id",
        "service_type",
        *ROUTE_COLUMNS,
        "rate_code_id",
        "borough",
        "to_borough",
        "hour(pickup_datetime) AS hour",
        "floor(ln(trip_distance) * 4) AS distance_band",
        *(f"{sql} AS {signal}" for signal, sql in ANOMALY_SIGNALS.items()),
        *(f"double(NULL) AS {signal}_spread" for signal in ANOMALY_SIGNALS),
    )
    residuals_df = _subtract_peer_median(
        checkpoint_to_storage(features_df),
        ["service_type"],
        ANOMALY_SIGNALS,
        min_peers=1,
    )
    residuals_df = _subtract_peer_median(
        residuals_df, ["hour", "borough"], PER_MILE_SIGNALS
    )
    residuals_df = _subtract_peer_median(
        residuals_df, ["distance_band", "rate_code_id"], PER_MILE_SIGNALS
    )
    residuals_df = _subtract_peer_median(
        residuals_df, ["borough", "to_borough"], ["detour"]
    )
    residuals_df = _subtract_peer_median(residuals_df, ROUTE_COLUMNS, ["detour"])
    residuals_df = _subtract_peer_median(
        residuals_df, [*ROUTE_COLUMNS, "rate_code_id"], ANOMALY_SIGNALS
    )

    scores = {signal: _robust_z_score(signal) for signal in ANOMALY_SIGNALS}
    scores["meter_fault"] = F.abs(scores["meter_fault"])
    max_score = greatest(*(f"{signal}_score" for signal in ANOMALY_SIGNALS))
    reason = coalesce(
        *(
            when(col(f"{signal}_score") == max_score, signal)
            for signal in ANOMALY_SIGNALS
        )
    )
    return residuals_df.select(
        "trip_id",
        "service_type",
        *(scores[signal].alias(f"{signal}_score") for signal in ANOMALY_SIGNALS),
    ).withColumns(
        {"anomaly_score": max_score, "reason": when(max_score >= threshold, reason)}
    )


def _subtract_peer_median(
    df: DataFrame,
    group_keys: Sequence[str],
    signals: Collection[str],
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Subtract each signal's group median and record its IQR, in groups with enough peers."""
    quartile_aggs = (
        when(
            count(signal) >= min_peers,
            percentile_approx(signal, [0.25, 0.5, 0.75], QUANTILE_ACCURACY),
        ).alias(f"{signal}_quartiles")
        for signal in signals
    )
    quartiles_df = checkpoint_to_storage(df.groupBy(*group_keys).agg(*quartile_aggs))
    updated_columns = {}
    for signal in signals:
        q1, median, q3 = (col(f"{signal}_quartiles")[i] for i in range(3))
        updated_columns[signal] = col(signal) - zeroifnull(median)
        updated_columns[f"{signal}_spread"] = coalesce(q3 - q1, f"{signal}_spread")
    joined_df = join_nulls_equal(
        df, broadcast_if_small(quartiles_df), group_keys, "left"
    )
    return joined_df.withColumns(updated_columns).select(*df.columns)


def _robust_z_score(signal: str) -> Column:
    stddev = f"greatest({signal}_spread / {IQR_PER_STDDEV}, {MIN_STDDEV})"
    return expr(f"if({signal}_spread IS NULL, NULL, {signal} / {stddev})")
