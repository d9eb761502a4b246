"""Trip-level models that predict duration and the probability of a generous tip.

Both models train on trips picked up before a cutoff and score trips from the cutoff onwards.
Training trips with the same features are pre-aggregated into weighted rows, so the cost of a
solver iteration depends on the number of feature combinations rather than the number of trips.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, greatest, least, lit

from meterhouse.functions.times import trip_seconds
from meterhouse.learning.linear import fit_linear_score
from meterhouse.quality.screening import DEFAULT_LIMITS, TripLimits
from meterhouse.warehouse.zones import join_zone

CARD_PAYMENT = 1
# A tip is generous if it is at least the fare divided by this ratio.
GENEROUS_FARE_TO_TIP_RATIO = 5
# Regularisation strength: roughly the number of trips needed to move a coefficient away from zero.
PRIOR_TRIPS = 4

IS_WEEKEND = "weekday(pickup_datetime) >= 5"


def predict_durations(
    trips: DataFrame,
    zones: DataFrame,
    cutoff: datetime,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``actual_minutes`` and ``predicted_minutes`` for valid trips from the cutoff onwards.

    Log duration is modelled as a quadratic in log distance, with additive effects for service,
    hour, weekend time of day, and pickup and dropoff area.
    """
    categorical = {
        "service": "service_type",
        "hour": "hour(pickup_datetime)",
        "weekend_hours": f"if({IS_WEEKEND}, hour(pickup_datetime) DIV 3, NULL)",
        "from_area": "pickup_area",
        "to_area": "dropoff_area",
    }
    numeric = {
        "log_miles": "ln(trip_distance)",
        "log_miles_squared": "pow(ln(trip_distance), 2)",
    }
    valid_df = trips.filter(limits.condition("duration", "distance"))
    features_df = _with_features(valid_df, zones, categorical, numeric)
    features_df = features_df.withColumn("actual_minutes", trip_seconds() / 60)
    train_df, test_df = _split_train_test(features_df, cutoff)

    agg_df = train_df.groupBy(
        *categorical, expr("floor(log_miles * 4) AS distance_band")
    ).agg(
        expr("count(*) AS weight"),
        expr("avg(ln(actual_minutes)) AS label"),
        *(expr(f"avg({name}) AS {name}") for name in numeric),
    )
    log_minutes = fit_linear_score(
        LinearRegression(), agg_df, categorical, numeric, PRIOR_TRIPS
    )
    minutes = least(
        greatest(exp(log_minutes), lit(1 / 60)), lit(limits.max_seconds / 60)
    )
    return test_df.select(
        "trip_id", "actual_minutes", minutes.alias("predicted_minutes")
    )


def predict_generous_tips(
    trips: DataFrame, zones: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``generous`` and its ``probability`` for card-paid trips from the cutoff onwards.

    The model is a logistic regression whose features exclude the tip and total amounts.
    """
    categorical = {
        "service": "service_type",
        "hours": "hour(pickup_datetime) DIV 2",
        "weekend": IS_WEEKEND,
        "party": "greatest(least(coalesce(passenger_count, 1), 6), 0) DIV 2",
        "fare_band": "least(greatest(floor(ln(fare_amount) * 2), 2), 9)",
        "from_zone": "pickup_zone",
        "from_area": "pickup_area",
    }
    card_trips = trips.filter(
        f"payment_type = {CARD_PAYMENT} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    ).withColumn(
        "generous", expr(f"tip_amount * {GENEROUS_FARE_TO_TIP_RATIO} >= fare_amount")
    )
    train_df, test_df = _split_train_test(
        _with_features(card_trips, zones, categorical, {}), cutoff
    )

    label = expr("double(generous) AS label")
    agg_df = train_df.groupBy(*categorical, label).agg(expr("count(*) AS weight"))
    log_odds = fit_linear_score(
        LogisticRegression(tol=1e-4), agg_df, categorical, (), PRIOR_TRIPS
    )
    return test_df.select(
        "trip_id", "generous", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _with_features(
    trips: DataFrame,
    zones: DataFrame,
    categorical: Mapping[str, str],
    numeric: Mapping[str, str],
) -> DataFrame:
    """Add feature columns. Nulls, including unmatched zones, form their own category."""
    area = "concat_ws('/', borough, service_zone)"
    joined_df = join_zone(
        trips,
        zones,
        "pickup_location_id",
        "left",
        pickup_zone="location_id",
        pickup_area=area,
    )
    joined_df = join_zone(
        joined_df, zones, "dropoff_location_id", "left", dropoff_area=area
    )
    return joined_df.selectExpr(
        "*",
        *(
            f"concat_ws('=', '{name}', string({sql})) AS {name}"
            for name, sql in categorical.items()
        ),
        *(f"{sql} AS {name}" for name, sql in numeric.items()),
    )


def _split_train_test(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = expr(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
