"""Estimate each service's standard tariff from its trips using least squares."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from meterhouse.functions.times import trip_seconds
from meterhouse.quality.screening import DEFAULT_LIMITS, TripLimits
from meterhouse.session import create_small_dataframe

STANDARD_RATE_CODE = 1
# Fixed-point scale factors for exact sums: integer units per mile, minute or dollar.
UNIT_SCALES = {"miles": 1000, "minutes": 60, "fare": 1000}
TARIFF_SCHEMA = (
    "service_type string, trip_count bigint, base_fare double, per_mile double, "
    "per_minute double, rmse double"
)


def fit_tariffs(trips: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Regress fare on miles and minutes for each service, using valid standard-rate trips.

    The intercept is the base fare. A single aggregation computes exact sums and sums of products,
    so the singularity check is also exact. If there is no unique solution, the three coefficients
    and the RMSE are null.
    """
    is_standard = f"rate_code_id = {STANDARD_RATE_CODE}"
    valid_df = trips.filter(
        f"{is_standard} AND {limits.condition('duration', 'distance', 'fare')}"
    )
    scaled_df = valid_df.select(
        "service_type",
        expr(f"bigint(trip_distance * {UNIT_SCALES['miles']}) AS miles"),
        trip_seconds().alias("minutes"),
        expr(f"bigint(fare_amount * {UNIT_SCALES['fare']}) AS fare"),
    )
    terms = [(name,) for name in UNIT_SCALES] + list(
        combinations_with_replacement(UNIT_SCALES, 2)
    )
    sums = scaled_df.groupBy("service_type").agg(
        expr("count(*) AS trip_count"),
        *(
            expr(f"sum(CAST({' * '.join(t)} AS decimal(28,0))) AS {'_'.join(t)}")
            for t in terms
        ),
    )
    tariffs = (
        (row.service_type, row.trip_count, *_solve_normal_equations(row))
        for row in sums.collect()
    )
    return create_small_dataframe(trips.sparkSession, tariffs, TARIFF_SCHEMA)


def _solve_normal_equations(sums: Row) -> tuple[float | None, ...]:
    """Return one service's ``(base_fare, per_mile, per_minute, rmse)``, all None if singular."""

    def mean(*names: str) -> Fraction:
        scale = math.prod(UNIT_SCALES[name] for name in names)
        return Fraction(sums["_".join(names)]) / (scale * sums.trip_count)

    def covariance(x: str, y: str) -> Fraction:
        return mean(x, y) - mean(x) * mean(y)

    var_miles = covariance("miles", "miles")
    var_minutes = covariance("minutes", "minutes")
    cov_miles_minutes = covariance("miles", "minutes")
    cov_miles_fare = covariance("miles", "fare")
    cov_minutes_fare = covariance("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes**2
    if determinant == 0:
        return None, None, None, None
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / determinant
    base_fare = mean("fare") - per_mile * mean("miles") - per_minute * mean("minutes")
    mse = (
        covariance("fare", "fare")
        - per_mile * cov_miles_fare
        - per_minute * cov_minutes_fare
    )
    return float(base_fare), float(per_mile), float(per_minute), math.sqrt(mse)
