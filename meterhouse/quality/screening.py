"""Trip validation: quarantine implausible trips and keep the rest for reporting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterhouse.functions.labels import concat_true_condition_names
from meterhouse.tables import Warehouse
from meterhouse.warehouse.zones import with_known_zone_flag


@dataclass(frozen=True)
class TripLimits:
    """Upper bounds on the duration, distance and fare of a plausible trip."""

    max_seconds: int = 6 * 3600
    max_miles: float = 100
    max_fare: float = 500

    def rules(self) -> dict[str, str]:
        """Return the SQL predicates that a plausible trip must satisfy, keyed by rule name."""
        duration_seconds = "CAST(dropoff_datetime - pickup_datetime AS bigint)"
        return {
            "duration": f"{duration_seconds} > 0 AND {duration_seconds} <= {self.max_seconds}",
            "distance": f"trip_distance > 0 AND trip_distance <= {self.max_miles}",
            "fare": f"fare_amount > 0 AND fare_amount <= {self.max_fare}",
        }

    def condition(self, *rule_names: str) -> str:
        """Return a SQL predicate that requires all of the named rules to pass."""
        return " AND ".join(self.rules()[name] for name in rule_names)


DEFAULT_LIMITS = TripLimits()


def with_rejection_reasons(
    trips: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add a ``reasons`` column listing each trip's failed rules; a null result is a failure."""
    rules = {**limits.rules(), "zone": "pickup_known AND dropoff_known"}
    reasons = concat_true_condition_names(
        {name: f"({rule}) IS NOT TRUE" for name, rule in rules.items()}
    )
    with_zone_flags = with_known_zone_flag(
        trips, zones, "pickup_location_id", "pickup_known"
    )
    with_zone_flags = with_known_zone_flag(
        with_zone_flags, zones, "dropoff_location_id", "dropoff_known"
    )
    return with_zone_flags.withColumn("reasons", reasons).drop(
        "pickup_known", "dropoff_known"
    )


def screen_trips(
    warehouse: Warehouse,
    trips: DataFrame,
    zones: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``plausible_trips`` and ``quarantined_trips`` in one pass, and return both."""
    screened = with_rejection_reasons(trips, zones, limits)
    plausible, quarantined = warehouse.split(screened, "screened_trips", "reasons = ''")
    return (
        warehouse.link("plausible_trips", plausible, trips.schema).read(),
        warehouse.link("quarantined_trips", quarantined, screened.schema).read(),
    )
