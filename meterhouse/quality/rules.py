"""Data quality check definitions for the warehouse."""

from meterhouse.functions.labels import VENDOR_NAMES
from meterhouse.quality.checks import AcceptedValues, NotNull, Relationship, Unique

# Payment type 6 (voided trip) is a defined code, but is not accepted in the fact table.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)

WAREHOUSE_CHECKS = (
    Unique("dim_zones", "location_id"),
    NotNull("dim_zones", "location_id"),
    Unique("dim_vendors", "vendor_id"),
    NotNull("dim_vendors", "vendor_id"),
    Unique("fact_trips", "trip_id"),
    NotNull("fact_trips", "trip_id"),
    AcceptedValues("fact_trips", "service_type", ("green", "yellow")),
    NotNull("fact_trips", "service_type"),
    NotNull("fact_trips", "vendor_id"),
    Relationship("fact_trips", "pickup_location_id", "dim_zones", "location_id"),
    Relationship("fact_trips", "dropoff_location_id", "dim_zones", "location_id"),
    NotNull("fact_trips", "pickup_datetime"),
    NotNull("fact_trips", "total_amount"),
    AcceptedValues("fact_trips", "payment_type", ACCEPTED_PAYMENT_TYPES),
)

# Code lists documented by the publisher but not enforced during a build.
DOCUMENTED_CODES = (
    AcceptedValues("fact_trips", "vendor_id", tuple(VENDOR_NAMES)),
    AcceptedValues("fact_trips", "rate_code_id", (1, 2, 3, 4, 5, 6)),
    AcceptedValues("fact_trips", "trip_type", (1, 2)),
    AcceptedValues("fact_trips", "store_and_fwd_flag", ("Y", "N")),
)

# Columns that look unique and are mistakenly used as join keys.
CANDIDATE_KEYS = (Unique("dim_zones", "zone"), Unique("staged_trips", "trip_id"))
