"""Test data builders for trips, files and zones. All data is synthetic, including malformed lines."""

import gzip
import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

from meterhouse.months import as_month
from meterhouse.services import GREEN, YELLOW
from meterhouse.session import create_small_dataframe
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.warehouse import models
from meterhouse.warehouse.staging import stage_services

DEFAULT_PICKUP_TIME = datetime(2019, 1, 15, 8)
DEFAULT_TRIP = {
    "file_month": date(2019, 1, 1),
    "vendorid": 1,
    "pickup_datetime": DEFAULT_PICKUP_TIME,
    "dropoff_datetime": DEFAULT_PICKUP_TIME + timedelta(seconds=750),
    "store_and_fwd_flag": "N",
    "ratecodeid": 1,
    "pulocationid": 1,
    "dolocationid": 23,
    "passenger_count": 1,
    "trip_distance": 1.5,
    "fare_amount": 7.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "ehail_fee": None,
    "improvement_surcharge": 0.3,
    "total_amount": 9.3,
    "payment_type": 1,
    "trip_type": 1,
    "congestion_surcharge": None,
}
ZONES = [
    (1, "North", "Quay", "Core"),
    (3, "North", "Quay", "Core"),
    (12, None, 'The "Old", Gate ', "NULL"),
    (23, "Süd", None, ""),
    (40, "N/A", "NA", None),
]
# Three valid responses with duplicate keys, and two with trailing data after the JSON object.
EDGE_CASE_RESPONSE_BODIES = [
    '{"total": 1, "total": 1, "products": [{"id": 1, "brand": "A", "price": 1}]}',
    '{"products": [{"id": 9}], "products": [{"id": 2, "brand": "a", "brand": "last", "price": 2}]}',
    '{"products": [{"id": 3, "brand": [0], "price": 3, "brand": {"z": 1, "a": 2}}]}',
    '{"products": [{"id": 4}]},"end"] junk',
    '{"products": [{"id": 5}]},"end"',
]


def make_trip(**overrides):
    """Return the default trip, keyed by common column names, with ``overrides`` applied."""
    assert set(overrides) <= set(DEFAULT_TRIP)
    return DEFAULT_TRIP | overrides


def make_timed_trip(pickup, seconds=750, **overrides):
    """Return a trip with the given pickup time and duration."""
    dropoff = pickup + timedelta(seconds=seconds)
    return make_trip(pickup_datetime=pickup, dropoff_datetime=dropoff, **overrides)


def raw_rows(service, trips):
    return [
        [trip[name] for name in ("file_month", *service.common_columns)]
        for trip in trips
    ]


def make_raw_df(spark, trips, service=YELLOW):
    return create_small_dataframe(
        spark, raw_rows(service, trips), SCHEMAS[service.table_name]
    )


def make_raw_dfs(spark, yellow=(), green=()):
    return {
        GREEN: make_raw_df(spark, green, GREEN),
        YELLOW: make_raw_df(spark, yellow, YELLOW),
    }


def make_fact_df(spark, yellow=(), green=()):
    return models.fact_trips(stage_services(make_raw_dfs(spark, yellow, green)))


def make_zones_df(spark, zones=ZONES):
    return models.dim_zones(
        create_small_dataframe(spark, zones, SCHEMAS["taxi_zone_lookup"])
    )


def line(trip, columns=YELLOW.common_columns):
    """Format a trip as a CSV line."""
    return ",".join("" if trip[name] is None else str(trip[name]) for name in columns)


def write_source_file(source_dir, month, rows, service=YELLOW, header=None):
    """Write a gzipped monthly CSV file from trip dicts or raw text lines."""
    lines = [
        row if isinstance(row, str) else line(row, service.common_columns)
        for row in rows
    ]
    header = ",".join(service.columns()) if header is None else header
    path = Path(source_dir, service.name, f"{service.csv_name(as_month(month))}.gz")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{text}\n" for text in [header, *lines]).encode())
    )
    return path


def make_incompressible_trips(count):
    """Return trips with random tip amounts so that they compress poorly."""
    rng = random.Random(3)
    return [make_trip(tip_amount=rng.randrange(10**9)) for _ in range(count)]


def truncate_gzip_file(path):
    """Truncate a gzip file, leaving its header readable."""
    path.write_bytes(path.read_bytes()[:-200])


def list_data_files(table):
    return set(local_path(table.location).rglob("*.parquet"))


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.selectExpr(*columns or ["*"]).collect()))


def values(df, column):
    """Return the values of a column in ascending order, nulls first."""
    return [
        value
        for (value,) in df.selectExpr(f"{column} AS value").sort("value").collect()
    ]


def clear_catalog(warehouse):
    """Drop catalog entries but keep data files, simulating a new session without a metastore."""
    for entry in warehouse.spark.catalog.listTables(warehouse.namespace):
        object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
        if not entry.isTemporary:
            warehouse.spark.sql(f"DROP {object_type} {warehouse.full_name(entry.name)}")


def local_path(location):
    return Path(location.removeprefix("file:"))


class Stop(Exception):
    """Raised to simulate a job failure or interruption."""


def stop(*_arguments, **_keywords):
    raise Stop
