"""A small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed lines and invalid JSON.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.months import as_month
from meterhouse.services import GREEN, YELLOW
from meterhouse.sources.dataset import SCHEMAS
from tests.builders import (
    DEFAULT_PICKUP_TIME,
    DEFAULT_TRIP,
    ZONES,
    line,
    raw_rows,
    make_timed_trip,
    make_trip,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
MONTHS = [
    as_month(text) for text in ("2019-01", "2019-03", "2019-12", "2020-01", "2020-12")
]
# Covers midnight, month and year boundaries, both DST transitions and a pre-epoch timestamp.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 50),
    datetime(2019, 1, 1),
    datetime(2019, 1, 31, 23, 59, 55),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 12, 31, 23, 59, 55),
    datetime(2020, 1, 31, 12),
    datetime(2020, 11, 26, 9),
    datetime(2020, 12, 3, 23, 30),
]


def write_edge_case_dataset(data_dir):
    """Write all raw tables to ``data_dir``."""
    rng = random.Random(7)
    files, lines = _generate_files(rng)
    tables = {
        GREEN.table_name: raw_rows(
            GREEN, [*_generate_trips(rng, 150), make_trip(ratecodeid=2**40)]
        ),
        YELLOW.table_name: raw_rows(YELLOW, _generate_trips(rng, 400)),
        "taxi_zone_lookup": ZONES,
        "trip_files": files,
        "trip_file_lines": lines,
        "backfill_requests": _generate_requests(),
        "product_responses": _generate_responses(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))


def write_table(data_dir, name, rows):
    """Write one raw table to Parquet with its declared schema."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def _generate_trips(rng, count):
    """Generate low-cardinality trips with many exact and near duplicates, reversals and collisions."""
    trips = [
        *(make_trip(file_month=month) for month in MONTHS for _ in range(count // 10)),
        make_trip(pulocationid=12, dolocationid=3, file_month=MONTHS[3]),
        make_trip(dropoff_datetime=None),
        make_trip(
            pickup_datetime=None,
            dropoff_datetime=DEFAULT_PICKUP_TIME,
            file_month=MONTHS[3],
        ),
    ]
    for _ in range(count):
        trip = make_timed_trip(
            rng.choice(EDGE_CASE_TIMESTAMPS)
            + timedelta(seconds=rng.choice([0, 5, 10, 16, 1800, 3601])),
            rng.choice([-60, 0, 5, 600, 604, 1800, 21600, 21601, 3 * 86400]),
            file_month=rng.choice(MONTHS),
            vendorid=rng.choice([1, 1, 1, 5]),
            pulocationid=rng.choice([1, 1, 12, 23, 999]),
            dolocationid=rng.choice([1, 3, 23, 23, 0]),
            trip_distance=rng.choice(
                [1.5, 1.5004, 3.0, 0.0, 0.0005, 100.0, 12345678.9]
            ),
            fare_amount=rng.choice([7.0, 12.5, 500.0, 500.0005, -7.0]),
        )
        for _ in range(rng.choice([1, 1, 2, 4])):
            trip = trip | {
                "file_month": rng.choice(MONTHS),
                "total_amount": rng.choice([9.3, 9.3, -9.3, 0.0, 1.0005, None]),
                "tip_amount": rng.choice([1.0, 1.4, 3.0]),
                "payment_type": rng.choice([1, 1, 1, 2, 6, 0]),
                "store_and_fwd_flag": rng.choice(["N", "N", "y", " N", "Ü"]),
            }
            if rng.random() < 0.3:
                trip = trip | {rng.choice(list(DEFAULT_TRIP)[1:]): None}
            trips.append(trip)
    return trips


def _generate_files(rng):
    files, lines = [], []
    for service in (GREEN, YELLOW):
        common_columns = list(service.common_columns)
        header = ",".join(service.columns())
        trips = _generate_trips(rng, 20)

        def sample_lines(columns=common_columns, trips=trips):
            return [line(trip, columns) for trip in rng.sample(trips, 25)]

        def make_line(columns=common_columns, **overrides):
            return line(make_trip(**overrides), columns)

        malformed_lines = [
            *(
                make_line(fare_amount=text)
                for text in ("1e3", " 7", "NaN", "-", "1.2.3", "+7", "7d")
            ),
            *(make_line(passenger_count=text) for text in ("2.5", "3000000000", "-.")),
            make_line(pickup_datetime="2019-02-30 08:00:00", tip_amount="$1"),
            make_line(dropoff_datetime="2019-01-15T08:00:00"),
            make_line(dropoff_datetime="2019-01-15"),
            make_line(payment_type="CRD", vendorid=2),
            make_line(congestion_surcharge="0\r", vendorid=4),
            make_line(pulocationid="Z1"),
            header,
            header,
            "",
            " ",
            make_line()[:40],
            make_line() * 50,
        ]
        noncanonical_lines = [
            make_line(
                fare_amount="7.", passenger_count="2.00", extra=".5", payment_type="1."
            ),
            make_line(
                vendorid="01", trip_distance="0.00050000000049", store_and_fwd_flag='"N'
            ),
        ]
        contents = {
            "2019-01": (header, [*sample_lines(), "", *noncanonical_lines]),
            "2019-02": (header.upper(), sample_lines()),
            "2019-03": (
                ",".join(reversed(service.columns())),
                sample_lines(common_columns[::-1]),
            ),
            "2019-05": (header, []),
            "2019-06": (header, [*sample_lines(), *malformed_lines]),
            "2019-07": (header, [*sample_lines(), header, header]),
            "2019-12": (
                f"{header},Airport Fee",
                [f"{text},1.25" for text in sample_lines()],
            ),
            "2020-01": (header.rpartition(",")[0], sample_lines(common_columns[:-1])),
            "2020-02": (header, [f"{text},resent," for text in sample_lines()]),
            "2020-12": (header, [*sample_lines(), *noncanonical_lines]),
        }
        for month, (file_header, file_lines) in contents.items():
            name = f"{service.table_name}_{month}.csv.gz"
            arrived_at = datetime(rng.choice([2019, 2020]), rng.choice([1, 12]), 1)
            files.append((name, service.name, as_month(month), arrived_at, file_header))
            lines += [
                (3 * (len(lines) + n) - 100, name, text)
                for n, text in enumerate(file_lines)
            ]
    return files, lines


def _generate_requests():
    month_ranges = [
        ("2020-12", "2021-1"),
        ("2019-2", "2020-02"),
        ("2018-11", "2019-03"),
        ("2019-05", "2019-04"),
        ("0000-01", "2019-01"),
        ("0001-01", "0001-02"),
        ("2019-01\n", "2019-02"),
        ("2019-00", "2019-13"),
        (None, "2019-01"),
    ]
    return [
        (100 - 2 * i - j, datetime(2021, 1, 1 + i // 2), service.name, *months)
        for i, months in enumerate(month_ranges)
        for j, service in enumerate((GREEN, YELLOW))
    ]


def _generate_responses():
    products = [
        {"id": 1, "brand": "Åke", "price": 1.005, "tags": ["a", "a"], "stock": 3},
        {"id": 1, "brand": "A\u030ake", "price": "2.50", "tags": []},
        {
            "id": 2,
            "price": 10,
            "bundle": {"brand": "Inner", "price": 99},
            "Brand": "Other",
        },
        {
            "id": 3,
            "brand": None,
            "price": None,
            "title": 5,
            "tags": ["a", 1],
            "stock": 1.5,
        },
        {
            "id": "4",
            "brand": "N/A",
            "price": "on request",
            "category": {"z": 1, "a": [True]},
        },
        {"id": 2**63, "brand": "", "price": -0.125, "tags": "a"},
        {"id": -(2**63), "brand": 12.5, "price": " 3", "category": False},
        {"brand": ["x", "y"], "price": 100.0, "tags": [None]},
        "not a product",
        None,
    ]
    page = {"products": products, "total": len(products)}
    responses = [
        (200, json.dumps(page)),
        (
            200,
            json.dumps(
                page | {"products": products[::-1]}, indent=2, ensure_ascii=False
            ),
        ),
        (200, '{"products": [{"id": 2, "brand": "Late", "price": 1.5e2}]}'),
        (503, json.dumps(page)),
        (200, json.dumps(page)[:-20]),
        (200, json.dumps(page) + " trailing"),
        (200, json.dumps(page) * 2),
        (200, json.dumps([page])),
        (200, '{"products": []}'),
        (200, '{"products": {"id": 1}}'),
        (200, '{"Products": [{"id": 1}]}'),
        (200, ""),
        (200, None),
    ]
    return [
        (n, datetime(2021, 1, 9 - n // 2), *response)
        for n, response in enumerate(responses)
    ]
