"""Tests for casts, field parsing, hashes, labels and date arithmetic."""

import itertools
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from meterhouse.functions import keys, labels, times
from meterhouse.functions.casts import amount_sql, safe_cast_sql, strict_cast_sql
from meterhouse.functions.fields import (
    NUMBER_PATTERN,
    parse_field_sql,
    format_double_sql,
)
from meterhouse.functions.quoting import literal, quoted
from meterhouse.months import as_month, months_in_range
from meterhouse.services import METERED_KEY, RIDE_KEY, YELLOW
from meterhouse.session import create_small_dataframe
from tests.builders import make_fact_df, make_raw_df, make_trip, values


def evaluate_expression(spark, expression, inputs, data_type):
    """Evaluate an expression over column ``x`` for each input, preserving order."""
    df = create_small_dataframe(spark, ([value] for value in inputs), f"x {data_type}")
    select = df.selectExpr if isinstance(expression, str) else df.select
    return [result for (result,) in select(expression).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_amount_cast_rounds_shortest_repr_half_away_from_zero(spark, either_mode):
    rng = random.Random(1)
    numbers = [
        0.5005,
        -0.5005,
        1.0005,
        0.0004999996,
        -0.0,
        999999999.999,
        123456789012.3455,
    ]
    numbers += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), rng.randint(0, 5))
        for _ in range(5000)
    ]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.001"), ROUND_HALF_UP) for x in numbers
    ]
    assert evaluate_expression(spark, amount_sql("x"), [*numbers, None], "double") == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("value", "source", "target"),
    [
        (float("nan"), "double", "decimal(18,3)"),
        (float("-inf"), "double", "decimal(18,3)"),
        (1e15, "double", "decimal(18,3)"),
        (2**31, "bigint", "int"),
        ("abc", "string", "bigint"),
    ],
)
def test_invalid_cast_returns_null_if_safe_and_raises_if_strict(
    spark, either_mode, value, source, target
):
    assert evaluate_expression(
        spark, safe_cast_sql("x", source, target), [value], source
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        evaluate_expression(
            spark, strict_cast_sql("x", source, target), [value], source
        )


def test_double_to_int_cast_rounds_to_nearest_integer(spark):
    assert evaluate_expression(
        spark, safe_cast_sql("x", "double", "int"), [1.0, 2.5, 2.7], "double"
    ) == [1, 2, 3]


def test_numbers_parse_only_when_matching_number_pattern(spark, either_mode):
    strings = [
        "".join(p) for n in range(5) for p in itertools.product("-.05e+ d", repeat=n)
    ]
    strings += [
        "NaN",
        "Infinity",
        "0x1p3",
        "1\n",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1." + "0" * 400,
    ]
    expected = [
        Decimal(text) if re.fullmatch(NUMBER_PATTERN, text) else None
        for text in strings
    ]

    def parse_as(data_type):
        return evaluate_expression(
            spark, parse_field_sql("x", data_type), strings, "string"
        )

    assert parse_as("decimal(38,9)") == expected
    assert parse_as("double") == [None if n is None else float(n) for n in expected]
    assert parse_as("int") == [None if n is None or n % 1 else int(n) for n in expected]


@pytest.mark.parametrize(
    ("data_type", "largest", "too_large"),
    [
        ("int", "2147483647.0", "2147483648"),
        ("bigint", "-9223372036854775808", "9223372036854775808.0"),
        ("decimal(18,3)", "999999999999999.9994", "999999999999999.9995"),
        ("double", "1" + "0" * 308, "1" + "0" * 309),
    ],
)
def test_numeric_overflow_parses_to_null(spark, data_type, largest, too_large):
    in_range, out_of_range = evaluate_expression(
        spark, parse_field_sql("x", data_type), [largest, too_large], "string"
    )
    assert in_range is not None
    assert out_of_range is None


def test_invalid_or_incomplete_timestamps_parse_to_null(spark):
    invalid = [
        "2019-02-30 00:00:00",
        "2019-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2019-01-01",
    ]
    invalid += ["2019-1-1 00:00:00", "2019-01-01 00:00:00.5", "2019-01-01 00:00:00 "]
    strings = ["2019-03-10 02:30:00", *invalid]
    parsed = evaluate_expression(
        spark, parse_field_sql("x", "timestamp_ntz"), strings, "string"
    )
    assert parsed == [datetime(2019, 3, 10, 2, 30), *[None] * len(invalid)]


def test_doubles_are_formatted_without_scientific_notation(spark):
    numbers = [
        0.0,
        7.0,
        0.25,
        0.001,
        0.0005,
        -1.25e-9,
        1e7,
        12345678.9,
        -30514998.39,
        1.5e20,
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate_expression(
        spark, format_double_sql("x"), [*numbers, None], "double"
    ) == [*expected, None]


def test_persisted_hashes_are_stable(spark):
    raw_df = make_raw_df(spark, [make_trip()])
    hex_hash = keys.row_hash_hex(raw_df, YELLOW.columns(METERED_KEY))
    binary_hash = keys.row_hash_binary(raw_df, YELLOW.columns(RIDE_KEY))
    assert tuple(raw_df.select(hex_hash, binary_hash).first()) == (
        "413207bd2cdf4741bb6817ea63bc27ba",
        bytes.fromhex("2f05132b4e806689fe13a7da77d089de"),
    )
    assert values(make_fact_df(spark, [make_trip()]), "trip_id") == [
        "b6fb5a8a4f810241e4de17efa284d81e"
    ]


@pytest.mark.parametrize(("separator", "hashes"), [("", 1), ("|", 2)])
def test_separator_prevents_hash_collision_of_concatenated_zone_ids(
    spark, separator, hashes
):
    raw_df = make_raw_df(
        spark, [make_trip(), make_trip(pulocationid=12, dolocationid=3)]
    )
    row_id = keys.row_hash_hex(raw_df, YELLOW.columns(RIDE_KEY), separator=separator)
    assert raw_df.select(row_id).distinct().count() == hashes


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_small_dataframe(
        spark, [(1, None), (None, 1), (None, None)], "a int, b int"
    )
    assert df.select(keys.fingerprint(["a", "b"])).distinct().count() == 3


def test_unmapped_codes_return_null(spark):
    vendors = evaluate_expression(
        spark, labels.vendor_name_sql("x"), [4, 5, None], "int"
    )
    payments = evaluate_expression(
        spark, labels.payment_type_name_sql("x"), [6, 0, None], "int"
    )
    assert (vendors, payments) == (
        ["Unknown Vendor", None, None],
        ["Voided trip", None, None],
    )


def test_zone_label_is_never_null(spark):
    assert evaluate_expression(
        spark, labels.zone_label("NULL", "x"), ["X", None], "string"
    ) == [" / X", " / "]


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [datetime(2019, 3, 10, 2, 45), datetime(1969, 12, 31, 23, 59, 59)]

    def evaluate(expression):
        return evaluate_expression(spark, expression, timestamps, "timestamp_ntz")

    assert evaluate(times.truncate_to_day("x")) == [
        datetime(2019, 3, 10),
        datetime(1969, 12, 31),
    ]
    bucket_starts = [datetime(2019, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 30)]
    assert evaluate(times.time_bucket_start("x", 1800)) == bucket_starts
    assert evaluate(times.epoch_seconds("x")) == [1552185900, -1]
    assert evaluate(times.month_key("x")) == ["2019-03", "1969-12"]


def test_month_ranges_cross_years_and_may_be_empty(spark):
    months = [date(2019, 11, 1), date(2019, 12, 1), date(2020, 1, 1)]
    range_expr = times.month_range("DATE '2019-11-30'", "x")
    end_dates = [date(2020, 1, 5), date(2019, 10, 1), None]
    assert evaluate_expression(spark, range_expr, end_dates, "date") == [months, [], []]
    assert months_in_range("2019-11", "2020-1") == months
    assert months_in_range("2020-01", "2019-11") == []


@pytest.mark.parametrize(
    "text", ["2019-13", "2019-00", "0000-01", "19-01", "2019-01 ", "May", None]
)
def test_invalid_months_are_rejected(spark, text):
    assert evaluate_expression(spark, times.parse_month("x"), [text], "string") == [
        None
    ]
    with pytest.raises(ValueError, match="Invalid month"):
        as_month(text)


def test_quoting_preserves_special_characters(spark):
    text = 'it\'s a \\n `tick` "quote" ${env:HOME} {brace}\n'
    row = spark.sql(f"SELECT {literal(text)} AS {quoted('a `b`.c')}").first()
    assert row.asDict() == {"a `b`.c": text}
