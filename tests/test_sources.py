"""Tests for restoring, landing and reading source files."""

import gzip
import io
import json
import urllib.error
import urllib.request
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from meterhouse import folders
from meterhouse.reports.products import avg_price_by_brand
from meterhouse.services import GREEN, TEXT_ID_TYPES, YELLOW
from meterhouse.session import create_small_dataframe
from meterhouse.sources import products, transfer, trip_files
from meterhouse.sources.archive import restore_files
from meterhouse.sources.external import read_external_tables
from meterhouse.sources.inference import infer_columns
from meterhouse.sources.landing import land_files, readable_path
from meterhouse.sources.lookups import (
    load_zone_lookup,
    read_lookup_csv,
    write_lookup_csv,
)
from meterhouse.sources.parquet import scan_parquet_by_name
from meterhouse.sources.trip_files import list_trip_files
from meterhouse.sources.typed_csv import (
    CsvReadOptions,
    read_validated_rows,
    summarize_file_validation,
)
from tests.builders import (
    EDGE_CASE_RESPONSE_BODIES,
    collect_multiset,
    line,
    local_path,
    write_source_file,
    make_trip,
)

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))
FILES_SCHEMA = "service string, file_name string, header_line string"
LINES_SCHEMA = "file_name string, line_id bigint, line_text string"


def test_parallel_restore_preserves_line_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    line_texts = [f"{index} €\r" if index % 7 else "" for index in range(30000)]
    line_rows = [
        ("big.gz", 5 * index - 99, text) for index, text in enumerate(line_texts)
    ]
    files_df = create_small_dataframe(
        spark,
        [("green", "big.gz", "head"), ("yellow", "bare.gz", "only")],
        FILES_SCHEMA,
    )
    restore_files(
        files_df,
        create_small_dataframe(spark, line_rows[::-1], LINES_SCHEMA),
        str(tmp_path),
    )

    restored = {
        path.name: gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*")
    }
    assert restored == {
        "big.gz": "\n".join(["head", *line_texts, ""]).encode(),
        "bare.gz": b"only\n",
    }


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = create_small_dataframe(
        spark, [("green", "../../escape", "head")], FILES_SCHEMA
    )
    with pytest.raises(Exception, match="Bad name"):
        restore_files(
            files_df,
            create_small_dataframe(spark, [], LINES_SCHEMA),
            str(tmp_path / "inner"),
        )


def test_landing_is_lossless_idempotent_and_leaves_no_partial_files(spark, tmp_path):
    source_dir = tmp_path / "the source"
    landing_dir = tmp_path / "the landing"
    compressed = write_source_file(
        source_dir, JANUARY, [make_trip(), "", "damaged \r line"]
    ).read_bytes()
    write_source_file(source_dir, FEBRUARY, []).write_bytes(compressed[:-12])
    decompressed = gzip.decompress(compressed)

    for _ in range(2):
        service_months = [(YELLOW, month) for month in (FEBRUARY, MARCH, JANUARY)]
        report = land_files(spark, str(source_dir), str(landing_dir), service_months)
        assert [entry[3:6] for entry in report] == [
            ("failed", None, None),
            ("missing", None, None),
            ("landed", len(decompressed), 4),
        ]
        landed = {
            path.name: path.read_bytes() for path in (landing_dir / "yellow").iterdir()
        }
        assert landed == {"yellow_tripdata_2019-01.csv": decompressed}


@pytest.mark.parametrize(
    ("code", "status"), [(200, "landed"), (404, "missing"), (500, "failed")]
)
def test_fetch_maps_http_code_to_status(tmp_path, monkeypatch, code, status):
    def fake_urlopen(url, timeout):
        if code != 200:
            raise urllib.error.HTTPError(url, code, "made up for the test", None, None)
        return io.BytesIO(gzip.compress(b"head\nno line end"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "RETRY_PAUSES_SECONDS", (0, 0))
    result = transfer.fetch_and_decompress(
        "https://example.org/a.csv.gz", str(tmp_path / "a.csv")
    )
    assert result["status"] == status
    assert result.get("line_count") == (2 if code == 200 else None)
    assert len(list(tmp_path.iterdir())) == (code == 200)


def test_fetch_retries_transient_http_error(tmp_path, monkeypatch):
    errors = [urllib.error.HTTPError("", 503, "made up for the test", None, None)]

    def fake_urlopen(url, timeout):
        if errors:
            raise errors.pop()
        return io.BytesIO(gzip.compress(b"head\n"))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "RETRY_PAUSES_SECONDS", (0,))
    result = transfer.fetch_and_decompress(
        "https://example.org/a.csv.gz", str(tmp_path / "a.csv")
    )
    assert result["status"] == "landed"


def test_oversized_header_raises_instead_of_truncating(spark, tmp_path):
    write_source_file(
        tmp_path, JANUARY, [], header="x" * (folders.MAX_FIRST_LINE_BYTES + 1)
    )
    with pytest.raises(ValueError, match="first line"):
        list_trip_files(spark, str(tmp_path))


def test_download_is_deleted_on_context_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(transfer, "WEB_SCHEMES", ("file://",))
    source_path = tmp_path / "zones.csv"
    source_path.write_text("id\n1\n")
    with readable_path(spark, source_path.as_uri()) as path:
        assert collect_multiset(read_lookup_csv(spark, path)) == {(1,): 1}
    assert not local_path(path).exists()
    assert source_path.exists()


def test_large_compressed_file_is_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trip_files, "MAX_PACKED_BYTES_PER_TASK", 1000)
    write_source_file(tmp_path, JANUARY, [make_trip()] * 20000)
    files = list_trip_files(spark, str(tmp_path))
    read_options = CsvReadOptions(YELLOW, TEXT_ID_TYPES)
    validated_df = read_validated_rows(spark, files, read_options)
    assert max(collect_multiset(validated_df, "spark_partition_id()").values()) < 10000
    assert list(
        summarize_file_validation(validated_df, files, read_options).values()
    ) == [(20000, None, 18)]


def test_external_tables_map_columns_by_position_and_preserve_files(
    spark, warehouse, tmp_path
):
    long_line = line(make_trip(passenger_count="2.0")) + ",x" * 1_100_000
    write_source_file(tmp_path, JANUARY, [long_line], header="any,header")
    write_source_file(tmp_path, FEBRUARY, [make_trip(), "1,2"])
    landing_dir = tmp_path / "landing"
    land_files(
        spark, str(tmp_path), str(landing_dir), [(YELLOW, JANUARY), (YELLOW, FEBRUARY)]
    )

    for _ in range(2):
        external_df = read_external_tables(
            warehouse, YELLOW, list_trip_files(spark, str(landing_dir))
        )
        assert collect_multiset(external_df, "passenger_count", "total_amount") == {
            (2, Decimal("9.3")): 1
        }
    assert not warehouse.table("yellow_tripdata_2019_02_ext").exists()
    spark.sql(f"DROP TABLE {warehouse.full_name('yellow_tripdata_2019_01_ext')}")
    assert len(list((landing_dir / "yellow").iterdir())) == 2


def test_schema_inference_selects_narrowest_compatible_type(spark, tmp_path):
    columns = {
        "whole": ("1", "-20", "bigint"),
        "pointed": ("1", "1.0", "double"),
        "huge": ("1", "9" * 20, "double"),
        "time": ("2019-03-10 02:30:00", "", "timestamp"),
        "no_date": ("2019-01-01 00:00:00", "2019-02-30 00:00:00", "string"),
        "mixed": ("2019-01-01 00:00:00", "1", "string"),
        "padded": ("1", " 1", "string"),
        "blank": ("", "", "string"),
    }
    first_row, second_row, expected_types = zip(*columns.values())
    lines = [",".join(first_row), "", "ragged,line", ",".join(second_row)]
    write_source_file(tmp_path, JANUARY, lines, GREEN, header=",".join(columns))
    files = list_trip_files(spark, str(tmp_path))
    inferred = infer_columns(spark, files).sort("position").collect()
    assert tuple(column.data_type for column in inferred) == expected_types
    assert inferred[0].ragged_lines == 1
    assert (inferred[-1].value_count, inferred[-1].null_count) == (0, 2)


def test_parquet_schema_drift_is_resolved_by_name_in_any_file_order(spark, tmp_path):
    file_specs = {
        "a": ([(1, 2, 12345678.5)], "ID bigint, Fare bigint, code double"),
        "b": (
            [("x", 2.5, 2, "new")],
            "code string, fare double, id bigint, `odd name` string",
        ),
        "c": ([], "id string, unseen string"),
    }
    for name, (rows, schema) in file_specs.items():
        create_small_dataframe(spark, rows, schema).write.parquet(str(tmp_path / name))
    for order in ("abc", "cba"):
        combined_df = scan_parquet_by_name(
            spark, [str(tmp_path / name) for name in order]
        )
        assert combined_df.columns == ["id", "fare", "code", "odd name"]
        assert set(collect_multiset(combined_df)) == {
            (1, 2.0, "12345678.5", None),
            (2, 2.5, "x", "new"),
        }


def test_lookup_readers_preserve_strings_exactly(spark, warehouse, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\r\n'
        '1,"N/A"," The ""Old"", Gåte ","NULL"\r\n'
        '2,,"","two\nlines \\"\r\n',
        encoding="utf-8",
    )
    expected = {(1, "N/A", ' The "Old", Gåte ', "NULL"), (2, None, "", "two\nlines \\")}
    assert (
        set(collect_multiset(load_zone_lookup(warehouse.table("zones"), str(path))))
        == expected
    )
    assert set(collect_multiset(read_lookup_csv(spark, str(path)))) == expected


def test_lookup_writer_quotes_all_strings(spark, tmp_path):
    lookup_df = create_small_dataframe(
        spark, [(1, 'The "Old"', "", None)], "id int, a string, b string, c string"
    )
    write_lookup_csv(lookup_df, str(tmp_path / "zones"))
    (part_file,) = (tmp_path / "zones").glob("part-*")
    assert part_file.read_text() == '"id","a","b","c"\n1,"The ""Old""","",\n'


def feed(spark, response_dir, keys, *bodies):
    for index, body in enumerate(bodies):
        (response_dir / f"{index}.json").write_text(body)
    return products.parse_responses(
        products.read_response_files(spark, str(response_dir)), keys
    )


def test_keep_keys_distinguishes_missing_from_null_and_normalizes_numbers(
    spark, tmp_path, caplog
):
    json_values = [
        "null",
        '""',
        "12.50",
        "1.2e1",
        "1e-7",
        "true",
        '{"b": 1,\n "a": [ "\\u00e9" ]}',
    ]
    items = ", ".join(f'{{"odd key": {value}}}' for value in json_values)
    parsed_df = feed(
        spark, tmp_path, ["odd key"], f'{{"products": [{{}}, {items}]}}', "<html>"
    )
    select_keys = partial(products.keep_keys, keys=["odd key"], default="?")
    product_rows = (
        products.extract_products(parsed_df, select_keys).sort("position").collect()
    )
    expected = ["?", None, "", "12.5", "12", "0.0000001", "true", '{"b":1,"a":["é"]}']
    assert [product["odd key"] for product in product_rows] == expected
    assert "{'not_json': 1}" in caplog.text


def test_parser_keeps_last_duplicate_key_and_rejects_malformed_json(spark, tmp_path):
    parsed_df = feed(spark, tmp_path, ["brand", "price"], *EDGE_CASE_RESPONSE_BODIES)
    assert collect_multiset(parsed_df, "problem") == {(None,): 3, ("not_json",): 2}
    product_rows = collect_multiset(
        products.keep_keys(parsed_df, ["brand", "price"]), "brand", "price"
    )
    assert set(product_rows) == {("A", "1"), ("last", "2"), ('{"z":1,"a":2}', "3")}


def test_feed_without_usable_responses_is_logged(spark, tmp_path, caplog):
    parsed_df = feed(
        spark, tmp_path, products.PRODUCT_KEYS, json.dumps({"message": "closed"})
    )
    assert products.extract_products(parsed_df, products.typed_products).isEmpty()
    assert "{'no_products': 1}" in caplog.text


def test_average_prices_are_exact(spark):
    prices = [
        ("up", "1.005"),
        ("down", "-1"),
        ("down", "-1.01"),
        ("vast", "1" + "0" * 30),
    ]
    prices += [(None, "3"), (None, "1e3"), (None, "N/A"), ("none", None)]
    prices += [("cancelled", "9" * 50 + ".01"), ("cancelled", "-" + "9" * 50)]
    prices += [("just below", ".004" + "9" * 40), ("just below", "0.005")]
    averages_df = avg_price_by_brand(
        create_small_dataframe(spark, prices, "brand string, price string")
    )
    expected = {"up": 1.01, "down": -1.01, "vast": 1e30, None: 3, "none": None}
    assert dict(averages_df.collect()) == expected | {
        "cancelled": 0.01,
        "just below": 0,
    }


def test_price_report_error_names_missing_key(spark):
    with pytest.raises(ValueError, match="kept keys: price"):
        avg_price_by_brand(create_small_dataframe(spark, [], "brand string"))
