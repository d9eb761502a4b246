"""Tests for monthly loads, catch-up runs, Parquet conversion, quarantine and corrections."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from meterhouse import folders
from meterhouse.loading import catch_up as catching_up
from meterhouse.loading.catch_up import catch_up, summarize_audit_by_month
from meterhouse.loading.conversion import convert_to_parquet, output_path
from meterhouse.loading.corrections import upsert_corrections
from meterhouse.loading.monthly import APPEND_ONLY, PARTITIONED, MonthlyLoader
from meterhouse.loading.quarantine import quarantine_bad_lines
from meterhouse.loading.refresh import (
    RefreshError,
    reload_all_lines,
    reload_good_lines,
    reload_whole_files,
)
from meterhouse.loading.withdrawal import withdraw
from meterhouse.plans import upkeep
from meterhouse.plans.statements import statement
from meterhouse.services import YELLOW
from meterhouse.sources.external import validate_and_publish_files
from meterhouse.sources.inference import describe_files
from meterhouse.sources.landing import land_files
from meterhouse.sources.trip_files import list_trip_files, unpack_lines
from meterhouse.tables import Table, Warehouse
from tests.builders import (
    DEFAULT_PICKUP_TIME,
    Stop,
    collect_multiset,
    truncate_gzip_file,
    list_data_files,
    clear_catalog,
    line,
    local_path,
    make_incompressible_trips,
    write_source_file,
    make_raw_df,
    stop,
    make_timed_trip,
    make_trip,
    values,
)
from tests.comparing import assert_same_table, run_sql

PARAMETRIZE_PROFILES = pytest.mark.parametrize(
    "profile", [APPEND_ONLY, PARTITIONED], ids=["append_only", "partitioned"]
)


@pytest.fixture
def source(tmp_path):
    """Write three months with duplicates, corrections and key collisions, and one invalid month."""
    late_trip = make_timed_trip(datetime(2002, 1, 1))
    other_trip = make_timed_trip(DEFAULT_PICKUP_TIME + timedelta(days=20))
    write_source_file(
        tmp_path,
        "2019-01",
        [make_trip(), make_trip(), make_trip(dropoff_datetime=None)],
    )
    write_source_file(tmp_path, "2019-02", [other_trip, make_trip(fare_amount="$7")])
    write_source_file(
        tmp_path,
        "2019-03",
        [
            late_trip,
            make_trip(pickup_datetime=None, dropoff_datetime=DEFAULT_PICKUP_TIME),
        ],
    )
    write_source_file(
        tmp_path,
        "2019-05",
        [
            late_trip,
            other_trip,
            make_trip(fare_amount=8.0),
            make_trip(pulocationid=12, dolocationid=3),
        ],
    )
    return str(tmp_path)


@PARAMETRIZE_PROFILES
def test_backfill_matches_incremental_loads(spark, source, profile):
    backfill_loader, incremental_loader = (
        MonthlyLoader(Warehouse.fresh(spark), source, profile) for _ in range(2)
    )
    loads = backfill_loader.backfill("yellow", "2019-01", "2019-05")
    assert loads == [
        incremental_loader.load_month("yellow", f"2019-{month}")
        for month in range(1, 6)
    ]
    assert collect_multiset(backfill_loader.table(YELLOW).read()) == collect_multiset(
        incremental_loader.table(YELLOW).read()
    )

    corrected_fare_rows = 1 if profile is APPEND_ONLY else 0
    assert [(load.status, load.rows_read, load.rows_inserted) for load in loads] == [
        ("loaded", 3, 3),
        ("failed", 0, 0),
        ("loaded", 2, 1),
        ("missing", 0, 0),
        ("loaded", 4, 1 + corrected_fare_rows),
    ]


@PARAMETRIZE_PROFILES
def test_load_is_idempotent_across_sessions(warehouse, source, profile):
    loader = MonthlyLoader(warehouse, source, profile)
    initial_loads = loader.run_scheduled(
        YELLOW, *(datetime(2019, month, 1, 10) for month in (3, 1, 3))
    )
    assert [load.rows_inserted for load in initial_loads] == [2, 2, 0]

    clear_catalog(warehouse)
    repeated_loads = loader.backfill(YELLOW, "2019-01", "2019-03")
    for load in repeated_loads:
        assert (load.rows_before, load.rows_inserted, load.rows_after) == (4, 0, 4)


@PARAMETRIZE_PROFILES
def test_load_recovers_from_partial_commit(
    warehouse, tmp_path, profile, monkeypatch, configure
):
    def move_one_file_then_fail(_spark, source, target):
        file = next(local_path(source).rglob("*.parquet"))
        (local_path(target) / file.parent.name).mkdir()
        stop(file.rename(local_path(target) / file.parent.name / file.name))

    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    write_source_file(
        tmp_path,
        "2019-01",
        [
            make_trip(tip_amount=1.0),
            make_trip(tip_amount=2.0),
            make_trip(tip_amount=2.0),
        ],
    )
    loader = MonthlyLoader(warehouse, str(tmp_path), profile)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "move_data_files", move_one_file_then_fail)
        loader.load_month(YELLOW, "2019-01")

    clear_catalog(warehouse)
    assert loader.load_month(YELLOW, "2019-01").rows_after == 3
    assert values(loader.table(YELLOW).read(), "tip_amount") == [1, 2, 2]


def test_load_rejects_table_created_with_different_profile(warehouse, source):
    MonthlyLoader(warehouse, source, APPEND_ONLY).create_table(YELLOW)
    clear_catalog(warehouse)
    with pytest.raises(ValueError, match="another layout"):
        MonthlyLoader(warehouse, source, PARTITIONED).load_month(YELLOW, "2019-01")
    assert warehouse.read(YELLOW.table_name).isEmpty()


@pytest.mark.parametrize(
    ("service", "month"), [("blue", "2019-01"), ("yellow", "2019-13")]
)
def test_invalid_parameters_are_rejected_before_any_write(
    warehouse, source, service, month
):
    with pytest.raises(ValueError, match="expected"):
        MonthlyLoader(warehouse, source).load_month(service, month)
    assert not list(local_path(warehouse.folder).iterdir())


def test_reversed_month_range_loads_nothing(warehouse, source):
    assert MonthlyLoader(warehouse, source).backfill(YELLOW, "2019-03", "2019-01") == []


@pytest.mark.parametrize("lands", [False, True], ids=["in_place", "landed"])
def test_corrupt_file_does_not_block_other_months(warehouse, tmp_path, lands):
    truncate_gzip_file(
        write_source_file(tmp_path, "2019-01", make_incompressible_trips(5000))
    )
    write_source_file(tmp_path, "2019-02", []).write_text("not gzip at all")
    write_source_file(tmp_path, "2019-03", [make_trip(vendorid=2)])
    landing_dir = str(tmp_path / "landing") if lands else None
    loader = MonthlyLoader(warehouse, str(tmp_path), PARTITIONED, landing_dir)
    loads = loader.backfill(YELLOW, "2019-01", "2019-03")
    assert [load.status for load in loads] == ["failed", "failed", "loaded"]
    assert values(loader.table(YELLOW).read(), "vendorid") == ["2"]
    assert warehouse.table("yellow_tripdata_2019_03_ext").exists() == lands


def test_catch_up_skips_completed_months_and_resumes_after_interruption(
    spark, source, monkeypatch
):
    reference_loader, interrupted_loader = (
        MonthlyLoader(Warehouse.fresh(spark), source) for _ in range(2)
    )
    expected = collect_multiset(
        summarize_audit_by_month(
            catch_up(reference_loader, YELLOW, "2019-01", "2019-06")
        )
    )

    catch_up(interrupted_loader, YELLOW, "2019-01", "2019-02")
    write_source_file(source, "2019-01", [make_trip(vendorid=4)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(catching_up, "audit_frame", stop)
        catch_up(interrupted_loader, YELLOW, "2019-01", "2019-03")
    clear_catalog(interrupted_loader.warehouse)

    assert (
        collect_multiset(
            summarize_audit_by_month(
                catch_up(interrupted_loader, YELLOW, "2019-01", "2019-06")
            )
        )
        == expected
    )
    assert collect_multiset(
        interrupted_loader.table(YELLOW).read()
    ) == collect_multiset(reference_loader.table(YELLOW).read())


def test_next_catch_up_loads_late_arriving_and_repaired_files(warehouse, tmp_path):
    loader = MonthlyLoader(warehouse, str(tmp_path))
    truncate_gzip_file(
        write_source_file(tmp_path, "2019-02", make_incompressible_trips(5000))
    )
    write_source_file(tmp_path, "2019-03", [make_trip()])
    catch_up(loader, YELLOW, "2019-01", "2019-03")

    write_source_file(tmp_path, "2019-01", [make_trip(), make_trip(vendorid=2)])
    write_source_file(tmp_path, "2019-02", [make_trip(vendorid=4)])
    audit_df = catch_up(loader, YELLOW, "2019-01", "2019-03")
    assert sorted(
        collect_multiset(
            audit_df, "run_number", "month(file_month)", "status", "rows_after"
        )
    ) == [
        (1, 1, "missing", 0),
        (1, 2, "failed", 0),
        (1, 3, "loaded", 1),
        (2, 1, "loaded", 2),
        (2, 2, "loaded", 3),
    ]
    assert values(summarize_audit_by_month(audit_df), "status") == ["loaded"] * 3


def test_transient_read_error_is_raised_and_can_be_retried(spark, warehouse, tmp_path):
    loader = MonthlyLoader(warehouse, str(tmp_path))
    path = write_source_file(tmp_path, "2019-01", [make_trip()])
    files = list_trip_files(spark, str(tmp_path))
    moved_path = path.rename(tmp_path / "briefly away")
    with pytest.raises(Exception, match="FileNotFoundException"):
        list(folders.read_first_lines(spark, [str(path)]))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loader.load_files(YELLOW, files)
    moved_path.rename(path)
    assert loader.load_files(YELLOW, files)[0].rows_inserted == 1


def test_file_jobs_report_truncated_file_and_continue(spark, warehouse, tmp_path):
    truncate_gzip_file(
        truncated_file := write_source_file(
            tmp_path, "2019-01", make_incompressible_trips(5000)
        )
    )
    write_source_file(tmp_path, "2019-02", [make_trip()])
    files = list_trip_files(spark, str(tmp_path))
    table = warehouse.table("trips")
    read_config = APPEND_ONLY.reading(YELLOW)

    reload_result = reload_good_lines(table, files, read_config)
    assert reload_result.rows.count() == 1
    for validation_results in (
        reload_result.failed,
        reload_whole_files(table, YELLOW, files),
        validate_and_publish_files(warehouse, YELLOW, files),
        MonthlyLoader(warehouse, str(tmp_path)).stage_batch(YELLOW, files)[1],
    ):
        errors = {
            file.name: result.problem
            for file, result in validation_results.items()
            if result.problem
        }
        assert errors == {
            truncated_file.name: "unreadable content: Unexpected end of input stream"
        }
    with pytest.raises(RefreshError, match=truncated_file.name):
        reload_all_lines(table, files, read_config)

    expected_failures = {(truncated_file.name, "failed"): 1}
    assert (
        collect_multiset(
            quarantine_bad_lines(warehouse, YELLOW, files), "file_name", "reason"
        )
        == expected_failures
    )
    columns_df = describe_files(spark, files)
    assert (
        collect_multiset(
            columns_df.filter("position IS NULL"), "file_name", "data_type"
        )
        == expected_failures
    )
    assert columns_df.count() == 19
    assert table.read().count() == warehouse.read("yellow_good_rows").count() == 1


@PARAMETRIZE_PROFILES
def test_monthly_load_prunes_unrelated_date_partitions(warehouse, tmp_path, profile):
    june_pickup = datetime(2019, 6, 2)
    write_source_file(
        tmp_path,
        "2019-01",
        [make_trip(), make_timed_trip(june_pickup), make_trip(pickup_datetime=None)],
    )
    write_source_file(
        tmp_path,
        "2019-06",
        [make_timed_trip(june_pickup), make_timed_trip(june_pickup, vendorid=2)],
    )
    loader = MonthlyLoader(warehouse, str(tmp_path), profile)
    loader.load_month(YELLOW, "2019-01")
    for file in list_data_files(loader.table(YELLOW)):
        if "=2019-06" not in str(file):
            file.write_text("Spoilt for the test, so that opening it fails.")
    assert loader.load_month(YELLOW, "2019-06")[6:9] == (3, 1, 4)


def test_staged_batch_is_retained_until_month_is_reloaded(warehouse, source):
    loader = MonthlyLoader(warehouse, source, PARTITIONED)
    loader.load_months(YELLOW, ["2019-01", "2019-03", "2019-05"])
    write_source_file(source, "2019-03", [make_trip()])
    write_source_file(source, "2019-05", [], header="")
    assert [
        load.rows_read for load in loader.load_months(YELLOW, ["2019-03", "2019-05"])
    ] == [1, 0]
    batches_df = loader.batch_table(YELLOW).read().filter("is_good")
    assert collect_multiset(batches_df, "right(filename, 6)") == {
        ("01.csv",): 3,
        ("03.csv",): 1,
    }


@PARAMETRIZE_PROFILES
def test_file_rollback_matches_backfill_without_that_file(
    spark, source, profile, monkeypatch
):
    loader, reference_loader = (
        MonthlyLoader(Warehouse.fresh(spark), source, profile) for _ in range(2)
    )
    write_source_file(
        source,
        "2019-01",
        [
            make_trip(),
            make_trip(dropoff_datetime=None),
            make_timed_trip(datetime(2010, 1, 1)),
        ],
    )
    loader.backfill(YELLOW, "2019-01", "2019-05")
    reference_loader.backfill(YELLOW, "2019-02", "2019-05")
    unaffected_files = {
        file for file in list_data_files(loader.table(YELLOW)) if "=2002" in str(file)
    }

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_empty", stop)
        withdraw(loader, YELLOW, "2019-01")
    clear_catalog(loader.warehouse)
    for month in ("2019-01", "2019-01", "2019-02", "2019-04"):
        withdraw(loader, YELLOW, month)
        assert collect_multiset(loader.read(YELLOW)) == collect_multiset(
            reference_loader.read(YELLOW)
        )
    assert (
        loader.table(YELLOW).row_count() == reference_loader.table(YELLOW).row_count()
    )
    assert unaffected_files and unaffected_files < list_data_files(loader.table(YELLOW))


@pytest.mark.parametrize("lands", [False, True], ids=["by_name", "landed_by_position"])
def test_quoted_option_parses_quoted_fields_and_crlf(spark, warehouse, tmp_path, lands):
    def quote_fields(text):
        return re.sub("^|$", '"', text.replace(",", '","')) + "\r"

    header = quote_fields(",".join(YELLOW.columns()))
    flag = 'a,"\nb'
    multiline_record = line(make_trip(vendorid=2, store_and_fwd_flag='"a,""\nb"'))
    write_source_file(
        tmp_path,
        "2019-01",
        [quote_fields(line(make_trip())), "\r", f"{multiline_record}\r"],
        header=header,
    )
    write_source_file(tmp_path, "2019-02", [make_trip(vendorid=4)])
    write_source_file(tmp_path, "2019-03", ['"too","short"'])
    profile, landing_dir = (
        (PARTITIONED, str(tmp_path / "landing")) if lands else (APPEND_ONLY, None)
    )
    loader = MonthlyLoader(warehouse, str(tmp_path), profile, landing_dir, quoted=True)

    loads = loader.backfill(YELLOW, "2019-01", "2019-03")
    assert [load.problem for load in loads] == [None, None, "bad lines: 1"]
    columns = "vendorid", "store_and_fwd_flag", "congestion_surcharge"
    expected = [("1", "N", None), ("2", flag, None), ("4", "N", None)]
    assert sorted(collect_multiset(loader.read(YELLOW), *columns)) == expected
    if lands:
        assert (
            sorted(
                collect_multiset(
                    warehouse.read("yellow_tripdata_2019_01_ext"), *columns
                )
            )
            == expected[:2]
        )
    else:
        report = convert_to_parquet(
            spark, str(tmp_path), str(tmp_path / "out"), quoted_fields=True
        )
        assert [entry.row_count for entry in report] == [2, 1, None]


def test_compaction_writes_one_file_per_date_and_preserves_rows(spark, datasets):
    report_df = upkeep.compact_trip_tables(spark, datasets["awkward"])
    expected = run_sql(datasets["awkward"], statement("deliveries_per_date"))
    assert_same_table(report_df.select(expected.column_names), expected)
    assert set(
        collect_multiset(report_df, "files_before >= deliveries", "files_after")
    ) == {(True, 1)}
    assert max(values(report_df, "deliveries")) > 1


def test_conversion_reprocesses_only_incomplete_outputs(spark, tmp_path):
    source_dir = str(tmp_path / "csv")
    target_dir = str(tmp_path / "parquet")
    months = [date(2019, month, 1) for month in (1, 2, 3, 4)]
    complete_dir, incomplete_dir, malformed_dir, truncated_dir = (
        Path(output_path(target_dir, YELLOW, month)) for month in months
    )
    write_source_file(source_dir, months[0], ["1,a", "", "1,a"], header="N,Text")
    write_source_file(source_dir, months[1], ["N", "1.5", "N"], header="N")
    write_source_file(source_dir, months[2], ["1,2"], header="N")
    truncate_gzip_file(
        write_source_file(source_dir, months[3], make_incompressible_trips(5000))
    )

    convert_to_parquet(spark, source_dir, target_dir, months[:1])
    files_before = set(complete_dir.iterdir())
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_text("PAR1")

    report = convert_to_parquet(spark, source_dir, target_dir)
    assert [entry[1:] for entry in report] == [
        ("skipped", 2, 2),
        ("converted", 3, 1),
        ("failed", None, None),
        ("failed", None, None),
    ]
    assert set(complete_dir.iterdir()) == files_before
    assert spark.read.parquet(str(complete_dir)).dtypes == [
        ("N", "bigint"),
        ("Text", "string"),
    ]
    assert values(spark.read.parquet(str(incomplete_dir)), "N") == ["1.5", "N", "N"]
    assert not malformed_dir.exists()
    assert not truncated_dir.exists()


def test_conversion_does_not_reread_source_after_decompression(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "csv")
    month = date(2019, 1, 1)
    gzip_file = write_source_file(source_dir, month, make_incompressible_trips(5000))

    def decompress_then_truncate(*args):
        is_complete = unpack_lines(*args)
        truncate_gzip_file(gzip_file)
        return is_complete

    monkeypatch.setattr(
        "meterhouse.loading.conversion.unpack_lines", decompress_then_truncate
    )
    (report,) = convert_to_parquet(spark, source_dir, str(tmp_path))
    assert (report.status, report.row_count) == ("converted", 5000)
    assert spark.read.parquet(output_path(str(tmp_path), YELLOW, month)).count() == 5000


def test_quarantine_preserves_line_numbers_across_file_splits(
    spark, warehouse, tmp_path, configure
):
    lines = [make_trip()] * 1000
    lines[0], lines[400], lines[999] = "cut", "", "x," * 30
    lines[401] = make_trip(extra="?", tip_amount="?")
    write_source_file(tmp_path, "2019-01", lines)
    landing_dir = str(tmp_path / "landing")
    land_files(spark, str(tmp_path), landing_dir, [(YELLOW, date(2019, 1, 1))])
    configure({"spark.sql.files.maxPartitionBytes": "7k"})

    for _ in range(2):
        quarantine_df = quarantine_bad_lines(
            warehouse, YELLOW, list_trip_files(spark, landing_dir)
        )
        assert collect_multiset(
            quarantine_df, "line_number", "reason", "column_name"
        ) == {
            (2, "too_few_fields", None): 1,
            (403, "bad_value", "extra"): 1,
            (1001, "too_many_fields", None): 1,
        }
        assert warehouse.read("yellow_good_rows").count() == 996


def test_reloads_overwrite_existing_rows_and_report_rejects(
    spark, warehouse, source, caplog
):
    table = warehouse.table("trips")
    files = list_trip_files(spark, source)
    assert (
        reload_good_lines(table, files, APPEND_ONLY.reading(YELLOW)).rows.count() == 10
    )
    assert "Set 1 bad yellow lines aside" in caplog.text

    validation_results = reload_whole_files(table, YELLOW, files)
    outcomes = [
        (result.row_count, result.problem) for result in validation_results.values()
    ]
    assert outcomes == [(3, None), (0, "bad lines: 1"), (2, None), (4, None)]
    assert values(table.read(), "vendorid") == [1] * 9


def test_upsert_handles_duplicate_and_out_of_order_corrections(spark, warehouse):
    march = date(2019, 3, 1)
    january_df = make_raw_df(
        spark, [make_trip(total_amount=50.0), make_trip(vendorid=None)]
    )
    march_trips = [
        make_trip(file_month=march, total_amount=total, extra=total)
        for total in (None, 2.0, 1.0)
    ]
    for batch_df in (make_raw_df(spark, march_trips), january_df, january_df):
        current_df = upsert_corrections(warehouse, YELLOW, batch_df)
    january = date(2019, 1, 1)
    assert collect_multiset(
        current_df,
        "vendorid",
        "total_amount",
        "extra",
        "file_month",
        "first_file_month",
    ) == {
        (1, 2.0, 2.0, march, january): 1,
        (None, 9.3, 0.5, january, january): 1,
    }
