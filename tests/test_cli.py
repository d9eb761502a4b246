"""End-to-end CLI tests, from source file ingestion to warehouse builds and data quality checks."""

import json

import pytest

from meterhouse.cli import main
from meterhouse.services import GREEN
from tests.builders import write_source_file, make_trip


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Provide a CLI runner over sample source files that returns the exit status and output rows."""
    source = tmp_path / "source"
    zones = tmp_path / "zones.csv"
    write_source_file(
        source, "2019-01", [make_trip(), make_trip(), make_trip(vendorid=None)]
    )
    write_source_file(source, "2019-02", [make_trip(vendorid=2)])
    write_source_file(source, "2019-03", ["a bad line"])
    write_source_file(source, "2019-01", [make_trip(ratecodeid="junk")], GREEN)
    zones.write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Quay,\n23,South,Mill,\n"
    )
    placeholders = {
        "SOURCE": ["--source", str(source)],
        "WAREHOUSE": [
            "--warehouse",
            warehouse.folder,
            "--namespace",
            warehouse.namespace,
        ],
        "ZONES": ["--zones", str(zones)],
    }

    def run_command(command, *extra_args):
        args = [
            arg for token in command.split() for arg in placeholders.get(token, [token])
        ]
        status = main([*args, *map(str, extra_args)])
        return status, [
            row.split("\t") for row in capsys.readouterr().out.splitlines()[1:]
        ]

    return run_command


@pytest.mark.parametrize("profile", ["", "--partitioned"])
def test_builds_warehouse_from_monthly_loads(run, profile):
    months = "--month 2019-1 --last-month 2019-3"
    status, loads = run(f"load yellow SOURCE WAREHOUSE {profile} {months}")
    assert (status, [load[3] for load in loads]) == (1, ["loaded", "loaded", "failed"])
    assert run(f"watch green SOURCE WAREHOUSE {profile}")[0] == 0

    status, relations = run("build WAREHOUSE ZONES")
    assert status == 0
    assert ["fact_trips", "table", "3", "10", "0"] in relations

    assert run(f"withdraw yellow WAREHOUSE {profile} --month 2019-02") == (0, [])
    status, partitions = run(f"compact yellow WAREHOUSE {profile}")
    assert (status, [partition[-1] for partition in partitions]) == (0, ["1"])
    status, checks = run("check WAREHOUSE --select dim_vendors")
    assert (status, [check[-1] for check in checks]) == (0, ["True", "True"])


def test_builds_warehouse_from_converted_files(run, tmp_path):
    status, files = run("convert SOURCE WAREHOUSE --parquet", tmp_path / "parquet")
    assert (status, [file[1] for file in files]) == (1, [*["converted"] * 3, "failed"])
    status, relations = run(
        "build WAREHOUSE ZONES --target dev --select dim_vendors --upstream"
    )
    assert (status, relations[-1]) == (0, ["dim_vendors", "view", "2", "2", "0"])


def test_catch_up_loads_landed_files(run, tmp_path):
    status, files = run("land SOURCE --month 2019-02 --landing", tmp_path / "landing")
    assert (status, [file[3] for file in files]) == (0, ["missing", "landed"])
    status, audit = run(
        "catch-up yellow WAREHOUSE --month 2019-02 --source", tmp_path / "landing"
    )
    assert (status, [month[3] for month in audit]) == (0, ["loaded"])


def test_runs_job_and_ingests_output(run, datasets, tmp_path):
    assert (
        run("run dim_vendors", datasets["awkward"], "--output", tmp_path / "out")[0]
        == 0
    )
    counts = run(
        "ingest WAREHOUSE ZONES --trips-table vendors --trips", tmp_path / "out"
    )
    assert counts == (0, [["vendors", "2"], ["zones", "2"]])


def test_prices(run, tmp_path):
    page = tmp_path / "page.json"
    page.write_text(json.dumps({"products": [{"price": 2}, {"price": 3}]}, indent=4))
    assert ["|N/A  |2.5      |"] in run("prices", page)[1]


@pytest.mark.parametrize(
    "command",
    [
        "load blue SOURCE WAREHOUSE --month 2019-01",
        "load green SOURCE WAREHOUSE --month 2019-13",
        "load green --source https://example.org WAREHOUSE --month 2019-01",
        "build WAREHOUSE ZONES",
        "check WAREHOUSE --select dim_zones",
        "build WAREHOUSE --zones absent.csv",
    ],
)
def test_invalid_command_exits_with_status_two(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
