"""Land, load, build and report on taxi trips.

Every command prints a summary. The exit code is 1 if a file or data quality check failed, so that
a scheduler can detect the failure, and 2 if the request was invalid.
"""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterhouse.loading import compaction, conversion, withdrawal
from meterhouse.loading.catch_up import catch_up, summarize_audit_by_month
from meterhouse.loading.monthly import (
    APPEND_ONLY,
    PARTITIONED,
    MonthLoadResult,
    MonthlyLoader,
)
from meterhouse.loading.refresh import ingest_trips_and_zones
from meterhouse.months import as_month, months_in_range
from meterhouse.plans.directory import all_jobs
from meterhouse.reports.products import PRICE_KEYS, price_report
from meterhouse.services import SERVICES, service_named
from meterhouse.session import start_session
from meterhouse.sources import landing, products
from meterhouse.streaming.files import watch_trip_files
from meterhouse.tables import Warehouse
from meterhouse.warehouse.build import TARGETS, WarehouseBuild
from meterhouse.warehouse.published import (
    CHECK_SCHEMA,
    MODEL_DEPENDENCIES,
    RelationSummary,
    check_warehouse,
    select_relations,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool]


def land(spark: SparkSession, args: Arguments) -> bool:
    """Fetch and decompress both services' files for a range of months."""
    service_months = [
        (service, month) for service in SERVICES for month in _get_months(args)
    ]
    results = landing.land_files(spark, args.source, args.landing, service_months)
    _print_rows(landing.LandingResult._fields, results)
    return _none_failed(results)


def load(spark: SparkSession, args: Arguments) -> bool:
    """Load one month of a service, or backfill a range. Reruns are idempotent."""
    results = _create_loader(spark, args).load_months(args.service, _get_months(args))
    _print_rows(MonthLoadResult._fields, results)
    return all(result.status == "loaded" for result in results)


def catch_up_months(spark: SparkSession, args: Arguments) -> bool:
    """Backfill the months in a range that are not loaded yet and print each month's status."""
    audit_df = catch_up(
        _create_loader(spark, args),
        args.service,
        args.month,
        args.last_month or args.month,
    )
    results = sorted(
        summarize_audit_by_month(audit_df).collect(), key=lambda row: row.file_month
    )
    _print_rows(MonthLoadResult._fields, results)
    return _none_failed(row for row in results if row.file_month in _get_months(args))


def watch(spark: SparkSession, args: Arguments) -> bool:
    """Watch the source folder and load each new file once, in arrival order."""
    watch_trip_files(
        _create_loader(spark, args), args.service, every=args.every
    ).awaitTermination()
    return True


def withdraw(spark: SparkSession, args: Arguments) -> bool:
    """Delete a loaded month from its table and insert the rows skipped as its duplicates."""
    withdrawal.withdraw(_create_loader(spark, args), args.service, args.month)
    return True


def compact(spark: SparkSession, args: Arguments) -> bool:
    """Compact the small files in each partition of a service's loaded table."""
    report_df = compaction.compact(
        _create_loader(spark, args).table(args.service), args.file_bytes
    )
    _print_rows(report_df.columns, report_df.sort(report_df.columns[0]).collect())
    return True


def ingest(spark: SparkSession, args: Arguments) -> bool:
    """Overwrite a trip table from Parquet and a zone table from CSV."""
    row_counts = ingest_trips_and_zones(
        _create_warehouse(spark, args),
        args.trips,
        args.zones,
        args.trips_table,
        args.zones_table,
    )
    _print_rows(("table_name", "row_count"), row_counts.items())
    return True


def convert(spark: SparkSession, args: Arguments) -> bool:
    """Convert pending files to Parquet, then rebuild the raw tables from all converted files."""
    results = conversion.convert_to_parquet(
        spark, args.source, args.parquet, None, args.quoted
    )
    conversion.build_raw_tables(_create_warehouse(spark, args), args.parquet)
    _print_rows(conversion.ConversionResult._fields, results)
    return _none_failed(results)


def build(spark: SparkSession, args: Arguments) -> bool:
    """Publish and test the star schema from the tables populated by load or convert."""
    warehouse = _create_warehouse(spark, args)
    raw_tables = {service: warehouse.table(service.table_name) for service in SERVICES}
    builder = WarehouseBuild(warehouse, raw_tables, args.zones, args.target)
    built_relations = (
        builder.retry() if args.retry else builder.run(args.select, args.upstream)
    )
    summaries = builder.summarise(
        built_relations or select_relations(args.select, args.upstream)
    )
    _print_rows(RelationSummary._fields, summaries)
    return not any(summary.checks_failed for summary in summaries)


def check(spark: SparkSession, args: Arguments) -> bool:
    """Run the data quality checks on the existing star schema without rebuilding it."""
    results = check_warehouse(_create_warehouse(spark, args), args.select)
    _print_rows(StructType.fromDDL(CHECK_SCHEMA).names, results)
    return all(result.passed for result in results)


def prices(spark: SparkSession, args: Arguments) -> bool:
    """Show the average price per brand from the product feed's JSON responses, highest first."""
    with landing.readable_path(spark, args.feed) as path:
        avg_prices_df = price_report(
            products.read_response_files(spark, path), args.keys
        )
    avg_prices_df.show(args.show, truncate=False)
    return True


def run(spark: SparkSession, args: Arguments) -> bool:
    """Run a predefined job on a dataset folder and show or write its result."""
    result_df = all_jobs()[args.job](spark, args.dataset)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    try:
        return 0 if args.command(start_session(args.master), args) else 1
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    def create_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    (
        warehouse_opts,
        source_opts,
        month_opts,
        load_opts,
        landing_opts,
        csv_opts,
        show_opts,
    ) = (create_parent_parser() for _ in range(7))
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_opts.add_argument(
        "--namespace", default="trips", help="their namespace in the catalog"
    )
    source_opts.add_argument(
        "--source", required=True, help="folder or address with SERVICE/FILE"
    )
    month_opts.add_argument(
        "--month", type=as_month, required=True, help="(first) month, YYYY-MM"
    )
    month_opts.add_argument(
        "--last-month", type=as_month, help="last month of a range, inclusive"
    )
    load_opts.add_argument("service", type=service_named, help="green or yellow")
    load_opts.add_argument(
        "--partitioned", action="store_true", help="use the partitioned profile"
    )
    landing_opts.add_argument("--landing", help="folder to unpack the files into first")
    csv_opts.add_argument(
        "--quoted", action="store_true", help="allow quoted fields and CRLF"
    )
    show_opts.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )

    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.set_defaults(source="", landing=None, quoted=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_command("land", land, source_opts, month_opts)(
        "--landing", required=True, help="folder to unpack into"
    )
    add_command(
        "load",
        load,
        load_opts,
        source_opts,
        landing_opts,
        csv_opts,
        warehouse_opts,
        month_opts,
    )
    add_command(
        "catch-up",
        catch_up_months,
        load_opts,
        source_opts,
        landing_opts,
        csv_opts,
        warehouse_opts,
        month_opts,
    )
    add_command("withdraw", withdraw, load_opts, warehouse_opts)(
        "--month", type=as_month, required=True
    )

    add_argument = add_command(
        "watch", watch, load_opts, source_opts, csv_opts, warehouse_opts
    )
    add_argument("--every", help="keep watching, as '5 minutes'")

    add_argument = add_command(
        "convert", convert, source_opts, csv_opts, warehouse_opts
    )
    add_argument("--parquet", required=True, help="folder for outputs")

    add_argument = add_command("compact", compact, load_opts, warehouse_opts)
    add_argument(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size to aim at",
    )

    add_argument = add_command("ingest", ingest, warehouse_opts)
    add_argument(
        "--trips", required=True, help="path or web address of the trips, as Parquet"
    )
    add_argument(
        "--zones", required=True, help="path or web address of the zones, as CSV"
    )
    add_argument("--trips-table", default="green_taxi")
    add_argument("--zones-table", default="zones")

    add_argument = add_command("build", build, warehouse_opts)
    add_argument("--zones", required=True, help="path of the zone lookup, as CSV")
    add_argument("--target", choices=TARGETS, default="prod")
    add_argument(
        "--select",
        choices=MODEL_DEPENDENCIES,
        metavar="MODEL",
        help="build only this model",
    )
    add_argument("--upstream", action="store_true", help="and the models that feed it")
    add_argument(
        "--retry", action="store_true", help="build only what the last run left"
    )

    add_argument = add_command("check", check, warehouse_opts)
    add_argument(
        "--select",
        choices=MODEL_DEPENDENCIES,
        metavar="MODEL",
        help="check only this model",
    )

    add_argument = add_command("prices", prices, show_opts)
    add_argument("feed", help="JSON file, folder of such files, or web address")
    add_argument("--keys", nargs="+", default=PRICE_KEYS, help="product keys to keep")

    add_argument = add_command("run", run, show_opts)
    job_names = sorted(all_jobs())
    add_argument("job", choices=job_names, metavar="JOB", help=", ".join(job_names))
    add_argument("dataset", help="folder with the raw tables")
    add_argument("--output", help="new folder to write the result to, as Parquet")
    return parser


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _create_loader(spark: SparkSession, args: Arguments) -> MonthlyLoader:
    profile = PARTITIONED if args.partitioned else APPEND_ONLY
    return MonthlyLoader(
        _create_warehouse(spark, args), args.source, profile, args.landing
    )


def _get_months(args: Arguments) -> list[date]:
    return months_in_range(args.month, args.last_month or args.month)


def _none_failed(results: Iterable) -> bool:
    return all(result.status != "failed" for result in results)


def _print_rows(header: Sequence[str], rows: Iterable[Sequence]) -> None:
    for row in (header, *rows):
        print("\t".join("" if value is None else str(value) for value in row))
