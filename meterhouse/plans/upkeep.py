"""Table maintenance steps, each run independently on the trips of both services."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse import folders
from meterhouse.loading import compaction, daily_partitions, refresh, withdrawal
from meterhouse.loading.monthly import (
    APPEND_ONLY,
    PARTITIONED,
    ROW_ID,
    LoadProfile,
    MonthlyLoader,
    audit_frame,
    with_hex_ids,
)
from meterhouse.operators import merge
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.plans import inputs
from meterhouse.services import GREEN, TEXT_ID_TYPES, YELLOW, Service, union_services
from meterhouse.session import create_small_dataframe
from meterhouse.sources.trip_files import list_trip_files
from meterhouse.sources.typed_csv import CsvReadOptions, filter_valid_rows
from meterhouse.tables import Table, Warehouse

log = logging.getLogger(__name__)

WITHDRAWN_MONTHS = {YELLOW: "2019-09", GREEN: "2020-11"}


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each service's table with its raw trips."""

    def replace(
        warehouse: Warehouse, service: Service, raw_trips: DataFrame
    ) -> DataFrame:
        return warehouse.table(service.table_name).replace(raw_trips)

    return _run_on_raw_trips(spark, data_dir, replace)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each year's deliveries unchanged, creating the tables if they do not exist."""

    def append(
        warehouse: Warehouse, service: Service, raw_trips: DataFrame
    ) -> DataFrame:
        table = warehouse.table(service.table_name)
        for yearly_batch in inputs.split_by_delivery_year(raw_trips):
            table.ensure(yearly_batch.schema)
            table.append(yearly_batch)
        return table.read()

    return _run_on_raw_trips(spark, data_dir, append)


def partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips to tables partitioned by pickup date."""
    return _run_on_raw_trips(spark, data_dir, daily_partitions.store_by_pickup_date)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all files without merging them, and return the valid rows with their hashes."""

    def stage(loader: MonthlyLoader, service: Service) -> DataFrame:
        staged, _ = loader.stage_batch(
            service, list_trip_files(spark, loader.source, [service])
        )
        return filter_valid_rows(staged).drop(APPEND_ONLY.partition)

    return _run_on_files(spark, data_dir, APPEND_ONLY, stage)


def backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the append-only tables for the full date range and return a per-month audit."""

    def load(loader: MonthlyLoader, service: Service) -> DataFrame:
        audits = audit_frame(
            spark, loader.backfill(service, inputs.FIRST_DAY, inputs.LAST_DAY)
        )
        return audits.select("file_month", "status", "rows_inserted", "rows_after")

    return _run_on_files(spark, data_dir, APPEND_ONLY, load)


def insert_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge per delivery year on the seven-column hash; return all rows."""
    merged = _run_on_raw_trips(
        spark, data_dir, lambda *args: _merge_years(APPEND_ONLY, *args)[0].read()
    )
    return merged.drop(APPEND_ONLY.partition)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery year into daily partitions on the five-column hash; return all rows."""
    merged = _run_on_raw_trips(
        spark, data_dir, lambda *args: _merge_years(PARTITIONED, *args)[0].read()
    )
    return with_hex_ids(merged)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before, inserted and after row counts of each :func:`insert_new_rows` merge."""

    def audit(
        warehouse: Warehouse, service: Service, raw_trips: DataFrame
    ) -> DataFrame:
        _, audits = _merge_years(APPEND_ONLY, warehouse, service, raw_trips)
        rows = (
            (batch_number, *counts)
            for batch_number, counts in enumerate(audits, start=1)
        )
        schema = (
            "batch int, rows_before bigint, rows_inserted bigint, rows_after bigint"
        )
        return create_small_dataframe(spark, rows, schema)

    return _run_on_raw_trips(spark, data_dir, audit)


def compact_trip_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Write each delivery to separate files by pickup date, then compact each partition."""

    def compact(
        warehouse: Warehouse, service: Service, raw_trips: DataFrame
    ) -> DataFrame:
        table = daily_partitions.append_deliveries(warehouse, service, raw_trips)
        file_stats = compaction.compact(table, target_bytes)
        agg_exprs = "count(*) AS row_count", "count(DISTINCT file_month) AS deliveries"
        partition_stats = (
            table.read().groupBy(*table.partition_by).agg(*map(expr, agg_exprs))
        )
        return join_nulls_equal(partition_stats, file_stats, table.partition_by)

    return _run_on_raw_trips(spark, data_dir, compact)


def refresh_with_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three full refreshes and report the status and table totals after each.

    They load the first year leniently, all files strictly, then all files leniently.
    """

    def run_refreshes(loader: MonthlyLoader, service: Service) -> DataFrame:
        table = loader.warehouse.table(service.table_name)
        files = list_trip_files(spark, loader.source, [service])
        refreshes = (
            (
                refresh.reload_good_lines,
                [f for f in files if f.month < inputs.SECOND_YEAR_START.date()],
            ),
            (refresh.reload_all_lines, files),
            (refresh.reload_good_lines, files),
        )
        results = []
        for refresh_number, (reload, input_files) in enumerate(refreshes, start=1):
            try:
                reload(table, input_files, CsvReadOptions(service, TEXT_ID_TYPES))
                status = "replaced"
            except refresh.RefreshError as error:
                log.warning("%s", error)
                status = "failed"
            agg_exprs = "count(*)", "count(DISTINCT filename)", "sum(total_amount)"
            results.append(
                (refresh_number, status, *table.read().selectExpr(*agg_exprs).first())
            )
        schema = (
            "refresh_number int, status string, row_count bigint, file_count bigint"
        )
        return create_small_dataframe(spark, results, f"{schema}, total_amount double")

    return _run_on_files(spark, data_dir, APPEND_ONLY, run_refreshes)


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    months: Mapping[Service, date | str] = WITHDRAWN_MONTHS,
) -> DataFrame:
    """Load all files by pickup date, withdraw one month per service, and report totals per file."""

    def load_and_withdraw(loader: MonthlyLoader, service: Service) -> DataFrame:
        loader.load_months(service, loader.published_months(service))
        report = create_small_dataframe(
            spark, zip(withdrawal.loaded_files(loader, service)), "filename string"
        )
        counts_before = (
            loader.read(service)
            .groupBy("filename")
            .agg(expr("count(*) AS rows_before"))
        )
        counts_before = folders.checkpoint_to_storage(counts_before)
        if service in months:
            withdrawal.withdraw(loader, service, months[service])

        batches_by_file = loader.batch_table(service).read().groupBy("filename")
        valid_counts = batches_by_file.agg(expr("count_if(is_good) AS batch_rows"))
        agg_exprs = expr("count(*) AS rows_after"), expr(
            "sum(total_amount) AS total_after"
        )
        for counts in (
            valid_counts,
            counts_before,
            loader.read(service).groupBy("filename").agg(*agg_exprs),
        ):
            report = report.join(counts, "filename", "left")
        return report.fillna(0, ["batch_rows", "rows_before", "rows_after"])

    return _run_on_files(spark, data_dir, PARTITIONED, load_and_withdraw)


def _run_on_raw_trips(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Warehouse, Service, DataFrame], DataFrame],
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    dataset = inputs.dataset(spark, data_dir)
    return union_services(
        inputs.run_per_service(
            spark, lambda service: job(warehouse, service, dataset.raw(service))
        )
    )


def _run_on_files(
    spark: SparkSession,
    data_dir: str,
    profile: LoadProfile,
    job: Callable[[MonthlyLoader, Service], DataFrame],
) -> DataFrame:
    with inputs.published_files(spark, data_dir) as source:
        loader = MonthlyLoader(Warehouse.fresh(spark), source, profile)
        return union_services(
            inputs.run_per_service(spark, lambda service: job(loader, service))
        )


def _merge_years(
    profile: LoadProfile, warehouse: Warehouse, service: Service, raw_trips: DataFrame
) -> tuple[Table, list[merge.MergeAudit]]:
    table = warehouse.table(service.table_name, [profile.partition])
    return table, [
        merge.insert_new_rows(
            table, yearly_batch, ROW_ID, places=profile.places(yearly_batch, service)
        )
        for yearly_batch in inputs.split_by_delivery_year(
            profile.keyed(raw_trips, service)
        )
    ]
