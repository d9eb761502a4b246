"""Backfill scheduled months that are not yet loaded, tracking progress in an audit table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, when
from pyspark.sql.types import StructType

from meterhouse.loading.monthly import (
    LOADED,
    MONTH_LOAD_SCHEMA,
    MonthLoadResult,
    MonthlyLoader,
    audit_frame,
    count_rows_and_dates_by_file,
)
from meterhouse.months import months_in_range
from meterhouse.services import Service, service_named


def catch_up(
    loader: MonthlyLoader,
    service: Service | str,
    first_month: date | str,
    last_month: date | str,
) -> DataFrame:
    """Backfill the months in a range that are not yet loaded and return the service's audit table.

    The audit table is the only record of progress. Each attempt is appended with its
    ``run_number`` after the trips are written. Months with a missing or failed file are retried on
    every later run, and a run interrupted before the audit write is simply repeated.
    """
    service = service_named(service)
    scheduled_months = months_in_range(first_month, last_month)
    audit_table = loader.warehouse.table(f"{service.table_name}_audit")
    audit_table.ensure(StructType.fromDDL(f"run_number int, {MONTH_LOAD_SCHEMA}"))

    progress_df = (
        audit_table.read()
        .groupBy("file_month")
        .agg(
            F.max("run_number").alias("last_run"),
            bool_or(col("status") == LOADED).alias("is_done"),
        )
    )
    progress_rows = progress_df.collect()
    loaded_months = {row.file_month for row in progress_rows if row.is_done}
    if pending_months := [
        month for month in scheduled_months if month not in loaded_months
    ]:
        results = _recount_loaded_rows(
            loader, service, loader.load_months(service, pending_months)
        )
        run_number = lit(max((row.last_run for row in progress_rows), default=0) + 1)
        audit_table.append(
            audit_frame(loader.spark, results).withColumn("run_number", run_number)
        )
    return audit_table.read()


def summarize_audit_by_month(audit_df: DataFrame) -> DataFrame:
    """Return one audit row per service and month: the earliest attempt with the latest status."""
    month_window = Window.partitionBy("service", "file_month")
    latest_status = max_by("status", "run_number").over(month_window)
    first_matching_run = F.min(
        when(col("status") == col("latest"), col("run_number"))
    ).over(month_window)
    annotated_df = audit_df.withColumn("latest", latest_status).withColumn(
        "decisive", first_matching_run
    )
    return annotated_df.filter("run_number = decisive").select(*MonthLoadResult._fields)


def _recount_loaded_rows(
    loader: MonthlyLoader, service: Service, results: list[MonthLoadResult]
) -> list[MonthLoadResult]:
    """Recount each month's rows in the table, including rows written by an interrupted run."""
    is_loaded_file = col("filename").isin(
        [result.filename for result in results if result.status == LOADED]
    )
    batch_df = loader.batch_table(service).read().filter(is_loaded_file)
    loaded_df = (
        loader.table(service).read_partitions_of(batch_df).filter(is_loaded_file)
    )
    counts_by_file = count_rows_and_dates_by_file(loaded_df, service)
    rows_before = results[-1].rows_after - sum(
        row_count for row_count, _ in counts_by_file.values()
    )
    updated_results = []
    for result in results:
        row_count, date_count = counts_by_file.get(result.filename, (0, 0))
        counts = {
            "rows_before": rows_before,
            "rows_inserted": row_count,
            "rows_after": rows_before + row_count,
        }
        updated_results.append(result._replace(**counts, dates_touched=date_count))
        rows_before += row_count
    return updated_results
