"""Apply corrections by upserting the current row (SCD Type 1) or keeping history (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from meterhouse.functions.times import Period, truncate_to_period
from meterhouse.operators.dedup import dedup_by_order, order_time_columns_first
from meterhouse.operators.merge import upsert
from meterhouse.services import SERVICE_RIDE_KEY, RIDE_KEY, Service
from meterhouse.tables import Warehouse


def upsert_corrections(
    warehouse: Warehouse, service: Service, raw_df: DataFrame, period: Period = "month"
) -> DataFrame:
    """Upsert raw trips into ``SERVICE_current_trips``, which has one row per ride.

    Keeps the row with the latest ``file_month``, breaking ties by the largest total, so batches
    can be replayed or arrive out of order. ``first_file_month`` is when the ride was first
    delivered. The table is partitioned by pickup ``period``; only changed partitions are rewritten.
    """
    table = warehouse.table(
        f"{service.name}_current_trips", partition_by=[f"pickup_{period}"]
    )
    merge_key = service.columns(RIDE_KEY)
    columns = [*service.columns(), "file_month", "first_file_month"]

    def get_latest_records(df: DataFrame) -> DataFrame:
        order_by = ["file_month", "total_amount"]
        earliest_month = F.min("first_file_month")
        latest_df = dedup_by_order(
            df.select(*columns), merge_key, order_by, first_file_month=earliest_month
        )
        return latest_df.select(
            *columns,
            truncate_to_period(service.pickup, period).alias(*table.partition_by),
        )

    upsert(
        table,
        get_latest_records(raw_df.withColumn("first_file_month", col("file_month"))),
        merge_key,
        get_latest_records,
    )
    return table.read().select(*columns)


def build_version_history(trips_df: DataFrame) -> DataFrame:
    """Return one row per ride and version of its billed total, with its validity interval.

    ``trips_df`` holds raw rows from any service, with standardized column names. Rows are first
    deduplicated by ride and month, so a window partition has at most one row per month.
    """
    ride_window = Window.partitionBy(
        *order_time_columns_first(trips_df, SERVICE_RIDE_KEY)
    ).orderBy("file_month")
    is_first = lag("file_month").over(ride_window).isNull()
    is_unchanged = col("total_amount").eqNullSafe(lag("total_amount").over(ride_window))
    return (
        trips_df.groupBy(*SERVICE_RIDE_KEY, "file_month")
        .agg(F.max("total_amount").alias("total_amount"))
        .withColumn("starts_version", is_first | ~is_unchanged)
        .filter("starts_version")
        .select(
            *SERVICE_RIDE_KEY,
            row_number().over(ride_window).alias("version"),
            "total_amount",
            col("file_month").alias("valid_from"),
            lead("file_month").over(ride_window).alias("valid_to"),
        )
    )
