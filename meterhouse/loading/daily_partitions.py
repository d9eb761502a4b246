"""Partition trips by pickup date and read pickup time ranges with partition pruning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, hour, lit, pmod, to_date

from meterhouse.operators.relational import filter_time_range
from meterhouse.services import Service
from meterhouse.session import SHUFFLE_PARTITIONS_SETTING
from meterhouse.tables import Table, Warehouse


def store_by_pickup_date(
    warehouse: Warehouse, service: Service, raw: DataFrame
) -> DataFrame:
    """Overwrite ``SERVICE_trips_by_date`` with all rows; null pickup times share one partition."""
    return _get_daily_table(warehouse, service).replace(_with_pickup_date(raw, service))


def append_deliveries(warehouse: Warehouse, service: Service, raw: DataFrame) -> Table:
    """Append to ``SERVICE_trips_by_date`` in one pass, with separate files per ``file_month``."""
    table = _get_daily_table(warehouse, service)
    trips_df = _with_pickup_date(raw, service)
    table.ensure(trips_df.schema)
    if months := [
        month for (month,) in trips_df.select("file_month").distinct().collect()
    ]:
        partitions_per_month = -(
            -int(warehouse.spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) // len(months)
        )
        partition_offset = (
            array_position(lit(months), col("file_month")) - 1
        ) * partitions_per_month
        partition_id = partition_offset + pmod(
            F.hash("pickup_date", hour(service.pickup)), partitions_per_month
        )
        repartitioned_df = trips_df.repartitionById(
            len(months) * partitions_per_month, partition_id.cast("int")
        )
        table.append(repartitioned_df, clustered=False)
    return table


def filter_by_pickup_range(
    trips_df: DataFrame, service: Service, start: datetime, end: datetime
) -> DataFrame:
    """Return trips with a pickup time from ``start`` inclusive to ``end`` exclusive.

    Spark cannot infer ``pickup_date`` from the timestamp, so filter on both to prune partitions.
    """
    last_date = (end - timedelta(microseconds=1)).date()
    pruned_df = trips_df.filter(
        f"pickup_date BETWEEN DATE '{start.date()}' AND DATE '{last_date}'"
    )
    return filter_time_range(pruned_df, service.pickup, start, end)


def _get_daily_table(warehouse: Warehouse, service: Service) -> Table:
    return warehouse.table(
        f"{service.name}_trips_by_date", partition_by=["pickup_date"]
    )


def _with_pickup_date(raw: DataFrame, service: Service) -> DataFrame:
    return raw.withColumn("pickup_date", to_date(service.pickup))
