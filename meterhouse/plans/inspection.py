"""Small jobs that each expose one transformation step between the raw data and the reports.

Use them to debug unexpected results: which rows pass a filter, what a row hashes to, or which
label a code maps to.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, format_string, lower

from meterhouse import folders
from meterhouse.functions import casts, keys, labels, times
from meterhouse.operators import dedup, relational
from meterhouse.operators.profile import column_totals
from meterhouse.plans import inputs
from meterhouse.quality.deliveries import CHARGES
from meterhouse.services import (
    GREEN,
    METERED_KEY,
    SERVICE_RIDE_KEY,
    RIDE_KEY,
    SERVICES,
    TEXT_ID_TYPES,
    Service,
    union_services,
)
from meterhouse.session import create_small_dataframe
from meterhouse.sources import parquet, products
from meterhouse.sources.dataset import SCHEMAS
from meterhouse.sources.trip_files import (
    TripFile,
    list_trip_files,
    run_on_readable_files,
    read_lines,
)
from meterhouse.sources.typed_csv import (
    CsvReadOptions,
    bad_line_count,
    read_validated_rows,
)
from meterhouse.warehouse import models
from meterhouse.warehouse.build import TARGETS
from meterhouse.warehouse.staging import TRY_CAST_COLUMNS, YELLOW_CONSTANTS
from meterhouse.warehouse.zones import join_zone

ROW_COUNT = "count(*) AS row_count"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw table."""
    dataset = inputs.dataset(spark, data_dir)
    counts = (
        dataset.read(name).selectExpr(f"'{name}' AS table_name", ROW_COUNT)
        for name in SCHEMAS
    )
    return relational.union_all(counts)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each service's trips using the Parquet file schema instead of the declared schema."""
    dataset = inputs.dataset(spark, data_dir)
    return union_services(
        {
            service: spark.read.parquet(dataset.path(service.table_name))
            for service in SERVICES
        }
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored trip columns: data type, null count and sum."""
    return column_totals(scan_parquet(spark, data_dir))


def scan_parquet_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both services' Parquet files into one DataFrame, merging schemas by column name."""
    dataset = inputs.dataset(spark, data_dir)
    return parquet.scan_parquet_by_name(
        spark, [dataset.path(s.table_name) for s in SERVICES]
    )


def scan_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gzipped file's line count and maximum line length without landing it."""

    def compute_metrics(_: Service, files: list[TripFile]) -> DataFrame:
        agg_exprs = expr("count(*) AS line_count"), expr(
            "max(length(line)) AS longest_line"
        )
        return read_lines(spark, files).groupBy("file_name").agg(*agg_exprs)

    return _measure_files(spark, data_dir, compute_metrics, lambda file: file.name)


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows and malformed lines per source file."""

    def compute_metrics(service: Service, files: list[TripFile]) -> DataFrame:
        validated_df = read_validated_rows(
            spark, files, CsvReadOptions(service, TEXT_ID_TYPES)
        )
        return validated_df.groupBy("filename").agg(
            count_if("is_good").alias("row_count"), bad_line_count().alias("bad_lines")
        )

    return _measure_files(spark, data_dir, compute_metrics, lambda file: file.csv_name)


def unwrap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products per response, omitting responses with no products."""
    responses = inputs.dataset(spark, data_dir).read("product_responses")
    products_df = products.unwrap_products(products.parse_responses(responses, ["id"]))
    return products_df.groupBy("response_id").agg(expr("count(*) AS product_count"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of both services with standardized column names."""
    return inputs.deliveries(spark, data_dir)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass the staging filter for a non-null vendor ID."""
    return relational.filter_not_null(inputs.deliveries(spark, data_dir), "vendorid")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a pickup time in the dev target's time range."""
    raw_df = inputs.deliveries(spark, data_dir)
    return relational.filter_time_range(raw_df, "pickup_datetime", *TARGETS["dev"])


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's charges and total to decimals, failing on values that cannot be cast."""
    amounts = (
        f"{casts.amount_sql(name)} AS {name}" for name in (*CHARGES, "total_amount")
    )
    return inputs.deliveries(spark, data_dir).selectExpr(*SERVICE_RIDE_KEY, *amounts)


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw value in the green try-cast columns, alongside its staged value."""
    raw_df = inputs.dataset(spark, data_dir).raw(GREEN)
    codes = raw_df.unpivot(
        [], list(TRY_CAST_COLUMNS[GREEN]), "column_name", "delivered"
    )
    staged_value = expr(casts.safe_cast_sql("delivered", "bigint", "int")).alias(
        "staged"
    )
    return codes.groupBy("column_name", "delivered", staged_value).agg(expr(ROW_COUNT))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's staged rows by the two columns that are constant for yellow trips."""
    staged_df = inputs.staged(spark, data_dir)
    return staged_df.groupBy("service_type", *YELLOW_CONSTANTS).agg(expr(ROW_COUNT))


@inputs.in_small_tasks
def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records across all source files."""
    return inputs.deliveries(spark, data_dir).drop("file_month").distinct()


@inputs.in_small_tasks
def dedup_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the coarsest key, taking the minimum of each column per ride."""
    return dedup.dedup_min(inputs.deliveries(spark, data_dir), SERVICE_RIDE_KEY)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ride and file month, sorted by pickup time so duplicates are adjacent."""
    ride_counts = (
        inputs.deliveries(spark, data_dir)
        .groupBy(*SERVICE_RIDE_KEY, "file_month")
        .agg(expr(ROW_COUNT))
    )
    return relational.sort_rows(
        ride_counts, "pickup_datetime", *SERVICE_RIDE_KEY, "file_month"
    )


def row_hash_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's key columns and the hash used by the append-only load."""
    keys_df = inputs.deliveries(spark, data_dir).select("service", *METERED_KEY)
    return keys_df.withColumn("unique_row_id", keys.row_hash_hex(keys_df, METERED_KEY))


def row_hash_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's key columns and the partitioned load's 16-byte hash, hex-encoded."""
    keys_df = inputs.deliveries(spark, data_dir).select(*SERVICE_RIDE_KEY)
    return keys_df.withColumn(
        "unique_row_id", lower(F.hex(keys.row_hash_binary(keys_df, RIDE_KEY)))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's surrogate trip ID and the ten key columns it is derived from."""
    trip_id = models.trip_id().alias("trip_id")
    return inputs.staged(spark, data_dir).select(trip_id, *models.TRIP_KEY)


def vendor_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per vendor code, adding the vendor name where known."""
    counts = inputs.deliveries(spark, data_dir).groupBy("vendorid").agg(expr(ROW_COUNT))
    return counts.withColumn("vendor_name", expr(labels.vendor_name_sql("vendorid")))


def payment_type_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per payment code, adding the payment type name where known."""
    counts = (
        inputs.deliveries(spark, data_dir).groupBy("payment_type").agg(expr(ROW_COUNT))
    )
    name = expr(labels.payment_type_name_sql("payment_type"))
    return counts.withColumn("payment_type_name", name)


def zone_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per pickup zone ID and left join the label from the zone lookup."""
    counts = (
        inputs.deliveries(spark, data_dir).groupBy("pulocationid").agg(expr(ROW_COUNT))
    )
    zones = inputs.zones(spark, data_dir)
    return join_zone(counts, zones, "pulocationid", "left", label=labels.zone_label())


def truncate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per service and pickup day to help spot out-of-range timestamps."""
    day = times.truncate_to_day("pickup_datetime").alias("day")
    return (
        inputs.deliveries(spark, data_dir).groupBy("service", day).agg(expr(ROW_COUNT))
    )


def round_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each delivery's total amount, rounded to cents, to help spot outlier files."""
    total_sql = casts.amount_sql("total_amount")
    avg_total = expr(
        f"double(round(try_divide(sum({total_sql}), count({total_sql})), 2)) AS avg_total"
    )
    return (
        inputs.deliveries(spark, data_dir)
        .groupBy("service", "file_month")
        .agg(avg_total)
    )


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per service and file month, adding the source file name."""
    filename = format_string(
        "%s_tripdata_%s.csv", "service", times.month_key("file_month")
    )
    grouped = inputs.deliveries(spark, data_dir).groupBy("service", "file_month")
    return grouped.agg(expr(ROW_COUNT)).withColumn("filename", filename)


def month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month from each service's first delivery to its last, zero-filling gaps."""
    counts = inputs.deliveries(spark, data_dir).groupBy("service", "file_month").count()
    months = times.month_range("min(file_month)", "max(file_month)").alias("months")
    calendar = (
        counts.groupBy("service")
        .agg(months)
        .withColumn("file_month", explode("months"))
    )
    return calendar.join(counts, ["service", "file_month"], "left").selectExpr(
        "service", "file_month", "zeroifnull(count) AS row_count"
    )


def _measure_files(
    spark: SparkSession,
    data_dir: str,
    compute_metrics: Callable[[Service, list[TripFile]], DataFrame],
    get_filename: Callable[[TripFile], str],
) -> DataFrame:
    """Compute and checkpoint metrics per file. Corrupt files get a row with null metrics."""
    with inputs.published_files(spark, data_dir) as source:

        def compute_service_metrics(service: Service) -> DataFrame:
            metrics_df, files = run_on_readable_files(
                list_trip_files(spark, source, [service]),
                lambda readable_files: folders.checkpoint_to_storage(
                    compute_metrics(service, readable_files)
                ),
            )
            corrupt_names = ([get_filename(file)] for file in files if file.damage)
            corrupt_df = create_small_dataframe(
                spark, corrupt_names, f"{metrics_df.columns[0]} string"
            )
            return metrics_df.unionByName(corrupt_df, allowMissingColumns=True)

        return relational.union_all(
            inputs.run_per_service(spark, compute_service_metrics).values()
        )
