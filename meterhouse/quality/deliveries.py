"""Audits of the monthly deliveries: late arrivals, totals, column profiles and reconciliation.

``deliveries`` holds raw rows from any service with common column names, plus ``service`` and
``file_month``. Duplicates and rows with a null vendor are included.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.functions.casts import amount_sql
from meterhouse.functions.times import month_index, truncate_to_month
from meterhouse.operators.dedup import find_duplicate_candidates
from meterhouse.operators.profile import profile_columns
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.services import AMOUNT_SUM_TYPE, SERVICE_RIDE_KEY, SERVICES
from meterhouse.session import create_small_dataframe

# Fare components that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Count each delivery's total and first-seen rows, grouped by how many months late they are.

    Only duplicated rides can appear in an earlier delivery. They are aggregated to one row per
    ride and month before the window that finds their first month.
    """
    redelivered_counts = (
        find_duplicate_candidates(deliveries, SERVICE_RIDE_KEY)
        .groupBy(*SERVICE_RIDE_KEY, "file_month")
        .agg(expr("count(*) AS known_rows"))
        .withColumn(
            "first_month",
            F.min("file_month").over(Window.partitionBy(*SERVICE_RIDE_KEY)),
        )
        .filter("file_month > first_month")
    )
    months_late = month_index("file_month") - month_index("pickup_datetime")
    delivery_window = Window.partitionBy("service", "file_month")
    return (
        deliveries.unionByName(redelivered_counts, allowMissingColumns=True)
        .groupBy("service", "file_month", months_late.alias("months_late"))
        .agg(
            expr("count_if(known_rows IS NULL) AS row_count"),
            expr("sum(coalesce(-known_rows, 1)) AS first_time_rows"),
        )
        .withColumn(
            "share", col("row_count") / F.sum("row_count").over(delivery_window)
        )
        .select(
            "service",
            "file_month",
            "months_late",
            "row_count",
            "share",
            "first_time_rows",
        )
    )


def reconcile_raw_to_fact(deliveries: DataFrame) -> DataFrame:
    """Split row counts and totals per service and pickup month: no vendor, duplicate, or fact."""
    metered_exprs = (
        expr(f"if(vendorid IS NULL, NULL, {amount_sql(name)})")
        for name in ("fare_amount", "trip_distance")
    )
    total = expr(f"{amount_sql('total_amount')} AS total")
    trips = deliveries.groupBy(
        *SERVICE_RIDE_KEY, "passenger_count", *metered_exprs, total
    ).count()
    count_exprs = {
        "raw": "count",
        "no_vendor": "if(vendorid IS NULL, count, 0)",
        "duplicate": "if(vendorid IS NULL, 0, count - 1)",
        "fact": "if(vendorid IS NULL, 0, 1)",
    }
    return trips.groupBy(
        "service", truncate_to_month("pickup_datetime").alias("pickup_month")
    ).agg(
        *(
            expr(f"sum({count_expr}) AS {category}_rows")
            for category, count_expr in count_exprs.items()
        ),
        *(
            expr(
                f"CAST(sum({count_expr} * coalesce(total, 0)) AS {AMOUNT_SUM_TYPE}) AS {category}_total"
            )
            for category, count_expr in count_exprs.items()
        ),
    )


def fare_component_audit(deliveries: DataFrame) -> DataFrame:
    """Summarise mismatches between totals and the sum of their charges, per delivery and vendor."""
    charges_sum = " + ".join(f"coalesce({name}, 0)" for name in CHARGES)
    group_columns = ("service", "file_month", "vendorid")
    amount_exprs = (
        f"{amount_sql(name)} AS {name}" for name in (*CHARGES, "total_amount")
    )
    return (
        deliveries.selectExpr(*group_columns, *amount_exprs)
        .selectExpr(*group_columns, f"total_amount - ({charges_sum}) AS difference")
        .groupBy(*group_columns)
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(difference IS NULL) AS unchecked_rows"),
            expr("count_if(difference != 0) AS mismatched_rows"),
            expr(f"CAST(sum(difference) AS {AMOUNT_SUM_TYPE}) AS net_difference"),
            expr(f"CAST(max(abs(difference)) AS {AMOUNT_SUM_TYPE}) AS max_difference"),
        )
    )


def profile_deliveries(deliveries: DataFrame) -> DataFrame:
    """Profile each delivery's standard columns, reported under their service-specific names."""
    profile = profile_columns(deliveries, by=["service", "file_month"])
    column_mapping = create_small_dataframe(
        deliveries.sparkSession,
        ((s.name, name, s.column(name)) for s in SERVICES for name in s.common_columns),
        "service string, column_name string, own_name string",
    )
    joined = profile.join(
        broadcast_if_small(column_mapping), ["service", "column_name"]
    )
    return joined.withColumn("column_name", col("own_name")).select(*profile.columns)
