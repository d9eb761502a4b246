"""Audits of duplicate trips: what each deduplication key merges, and what is lost or combined.

``deliveries`` holds raw rows from any service with common column names, plus ``service`` and
``file_month``. Rows with no duplicates are filtered out before the expensive steps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from meterhouse.folders import checkpoint_to_storage
from meterhouse.functions.keys import UTC_SUFFIX, row_hash_hex, row_hash_input
from meterhouse.functions.labels import concat_true_condition_names
from meterhouse.functions.times import truncate_to_month
from meterhouse.operators.dedup import (
    find_duplicate_candidates,
    order_time_columns_first,
)
from meterhouse.operators.relational import join_nulls_equal
from meterhouse.services import (
    BILLED_KEY,
    GREEN,
    METERED_KEY,
    SERVICE_RIDE_KEY,
    RIDE_KEY,
    TIME_COLUMNS,
)
from meterhouse.warehouse.models import TRIP_DETAILS, TRIP_KEY, trip_id


def compare_trip_keys(deliveries: DataFrame) -> DataFrame:
    """Count distinct trips under each deduplication key, per service and pickup month.

    Each key is a subset of the previous one, so its duplicates are counted by rolling up the
    previous key's groups, then subtracted from the raw row count.
    """
    dedup_keys = {
        "distinct_rows": GREEN.common_columns,
        "key10_trips": BILLED_KEY,
        "key7_trips": METERED_KEY,
        "key5_trips": RIDE_KEY,
    }
    groups = find_duplicate_candidates(deliveries, SERVICE_RIDE_KEY).selectExpr(
        "*", "1L AS copies"
    )
    sum_columns = ["copies"]
    for name, key_columns in dedup_keys.items():
        duplicate_count = expr(f"sum(copies) - 1 AS merged_{name}")
        groups = groups.groupBy("service", *key_columns).agg(
            *map(_sum_of, sum_columns), duplicate_count
        )
        sum_columns.append(f"merged_{name}")

    month = truncate_to_month("pickup_datetime").alias("pickup_month")
    raw_counts = deliveries.groupBy("service", month).agg(expr("count(*) AS raw_rows"))
    monthly_duplicates = groups.groupBy("service", month).agg(
        *map(_sum_of, sum_columns)
    )
    trip_count_exprs = (
        f"raw_rows - zeroifnull(merged_{name}) AS {name}"
        for name in reversed(dedup_keys)
    )
    joined = join_nulls_equal(
        raw_counts, monthly_duplicates, ["service", "pickup_month"], "left"
    )
    return joined.selectExpr(*raw_counts.columns, *trip_count_exprs)


def row_hash_collisions(deliveries: DataFrame) -> DataFrame:
    """Find row hash collisions between distinct trips, for both load profiles.

    Rows with the same hash have the same timestamps, regardless of which of the two is null, and
    the same remaining hash input. Comparing these is much cheaper than computing the hash, which
    requires formatting the timestamps as strings.
    """

    def find_collisions(
        profile: str, key_columns: tuple[str, ...], time_suffix: str
    ) -> DataFrame:
        hash_inputs = {
            "first_time": coalesce(*TIME_COLUMNS),
            "last_time": coalesce(*reversed(TIME_COLUMNS)),
            "rest": row_hash_input(
                deliveries, [name for name in key_columns if name not in TIME_COLUMNS]
            ),
        }
        row_id = row_hash_hex(deliveries, key_columns, time_suffix=time_suffix)
        return (
            find_duplicate_candidates(
                deliveries.withColumns(hash_inputs), ["service", *hash_inputs]
            )
            .groupBy("service", row_id.alias("unique_row_id"), *key_columns)
            .agg(expr("count(*) AS copies"), expr("min(file_month) AS first_month"))
            .groupBy("service", lit(profile).alias("profile"), "unique_row_id")
            .agg(
                expr("count(*) AS distinct_keys"),
                expr("sum(copies) AS row_count"),
                expr("min(first_month) AS first_file_month"),
            )
            .filter("distinct_keys > 1")
        )

    return find_collisions("key5", RIDE_KEY, UTC_SUFFIX).union(
        find_collisions("key7", METERED_KEY, "")
    )


def dropped_corrections(deliveries: DataFrame) -> DataFrame:
    """Return redelivered rides with a total that did not appear in their first delivery."""
    duplicate_groups = find_duplicate_candidates(deliveries, SERVICE_RIDE_KEY).groupBy(
        *SERVICE_RIDE_KEY, "file_month", "total_amount"
    )
    totals = checkpoint_to_storage(duplicate_groups.agg(expr("count(*) AS row_count")))
    first_deliveries = totals.groupBy(
        *order_time_columns_first(totals, SERVICE_RIDE_KEY)
    ).agg(
        expr("min(file_month) AS first_file_month"),
        expr(
            "max(struct(-unix_date(file_month), total_amount)).total_amount AS kept_total"
        ),
    )
    ride_total_window = Window.partitionBy(
        *order_time_columns_first(totals, SERVICE_RIDE_KEY), "total_amount"
    )
    return (
        join_nulls_equal(totals, first_deliveries, SERVICE_RIDE_KEY)
        .withColumn("total_first_seen", F.min("file_month").over(ride_total_window))
        .filter("total_first_seen > first_file_month")
        .select(
            *SERVICE_RIDE_KEY,
            "file_month",
            "total_amount",
            "first_file_month",
            "kept_total",
            "row_count",
        )
    )


def duplicate_conflicts(staged: DataFrame) -> DataFrame:
    """Return trips with conflicting duplicates, flagging fact rows that match no single source row.

    A trip's duplicates are ordered by their detail columns, nulls last. If any row holds the
    minimum of every column, the first one does, so one aggregation computes both results.
    """
    detail_columns = sorted(TRIP_DETAILS)
    nulls_last_key = ", ".join(f"{name} IS NULL, {name}" for name in detail_columns)
    candidates = find_duplicate_candidates(staged, TRIP_KEY)
    trips = candidates.groupBy(*order_time_columns_first(candidates, TRIP_KEY)).agg(
        expr("count(*) AS row_count"),
        expr(f"min(struct({nulls_last_key})) AS first_copy"),
        *(expr(f"min({name}) AS {name}") for name in detail_columns),
        concat_true_condition_names(
            {
                c: f"min({c}) != max({c}) OR count({c}) NOT IN (0, count(*))"
                for c in detail_columns
            }
        ).alias("conflicting_columns"),
    )
    matches_source_row = " AND ".join(
        f"first_copy.{name} <=> {name}" for name in detail_columns
    )
    return trips.filter("conflicting_columns != ''").select(
        trip_id().alias("trip_id"),
        "service_type",
        "row_count",
        "conflicting_columns",
        expr(f"NOT ({matches_source_row}) AS is_blend"),
    )


def _sum_of(name: str) -> Column:
    return expr(f"sum({name}) AS {name}")
