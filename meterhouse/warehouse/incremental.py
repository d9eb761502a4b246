"""Update the fact table incrementally by merging deliveries instead of rebuilding it."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from meterhouse import folders
from meterhouse.functions.times import Period, truncate_to_period
from meterhouse.operators import merge
from meterhouse.operators.dedup import (
    find_duplicate_candidates,
    order_time_columns_first,
)
from meterhouse.session import create_small_dataframe
from meterhouse.tables import Table, Warehouse, partition_filter_sql
from meterhouse.warehouse.models import TRIP_DETAILS, TRIP_KEY, fact_trips

DELIVERY_KEY = ("service_type", "file_month")
MERGE_LOG_SCHEMA = (
    "service_type string, file_month date, staged_rows bigint, inserted bigint, updated bigint, "
    "unchanged bigint, entry int, finished boolean"
)


@dataclass(frozen=True)
class IncrementalFacts:
    """Maintains the ``current_fact_trips`` table, partitioned by pickup ``period``.

    All duplicates of a trip share a partition, and a merge rewrites only the partitions with
    changed trips. Larger tables should therefore use a shorter period.
    """

    warehouse: Warehouse
    period: Period = "month"

    @property
    def table(self) -> Table:
        return self.warehouse.table("current_fact_trips", [f"pickup_{self.period}"])

    def read(self) -> DataFrame:
        """Read the table with the fact model's schema, dropping the partition column."""
        return self.table.read().drop(*self.table.partition_by)

    def create(self, staged_df: DataFrame) -> Table:
        """Create the table if absent, deriving its schema from ``staged_df``."""
        self.table.ensure(self._facts(staged_df).schema)
        return self.table

    def upsert(
        self, staged_df: DataFrame, lookup: merge.MergeLookup | None = None
    ) -> None:
        """Upsert staged rows into the table. This is idempotent."""
        source_df = self._with_partition(staged_df.select(*TRIP_KEY, *TRIP_DETAILS))
        merge.upsert(
            self.table, source_df, TRIP_KEY, self._facts, uncombined=True, lookup=lookup
        )

    def merge_deliveries(self, staged_df: DataFrame) -> DataFrame:
        """Merge the pending deliveries in ``staged_df`` and report on all completed merges.

        ``staged_df`` must include ``file_month``. All deliveries are merged in one pass, with the
        same counts as merging them one by one in month order. The counts are logged before the
        table changes and marked finished afterwards, so a restart repeats the merge but keeps the
        original counts. Duplicate detection runs once for both the counts and the merge.
        """
        table = self.create(staged_df)
        merge_log = self.warehouse.table("current_fact_trips_merges")
        merge_log.ensure(StructType.fromDDL(MERGE_LOG_SCHEMA))
        progress_df = merge_log.read().selectExpr(
            "service_type", "string(file_month)", "finished"
        )
        log_entries = progress_df.collect()
        finished_deliveries = [
            delivery for *delivery, is_finished in log_entries if is_finished
        ]

        staged_df = self._with_partition(
            staged_df.select(*TRIP_KEY, *TRIP_DETAILS, "file_month")
        )
        unfinished_df = staged_df.filter(
            f"NOT ({partition_filter_sql(DELIVERY_KEY, finished_deliveries)})"
        )
        partition_counts = merge.count_by_partition(
            table, unfinished_df, TRIP_KEY, group_by=DELIVERY_KEY
        )
        if not partition_counts:
            return _merge_report(merge_log.read())
        staged_counts = Counter()
        for partition_count in partition_counts:
            staged_counts[partition_count.group] += partition_count.rows
        # Parquet can skip row groups for an IN filter on months, but not for NOT IN.
        deliveries = (
            (service, month and str(month)) for service, month in staged_counts
        )
        pending_df = staged_df.filter(partition_filter_sql(DELIVERY_KEY, deliveries))

        def log_counts(counts: list[tuple], is_finished: bool) -> None:
            rows = (
                (*row, n, is_finished)
                for n, row in enumerate(counts, start=len(log_entries))
            )
            merge_log.append(
                create_small_dataframe(table.spark, rows, MERGE_LOG_SCHEMA)
            )

        with folders.scratch_folder(table.spark, "deliveries") as scratch_path:
            duplicates_df = _aggregate_monthly_duplicates(
                merge.read_partitions(table, partition_counts), pending_df
            )
            duplicates_df = folders.checkpoint_to_storage(
                duplicates_df, f"{scratch_path}/copies"
            )
            counts = _count_changes(staged_counts, duplicates_df)
            source_df = duplicates_df.filter("trip_id IS NULL")
            target_df = duplicates_df.filter("trip_id IS NOT NULL")
            log_counts(counts, is_finished=False)
            self.upsert(
                pending_df, merge.MergeLookup(partition_counts, source_df, target_df)
            )
            log_counts(counts, is_finished=True)
        return _merge_report(merge_log.read())

    def _facts(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        return self._with_partition(fact_trips(df, partition_cols))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            *self.table.partition_by, truncate_to_period("pickup_datetime", self.period)
        )


def _aggregate_monthly_duplicates(
    target_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Aggregate duplicate candidates to one row per trip and file month, counted in ``copies``.

    Target rows pass through unchanged. Their ``file_month`` is null; only they have a ``trip_id``.
    """
    candidates_df = find_duplicate_candidates(
        pending_df.unionByName(target_df, allowMissingColumns=True), TRIP_KEY
    )
    derived_cols = (
        name for name in target_df.columns if name not in (*TRIP_KEY, *TRIP_DETAILS)
    )
    return candidates_df.groupBy(
        *order_time_columns_first(candidates_df, TRIP_KEY), "file_month", *derived_cols
    ).agg(expr("count(*) AS copies"), *(expr(f"min({c}) AS {c}") for c in TRIP_DETAILS))


def _count_changes(
    staged_counts: Mapping[tuple, int], duplicates_df: DataFrame
) -> list[tuple]:
    """Return each delivery's staged row count and its inserted, updated and unchanged trip counts.

    A row with no duplicate is always an insert, so only ``duplicates_df`` needs to be compared.
    Within each trip, the existing target row sorts first.
    """
    key_cols = order_time_columns_first(duplicates_df, TRIP_KEY)
    preceding_window = f"""OVER (PARTITION BY {", ".join(key_cols)} ORDER BY file_month NULLS FIRST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    update_condition = " OR ".join(
        f"coalesce({name} < min({name}) {preceding_window}, {name} IS NOT NULL)"
        for name in TRIP_DETAILS
    )
    flagged_df = duplicates_df.selectExpr(
        *DELIVERY_KEY,
        "copies",
        f"count(*) {preceding_window} > 0 AS is_known",
        f"{update_condition} AS lowers",
    )
    metrics_df = flagged_df.groupBy(*DELIVERY_KEY).agg(
        expr("sum(copies) - count_if(NOT is_known) AS repeats"),
        expr("count_if(is_known AND lowers) AS updated"),
        expr("count_if(is_known AND NOT lowers) AS unchanged"),
    )
    metrics_by_delivery = {
        row[:2]: row[2:]
        for row in metrics_df.filter("file_month IS NOT NULL").collect()
    }
    counts = []
    for delivery, row_count in sorted(staged_counts.items()):
        duplicate_count, updated, unchanged = metrics_by_delivery.get(
            delivery, (0, 0, 0)
        )
        counts.append(
            (*delivery, row_count, row_count - duplicate_count, updated, unchanged)
        )
    return counts


def _merge_report(merge_log_df: DataFrame) -> DataFrame:
    first_entry = expr(
        "min(struct(entry, staged_rows, inserted, updated, unchanged)) AS first"
    )
    cumulative_window = Window.partitionBy("service_type").orderBy("entry")
    return (
        merge_log_df.groupBy(*DELIVERY_KEY)
        .agg(first_entry, expr("bool_or(finished) AS finished"))
        .filter("finished")
        .select(*DELIVERY_KEY, "first.*")
        .withColumn("fact_rows", F.sum("inserted").over(cumulative_window))
        .drop("entry")
    )
