"""Jobs that run data quality checks on the warehouse and audit the deliveries."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans import inputs
from meterhouse.quality import (
    checks,
    deliveries,
    duplicates,
    near_duplicates,
    screening,
)
from meterhouse.quality.rules import CANDIDATE_KEYS, DOCUMENTED_CODES, WAREHOUSE_CHECKS
from meterhouse.tables import Warehouse
from meterhouse.warehouse import models


@inputs.in_small_tasks
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's declared checks, and count the failures of each."""
    return checks.quality_report(_build_models(spark, data_dir), WAREHOUSE_CHECKS)


@inputs.in_small_tasks
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values in the declared and candidate keys of zones and trips."""
    unique_checks = _select_checks(checks.Unique, "dim_zones", "fact_trips")
    return checks.offending_values(
        _build_models(spark, data_dir), [*unique_checks, *CANDIDATE_KEYS]
    )


@inputs.in_small_tasks
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips with a null in a required column, one row per violation."""
    output_cols = ["trip_id", "service_type", "pickup_datetime", "total_amount"]
    not_null_checks = _select_checks(checks.NotNull, "fact_trips")
    return checks.find_violations(
        _build_models(spark, data_dir), not_null_checks, output_cols
    ).drop("value")


@inputs.in_small_tasks
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in the fact table that are not among the declared or documented values."""
    value_checks = [
        *_select_checks(checks.AcceptedValues, "fact_trips"),
        *DOCUMENTED_CODES,
    ]
    return checks.offending_values(_build_models(spark, data_dir), value_checks).drop(
        "model"
    )


@inputs.in_small_tasks
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips whose pickup or dropoff zone is not in the zone dimension."""
    relationship_checks = _select_checks(checks.Relationship, "fact_trips")
    orphans = checks.find_violations(
        _build_models(spark, data_dir), relationship_checks, ["trip_id", "service_type"]
    )
    return orphans.selectExpr("* EXCEPT (value)", "bigint(value) AS location_id")


def screen_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid trips, quarantine implausible ones, and return the latter with the reasons."""
    trips = inputs.trips(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    _, quarantined = screening.screen_trips(Warehouse.fresh(spark), trips, zones)
    return quarantined.select("trip_id", "service_type", "reasons")


def compare_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct trips under each deduplication key, per service and month."""
    return duplicates.compare_trip_keys(inputs.deliveries(spark, data_dir))


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row hash collisions between distinct trips, which would cause a load to drop one."""
    return duplicates.row_hash_collisions(inputs.deliveries(spark, data_dir))


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrected totals that the partitioned, insert-only load would ignore."""
    return duplicates.dropped_corrections(inputs.deliveries(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips with conflicting duplicates, and whether their fact row matches a source row."""
    return duplicates.duplicate_conflicts(inputs.staged(spark, data_dir))


def duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate trips: resent records of one ride that exact deduplication misses."""
    return near_duplicates.cluster_resent_trips(
        _with_trip_id(inputs.staged(spark, data_dir))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each delivery's rows are, and how many are previously unseen trips."""
    return deliveries.late_arrivals(inputs.deliveries(spark, data_dir))


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and billed amounts between the raw data and the fact table."""
    return deliveries.reconcile_raw_to_fact(inputs.deliveries(spark, data_dir))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every delivery: null count, distinct count and min/max."""
    return deliveries.profile_deliveries(inputs.deliveries(spark, data_dir))


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery and vendor, how billed totals differ from the sum of their charges."""
    return deliveries.fare_component_audit(inputs.deliveries(spark, data_dir))


def _build_models(spark: SparkSession, data_dir: str) -> checks.Models:
    staged = inputs.staged(spark, data_dir)
    return {
        "staged_trips": _with_trip_id(staged),
        "fact_trips": models.fact_trips(staged),
        "dim_vendors": models.dim_vendors(staged),
        "dim_zones": inputs.zones(spark, data_dir),
    }


def _with_trip_id(staged: DataFrame) -> DataFrame:
    return staged.withColumn("trip_id", models.trip_id())


def _select_checks(
    check_type: type[checks.Check], *model_names: str
) -> list[checks.Check]:
    return [
        c
        for c in WAREHOUSE_CHECKS
        if isinstance(c, check_type) and c.model in model_names
    ]
