"""Resolve the published star schema's relations and run data quality checks on them."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Row

from meterhouse.quality.checks import quality_report
from meterhouse.quality.rules import WAREHOUSE_CHECKS
from meterhouse.services import GREEN, YELLOW
from meterhouse.session import run_concurrently
from meterhouse.tables import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEWS = {"stg_green_tripdata": GREEN, "stg_yellow_tripdata": YELLOW}
# Each relation and its direct dependencies, in topological (build) order.
MODEL_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "taxi_zone_lookup": (),
    "stg_green_tripdata": (),
    "stg_yellow_tripdata": (),
    "int_trips_unioned": tuple(STAGING_VIEWS),
    "dim_vendors": ("int_trips_unioned",),
    "dim_zones": ("taxi_zone_lookup",),
    "fact_trips": tuple(STAGING_VIEWS),
    "monthly_revenue_per_location": ("fact_trips", "dim_zones"),
}
VIEWS = set(MODEL_DEPENDENCIES) - {"taxi_zone_lookup", "fact_trips"}

CHECK_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


class RelationSummary(NamedTuple):
    """A published relation's type (table or view), row count and quality check totals."""

    relation: str
    kind: str
    row_count: int
    checks_run: int
    checks_failed: int


SUMMARY_SCHEMA = (
    "relation string, kind string, row_count bigint, checks_run int, checks_failed int"
)


def select_relations(model: str | None = None, upstream: bool = False) -> list[str]:
    """List all relations, or one and optionally its upstream dependencies, in build order."""
    if model is None:
        return list(MODEL_DEPENDENCIES)
    if model not in MODEL_DEPENDENCIES:
        raise ValueError(
            f"Unknown model {model!r}: expected one of {', '.join(MODEL_DEPENDENCIES)}"
        )
    selected = {model}
    for name in reversed(MODEL_DEPENDENCIES):
        if upstream and name in selected:
            selected.update(MODEL_DEPENDENCIES[name])
    return [name for name in MODEL_DEPENDENCIES if name in selected]


def check_warehouse(
    warehouse: Warehouse, model: str | None = None, earlier: Iterable[Row] = ()
) -> list[Row]:
    """Run all declared checks, or those of one model, on the currently published relations.

    Nothing is built or written. An unknown or unpublished model raises an error.
    ``earlier`` results are reused, so the relations must not have changed since those checks ran.
    """
    return PublishedTableReader(warehouse).check(select_relations(model), earlier)


def check_selections(
    warehouse: Warehouse, models: Iterable[str | None]
) -> list[list[Row]]:
    """Return one quality report per model selection, running shared checks only once."""
    reports = []
    for model in models:
        reports.append(check_warehouse(warehouse, model, earlier=chain(*reports)))
    return reports


@dataclass(frozen=True)
class PublishedTableReader:
    """Reads a warehouse's published relations, even if missing from the session's catalog."""

    warehouse: Warehouse

    def name_of(self, relation: str) -> str:
        """Return a relation's qualified name, restoring its catalog entry if it is missing."""
        warehouse = self.warehouse
        table = self.warehouse.table(relation)
        if warehouse.spark.catalog.tableExists(table.name):
            return table.name
        if not self.has(relation):
            raise ValueError(f"{relation} has not been built")
        if relation not in VIEWS:
            table.register()
            return table.name
        service = STAGING_VIEWS.get(relation)
        for dependency in (
            [service.table_name] if service else MODEL_DEPENDENCIES[relation]
        ):
            if not service or warehouse.table(dependency).exists():
                self.name_of(dependency)
        warehouse.register_view(relation, warehouse.published_query(relation))
        return table.name

    def has(self, relation: str) -> bool:
        """Return whether a relation has been published."""
        if relation in VIEWS:
            return bool(self.warehouse.published_query(relation))
        return self.warehouse.table(relation).exists()

    def check(
        self,
        relations: Sequence[str] = tuple(MODEL_DEPENDENCIES),
        earlier: Iterable[Row] = (),
    ) -> list[Row]:
        """Run the declared checks on the given relations. Failures are reported, not raised.

        A check against an unbuilt dimension has a null failure count. A check with a result in
        ``earlier`` reuses that result instead of running again.
        """
        cached_results = {
            result[:3]: result for result in earlier if result.model in relations
        }
        checks = [
            check
            for check in WAREHOUSE_CHECKS
            if check.model in relations
            and (check.model, check.column, check.name) not in cached_results
        ]
        required_models = {model for check in checks for model, _ in check.needs()}
        published_dfs = {
            model: self.warehouse.spark.table(self.name_of(model))
            for model in {*relations, *filter(self.has, required_models)}
        }
        results = quality_report(published_dfs, checks).collect() if checks else []
        for model, column, check_name, failures, _ in results:
            if failures:
                log.warning(
                    "%s.%s fails %s %s times", model, column, check_name, failures
                )
        return [*cached_results.values(), *results]

    def summarise(
        self, relations: Sequence[str] = tuple(MODEL_DEPENDENCIES)
    ) -> list[RelationSummary]:
        """Return the row count and quality check totals for each of the given relations."""
        spark = self.warehouse.spark
        results = [
            result for result in self.check(relations) if result.failures is not None
        ]

        def build_summary(relation: str) -> RelationSummary:
            kind = "view" if relation in VIEWS else "table"
            outcomes = [result.passed for result in results if result.model == relation]
            row_count = spark.table(self.name_of(relation)).count()
            return RelationSummary(
                relation, kind, row_count, len(outcomes), outcomes.count(False)
            )

        return run_concurrently(spark, build_summary, relations)
