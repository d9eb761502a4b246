"""Build and publish the star schema in a catalog namespace."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from meterhouse import folders
from meterhouse.services import Service
from meterhouse.sources.lookups import load_zone_lookup
from meterhouse.tables import Table
from meterhouse.warehouse import models
from meterhouse.warehouse.published import (
    MODEL_DEPENDENCIES,
    STAGING_VIEWS,
    VIEWS,
    PublishedTableReader,
    select_relations,
)
from meterhouse.warehouse.staging import PickupWindow, staging_view_sql, union_services

log = logging.getLogger(__name__)

# Pickup time filter for each build target. Development is limited to one month.
TARGETS: dict[str, PickupWindow | None] = {
    "prod": None,
    "dev": (datetime(2019, 1, 1), datetime(2019, 2, 1)),
}

MODEL_VIEWS = {
    "int_trips_unioned": models.TRIPS_UNIONED_SQL,
    "dim_vendors": models.VENDORS_SQL,
    "dim_zones": models.ZONES_SQL,
    "monthly_revenue_per_location": models.MONTHLY_REVENUE_SQL,
}


@dataclass(frozen=True)
class WarehouseBuild(PublishedTableReader):
    """Builds the star schema for a target from raw tables in any location and the zone CSV file."""

    raw_tables: Mapping[Service, Table]
    zones_csv: str
    target: str = "prod"

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(
                f"Unknown target {self.target!r}: expected {' or '.join(TARGETS)}"
            )

    def run(self, model: str | None = None, upstream: bool = False) -> list[str]:
        """Publish the relations selected by :func:`select_relations` and return their names."""
        return self._publish_all(select_relations(model, upstream))

    def retry(self) -> list[str]:
        """Publish only the relations that failed or were not reached in this target's last run."""
        remaining = folders.read_marker(self.warehouse.spark, self._progress_marker)
        return self._publish_all(json.loads(remaining)) if remaining else self.run()

    def name_of(self, relation: str) -> str:
        """Return a relation's qualified name, republishing a view missing from the catalog."""
        full_name = self.warehouse.full_name(relation)
        if relation in VIEWS and not self.warehouse.spark.catalog.tableExists(
            full_name
        ):
            self._publish(relation)
        return super().name_of(relation)

    @property
    def _progress_marker(self) -> str:
        return f"{self.warehouse.folder}/_remaining_{self.target}.json"

    def _publish_all(self, relations: list[str]) -> list[str]:
        spark = self.warehouse.spark
        for index, relation in enumerate(relations):
            folders.write_marker(
                spark, self._progress_marker, json.dumps(relations[index:])
            )
            self._publish(relation)
        folders.write_marker(spark, self._progress_marker, json.dumps([]))
        return relations

    def _publish(self, relation: str) -> None:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        inputs = {name: self.name_of(name) for name in MODEL_DEPENDENCIES[relation]}
        if service := STAGING_VIEWS.get(relation):
            raw_table = self.raw_tables[service]
            query = staging_view_sql(
                raw_table.read(), raw_table.name, service, TARGETS[self.target]
            )
            warehouse.publish_view(relation, query)
        elif relation in MODEL_VIEWS:
            warehouse.publish_view(relation, MODEL_VIEWS[relation].format(**inputs))
        elif relation == "fact_trips":
            staged_dfs = {
                STAGING_VIEWS[name]: spark.table(full_name)
                for name, full_name in inputs.items()
            }
            warehouse.table(relation).replace(
                models.fact_trips(union_services(staged_dfs))
            )
        else:
            load_zone_lookup(warehouse.table(relation), self.zones_csv)
        log.info("Published %s", warehouse.full_name(relation))
