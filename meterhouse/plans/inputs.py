"""The inputs that many jobs derive from a dataset folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse import folders
from meterhouse.services import SERVICES, Service
from meterhouse.session import run_concurrently, tune_session
from meterhouse.sources.archive import restore_files
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.lookups import write_lookup_csv
from meterhouse.tables import Warehouse
from meterhouse.warehouse import models
from meterhouse.warehouse.build import WarehouseBuild
from meterhouse.warehouse.staging import stage_services

Result = TypeVar("Result")

# The years that the warehouse covers, and the turn of the year that divides them.
FIRST_DAY = date(2019, 1, 1)
LAST_DAY = date(2020, 12, 31)
SECOND_YEAR_START = datetime(2020, 1, 1)
DELIVERED_IN_FIRST_YEAR = f"file_month < DATE '{SECOND_YEAR_START.date()}'"


def dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open the raw tables for a job, with the session tuned for it."""
    return Dataset(tune_session(spark), data_dir)


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bound the memory of each task of a job that groups all trips and returns unordered rows.

    Over large tables the job runs at once, in a session sized for it, and its result is stored in
    the shared folder. It then no longer matters when, or with what settings, the caller reads it.
    """

    @wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **options) -> DataFrame:
        sized = dataset(spark, data_dir).trip_session()
        rows = job(sized, data_dir, *args, **options)
        if sized is spark:
            return rows
        path = f"{folders.create_checkpoint_subdir(spark, job.__name__)}/rows"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return run


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips of both services under common names."""
    return dataset(spark, data_dir).deliveries()


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows of both services, copies included."""
    return stage_services(dataset(spark, data_dir).raw_by_service())


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows unstored, so that a job computes only the columns it uses."""
    return models.fact_trips(staged(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone dimension."""
    return models.dim_zones(dataset(spark, data_dir).read("taxi_zone_lookup"))


def split_by_delivery_year(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Divide rows into those delivered in the first year and all others."""
    return raw.filter(DELIVERED_IN_FIRST_YEAR), raw.filter(
        f"NOT ({DELIVERED_IN_FIRST_YEAR})"
    )


def run_per_service(
    spark: SparkSession, job: Callable[[Service], Result]
) -> dict[Service, Result]:
    """Run a job for both services side by side."""
    return dict(zip(SERVICES, run_concurrently(spark, job, SERVICES)))


@contextmanager
def published_files(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> Iterator[str]:
    """Restore the archived files of one service or both to a folder that lasts for the block."""
    data = dataset(spark, data_dir)
    files = data.read("trip_files").filter(
        f"service = '{service.name}'" if service else "true"
    )
    with folders.scratch_folder(spark, "published") as folder:
        restore_files(files, data.read("trip_file_lines"), folder)
        yield folder


@contextmanager
def zone_file(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export the zone lookup as CSV to a path that lasts for the block."""
    with folders.scratch_folder(spark, "zones") as folder:
        path = f"{folder}/taxi_zone_lookup.csv"
        write_lookup_csv(dataset(spark, data_dir).read("taxi_zone_lookup"), path)
        yield path


@contextmanager
def warehouse_build(
    spark: SparkSession, data_dir: str, target: str
) -> Iterator[WarehouseBuild]:
    """Set up a build over the raw tables in a new warehouse. It can run during the block."""
    data = dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark, target)
    raw_tables = {
        service: warehouse.link(
            service.table_name, data.path(service.table_name), raw.schema
        )
        for service, raw in data.raw_by_service().items()
    }
    with zone_file(spark, data_dir) as zones_csv:
        yield WarehouseBuild(warehouse, raw_tables, zones_csv, target)
