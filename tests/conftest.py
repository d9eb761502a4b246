import os
import sys
from pathlib import Path

import pytest

from meterhouse.session import start_session
from meterhouse.tables import Warehouse
from tests.awkward_dataset import write_edge_case_dataset

# The suite runs thousands of tiny jobs. They are too short to benefit from full JIT optimisation
# and use many small files, for each of which Hadoop spawns a process.
SHORT_JOB_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


def pytest_addoption(parser):
    parser.addoption(
        "--all-datasets",
        action="store_true",
        help="compare every job with its SQL on the generated datasets as well",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_JOB_OPTIONS),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "ERROR",
    }
    return start_session("local[*]", settings)


class Datasets(dict):
    """Dataset directories by name. Skips tests that need generated data if TEST_DATA_DIR is unset."""

    GENERATED = {"tiny": "sf0.001", "small": "sf0.01"}

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                "TEST_DATA_DIR does not name the folder of the generated datasets"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], self.GENERATED[name]))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the directories of the two smaller generated datasets and the edge-case dataset."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(edge_case_dir)
    return Datasets(awkward=str(edge_case_dir))


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
