"""Fetch monthly trip files from their publisher into shared storage."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from meterhouse import folders
from meterhouse.services import Service
from meterhouse.session import create_small_dataframe
from meterhouse.sources import transfer

log = logging.getLogger(__name__)

REQUEST_SCHEMA = "source string, target string"


class LandingResult(NamedTuple):
    """The result for one requested file, with status ``landed``, ``missing`` or ``failed``."""

    service: str
    file_month: date
    filename: str
    status: str
    csv_bytes: int | None
    line_count: int | None
    problem: str | None


LANDING_SCHEMA = (
    "service string, file_month date, filename string, status string, csv_bytes bigint, "
    "line_count bigint, problem string"
)


def land_files(
    spark: SparkSession,
    source: str,
    landing: str,
    service_months: Iterable[tuple[Service, date]],
) -> list[LandingResult]:
    """Decompress ``source/SERVICE/NAME.csv.gz`` to ``landing/SERVICE/NAME.csv`` for each month.

    ``source`` is a folder or a URL. Executors stream the files in parallel. Fetches are
    idempotent, and a failed fetch leaves no partial output and does not affect the others.
    Unlike the gzip source, a landed file is splittable, so tasks can read it in parallel.
    """
    if not source.startswith(transfer.WEB_SCHEMES):
        source = folders.qualify_path(spark, source)
    landing = folders.create(spark, landing)
    relative_paths = {
        (s, month): f"{s.name}/{s.csv_name(month)}" for s, month in service_months
    }
    if not relative_paths:
        return []

    requests = [
        (f"{source.rstrip('/')}/{path}.gz", f"{landing}/{path}")
        for path in relative_paths.values()
    ]
    fetch_results = (
        create_small_dataframe(spark, requests, REQUEST_SCHEMA)
        .mapInArrow(transfer.fetch_files, transfer.FETCH_RESULT_SCHEMA)
        .collect()
    )
    results_by_target = {result.target: result for result in fetch_results}

    report = []
    for (service, month), path in relative_paths.items():
        _, *result, error = results_by_target[f"{landing}/{path}"]
        if error:
            log.warning("Could not land %s: %s", path, error)
        report.append(
            LandingResult(service.name, month, service.csv_name(month), *result, error)
        )
    return report


@contextmanager
def readable_path(spark: SparkSession, address: str) -> Iterator[str]:
    """Yield a path Spark can read. A URL is downloaded to a temporary file, removed on exit."""
    if not address.startswith(transfer.WEB_SCHEMES):
        yield address
        return
    with folders.scratch_folder(spark, "download") as folder:
        target = (
            f"{folder}/content{'.gz' if urlsplit(address).path.endswith('.gz') else ''}"
        )
        request = create_small_dataframe(spark, [(address, target)], REQUEST_SCHEMA)
        request.mapInArrow(transfer.copy_files, REQUEST_SCHEMA).collect()
        yield target
