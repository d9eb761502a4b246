"""Compare each job that has a reference SQL statement against that statement's result."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from meterhouse.plans.directory import all_jobs
from meterhouse.plans.statements import statement, statement_names
from tests.comparing import assert_same_table, run_sql

JOBS = all_jobs()
MAX_CONCURRENT_JOBS = 4
# Every job runs on the edge-case ("awkward") dataset. These always run on generated data too.
MAIN_JOBS = (
    "build_warehouse",
    "daily_zone_stats",
    "fact_trips",
    "ingest_trips_and_zones",
    "load_month",
    "monthly_revenue_per_location",
    "product_price_report",
    "quality_report",
    "trips_with_zones",
    "warehouse_from_files",
)


def pytest_generate_tests(metafunc):
    job_names = sorted(statement_names() & set(JOBS))
    if metafunc.config.getoption("--all-datasets", default=False):
        cases = list(product(job_names, ["awkward", "tiny", "small"]))
    else:
        cases = [*product(job_names, ["awkward"]), *product(MAIN_JOBS, ["tiny"])]
    metafunc.parametrize(("name", "dataset"), cases)


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Submit the selected jobs to a thread pool, since one small job leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, dataset):
        return JOBS[name](spark, datasets[dataset])

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(results, datasets, name, dataset):
    expected = run_sql(datasets[dataset], statement(name))
    assert_same_table(results[name, dataset].result(), expected)
