"""Check that each job with a cross-check SQL query returns exactly the same rows as the query."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kerbline.catalog import JOBS
from kerbline.crosscheck import list_crosscheck_jobs
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_files

CROSSCHECKED_JOBS = list_crosscheck_jobs()
WAREHOUSE_READERS = [
    name
    for name in CROSSCHECKED_JOBS
    if inspect.signature(JOBS[name]).parameters["source"].annotation == "Source"
]


def run_crosschecks_concurrently(
    spark, job_names: Iterable[str], source: str, raw_folder: str
) -> Iterator[dict[str, Future]]:
    """Run the cross-checks in a thread pool, since one job on small data leaves most cores idle."""

    def run_crosscheck(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, source), name, raw_folder)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_crosscheck, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the job names of the collected tests that use the requesting fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [test.callspec.params["name"] for test in tests]


@pytest.fixture(scope="module")
def on_messy_files(request, spark, messy_folder):
    yield from run_crosschecks_concurrently(
        spark, get_selected_jobs(request), messy_folder, messy_folder
    )


@pytest.fixture(scope="module")
def on_empty_files(request, spark, empty_folder):
    yield from run_crosschecks_concurrently(
        spark, get_selected_jobs(request), empty_folder, empty_folder
    )


@pytest.fixture(scope="module")
def on_files_ending_early(request, spark, tmp_path_factory):
    folder = generate_messy_files(seed=3, crashes=300, last_year=2020).write(
        tmp_path_factory.mktemp("early")
    )
    yield from run_crosschecks_concurrently(
        spark, get_selected_jobs(request), folder, folder
    )


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
def test_job_matches_crosscheck_sql_on_messy_files(name, on_messy_files):
    on_messy_files[name].result()
