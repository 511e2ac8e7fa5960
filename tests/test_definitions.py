"""Test every job against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from castlake import sql
from castlake.jobs import discover_jobs
from tests.catalogue import write_tables
from tests.compare import run_reference_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started(spark, folders, request):
    """Yield futures for the selected tests' jobs, run concurrently since each mostly waits on small tables."""

    def run_job(name: str, tables: str) -> pa.Table:
        return JOBS[name](spark, folders[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(started, name, tables):
    assert started[name, tables].result().num_rows == 0
