"""Verify that every job with an equivalent SQL statement matches DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedwarden.cli import JOBS
from feedwarden.plans.sql import get_sql_statements
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected jobs concurrently, because a single job leaves most cores idle on small tables."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(lambda job: JOBS[job](spark, data_dir).toArrow(), job)
            for job in sorted(set(selected_jobs))
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", get_sql_statements())
def test_job_matches_reference_sql(results, data_dir, job):
    assert_tables_equal(
        results[job].result(), run_sql(get_sql_statements()[job], data_dir)
    )
