"""Check that every job with a reference SQL query returns the same rows as that query does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from merchflow.jobs import JOBS
from merchflow.statements import load_job_sql
from tests.comparing import assert_matches_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]


@pytest.fixture(
    scope="module", params=["sample_sources", "odd_sources", "empty_sources"]
)
def comparisons(request, spark):
    """Yield a comparison future per selected job. They run concurrently, as no single job saturates the session."""
    source_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_job_sql(JOBS[name], source_dir, JOBS[name](spark, source_dir))

    pool = ThreadPoolExecutor(5)
    yield {
        case["name"]: pool.submit(compare, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_estimation_jobs_lack_reference_sql():
    assert JOBS.keys() - JOBS_WITH_SQL == {
        "approx_heavy_skus",
        "approx_key_profile",
        "approx_price_quantiles",
        "estimate_price_from_listing",
        "forecast_sku_sales",
        "price_tiers",
    }
