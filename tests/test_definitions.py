"""Test that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import SQL_FILES, load_query
from tallyhouse.jobs import JOBS
from tests.comparison import query_duckdb, assert_same_rows
from tests.sessions import LARGE_SCALE_CONF, configured

# Spark configuration overrides for each shop fixture.
SHOPS = {
    "medium_shop": {},
    "awkward_shop": {},
    "empty_shop": {},
    "random_shop": LARGE_SCALE_CONF,
}


@pytest.fixture(scope="module", params=SHOPS)
def comparisons(spark, request):
    """Run the selected jobs concurrently on one shop, since a single job on so little data leaves most cores idle."""
    export = request.getfixturevalue(request.param)
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    }

    def assert_matches_sql(name):
        assert_same_rows(
            JOBS[name](spark, export), query_duckdb(export, load_query(name))
        )

    with configured(spark, SHOPS[request.param]):
        pool = ThreadPoolExecutor(max_workers=5)
        yield {
            name: pool.submit(assert_matches_sql, name)
            for name in JOBS
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
