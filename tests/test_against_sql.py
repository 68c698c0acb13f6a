"""Tests that each job with a reference SQL file returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tablecensus.plans.registry import JOBS
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    collect_rows,
    run_sql,
    get_sql_path,
)

# Maps each case to its data directory fixture and Spark session settings.
CASES = {
    "given": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_with_hot_keys": ("awkward_dir", LARGE_SCALE_CONF),
    "empty": ("empty_dir", {}),
}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_path(job).exists()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a (column names, rows) future for each selected test, keyed by job name and case.

    Stage overhead dominates on small tables, so jobs run concurrently, each in its own Spark session.
    """
    # PySpark initializes its streaming connection lazily, and that initialization is not thread-safe.
    streaming_lock = Lock()

    def run_job(name, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        with streaming_lock if name.startswith("stream_") else nullcontext():
            result_df = JOBS[name](session, data_dir)
        return result_df.columns, collect_rows(result_df)

    pool, futures = ThreadPoolExecutor(6), {}
    for test in request.session.items:
        if test.module is request.module:
            name, case = test.callspec.params["name"], test.callspec.params["case"]
            fixture_name, settings = CASES[case]
            futures[name, case] = pool.submit(
                run_job, name, request.getfixturevalue(fixture_name), settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, case):
    data_dir = request.getfixturevalue(CASES[case][0])
    expected_columns, expected_rows = run_sql(
        data_dir, get_sql_path(JOBS[name]).read_text(encoding="utf-8")
    )
    actual_columns, actual_rows = results[name, case].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert expected_rows or not case.startswith(
        "awkward"
    ), "the awkward tables give this job nothing to find"
