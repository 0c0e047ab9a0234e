"""Check that every job with an exact result matches its reference SQL and uses a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    JOBS,
    JOBS_WITH_SQL,
    assert_same_rows,
    run_sql,
    get_reference_sql,
    watching_plans,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scales(plan):
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for the selected jobs, run concurrently as they mostly idle on tiny tables.

    A job fails as soon as it executes a DataFrame whose plan contains an unscalable operator.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    with watching_plans(assert_scales):
        yield {
            (case["name"], case["data"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_with_scalable_plan(request, runs, name, data):
    expected = run_sql(get_reference_sql(JOBS[name]), request.getfixturevalue(data))
    assert_same_rows(runs[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(runs, name, data):
    assert runs[name, data].result().num_rows == 0
