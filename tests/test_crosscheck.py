"""Run every job on sample, edge-case and empty tables, and compare with its cross-check SQL if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from planchet import jobs
from planchet.crosscheck import load_crosscheck_sql
from tests.support import assert_matches_sql

INPUT_FIXTURES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("scattered", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}
COPIED_SETTING_PREFIXES = (
    "spark.sql.a",
    "spark.sql.optimizer",
    "spark.sql.shuffle",
    "spark.sql.session",
)


def check(template, job, data_dir):
    # Jobs create temporary views, so each one runs in an isolated session.
    session = template.newSession()
    for key, value in template.conf.getAll.items():
        if key.startswith(COPIED_SETTING_PREFIXES):
            session.conf.set(key, value)

    result_df = job(session, data_dir)
    if load_crosscheck_sql(job):
        assert_matches_sql(job, data_dir, result_df)
    else:
        result_df.collect()
    assert "collate" not in result_df.schema.simpleString()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.fixture(scope="module")
def outcomes(request):
    """Run this module's selected cases on four threads, since query planning dominates runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for case in cases:
        session, data_dir = (
            request.getfixturevalue(fixture)
            for fixture in INPUT_FIXTURES[case["tables"]]
        )
        futures[case["name"], case["tables"]] = pool.submit(
            check, session, getattr(jobs, case["name"]), data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", INPUT_FIXTURES)
@pytest.mark.parametrize("name", jobs.__all__)
def test_job(outcomes, name, tables):
    outcomes[name, tables].result()
