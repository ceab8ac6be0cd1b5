"""Check that every plan with reference SQL returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demandcast.cli import get_available_plans
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, run_sql, get_reference_sql

PLANS = {
    name: plan
    for name, plan in get_available_plans().items()
    if get_reference_sql(plan)
}

# Streaming plans have their own tests, which ingest the edge-case tables incrementally.
BATCH_PLANS = [name for name in PLANS if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def started(request, spark):
    """Yield futures for the selected cases, run concurrently because scheduling overhead dominates on small tables."""

    def run_plan(name, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return PLANS[name](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for case in selected_cases:
            name, folder = case["name"], case["folder"]
            spark_conf = LARGE_SCALE_CONF if folder == "awkward_dir" else {}
            futures[name, folder] = pool.submit(
                run_plan, name, request.getfixturevalue(folder), spark_conf
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        *[(name, "sample_dir") for name in PLANS],
        *[(name, "awkward_dir") for name in BATCH_PLANS],
    ],
)
def test_plan_matches_reference_sql(request, started, name, folder):
    expected = run_sql(get_reference_sql(PLANS[name]), request.getfixturevalue(folder))
    assert_same_rows(started.pop((name, folder)).result(), expected)
