"""Tests that compare each plan's output with its reference SQL, where available.

The edge-case ("awkward") dataset uses LARGE_DATA_CONF to also cover the large-table code paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableproof.plans.catalogue import discover_plans, expected_sql, has_sql
from tests.support import LARGE_DATA_CONF, assert_same_rows, shared_database

PLANS = discover_plans()
SPARK_CONF_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_CONF}


@pytest.fixture(scope="module")
def results(request, spark, sample_folder, awkward_folder):
    """Submit the selected plans concurrently up front, since scheduling dominates small jobs."""
    folders = {"sample": sample_folder, "awkward": awkward_folder}

    def run_plan(name, shop):
        session = spark.newSession()
        for key, value in SPARK_CONF_BY_DATASET[shop].items():
            session.conf.set(key, value)
        return PLANS[name](session, folders[shop]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(run_plan, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", sorted(filter(has_sql, PLANS)))
def test_plan_matches_reference_sql(request, results, name, shop):
    database = shared_database(request.getfixturevalue(f"{shop}_folder"))
    database.register("actual", results.pop((name, shop)).result())
    queries = ("FROM actual", expected_sql(name))
    actual_schema, expected_schema = (
        [row[:2] for row in database.sql(f"DESCRIBE {sql}").fetchall()]
        for sql in queries
    )
    assert actual_schema == expected_schema
    assert_same_rows(*(database.sql(sql).fetchall() for sql in queries))
