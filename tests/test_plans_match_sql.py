"""Tests that every plan with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import create_dataset
from tests.comparing import PLANS, SQL_STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, data_root, tmp_path_factory):
    """Check the selected plans concurrently on one dataset and return their futures. The edge-case dataset disables broadcast joins."""
    if request.param == "sample":
        folder = str(data_root / "sf0.001")
    else:
        tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
        folder = create_dataset(
            spark, tmp_path_factory.mktemp(request.param), **tables
        ).folder

    def check_plan(name: str) -> None:
        assert_matches_sql(PLANS[name](spark, folder), SQL_STATEMENTS[name], folder)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    plan_names = [case["name"] for case in cases if case["checks"] == request.param]
    if request.param == "awkward":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_plan, name) for name in plan_names}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return futures


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(checks, name):
    checks[name].result()
