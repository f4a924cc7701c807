"""Tests that every plan with reference SQL returns the same rows as running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.operators import skew
from playtally.plans.catalog import discover_plans, get_reference_sql
from tests.support import assert_matches_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in discover_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def comparisons(request):
    """Return a completed future per selected plan. Comparisons run concurrently, as each uses about one core."""
    dataset = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def assert_plan_matches_sql(plan):
        assert_matches_sql(
            plan(dataset.spark, dataset.location),
            dataset.location,
            get_reference_sql(plan),
        )

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        if request.param == "awkward":
            monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 12)
        return {
            name: pool.submit(assert_plan_matches_sql, PLANS_WITH_SQL[name])
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
