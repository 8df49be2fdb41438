"""Check that each query with a reference SQL statement matches its result and has a scalable physical plan."""

import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from cohortvalue import queries
from tests.compare import assert_matches_sql, executed_plans, get_physical_plan

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
QUERIES_WITH_SQL = {
    query.__name__: (query, sql)
    for module in QUERY_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
    and (query := getattr(module, name.removesuffix("_SQL").lower()))
}
UNPARTITIONED_WINDOW_PATTERN = r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)"
UNSCALABLE_PLAN_PATTERN = re.compile(
    f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{UNPARTITIONED_WINDOW_PATTERN}"
)


def check(spark, name, data_dir):
    query, sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, sql, data_dir)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected comparisons concurrently, since Spark scheduling overhead dominates on small tables.

    On teardown, assert that all intermediate writes and checkpoints also used scalable plans.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    cases = {
        (case["name"], case["folder"]): request.getfixturevalue(case["folder"])
        for case in selected_params
    }
    with executed_plans(spark) as plans:
        yield {
            case: pool.submit(check, spark, case[0], data_dir)
            for case, data_dir in cases.items()
        }
        pool.shutdown(cancel_futures=True)
    assert plans and not [
        plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_query_matches_reference_sql(checks, name, folder):
    checks[name, folder].result()
