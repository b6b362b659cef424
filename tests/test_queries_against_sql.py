"""Check that queries with reference SQL match its results and use scalable physical plans."""

import pytest

from foldwright.queries import get_query_catalogue
from tests.support import (
    assert_same_table,
    get_physical_plan,
    get_queries_with_sql,
    run_sql,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
CASES = [
    pytest.param(
        statement, id=f"{name}-{dataset}", marks=pytest.mark.runs(name, dataset)
    )
    for name, (_, statement) in get_queries_with_sql().items()
    for dataset in ("sf0.001", "awkward")
]


@pytest.mark.parametrize("statement", CASES)
def test_query_matches_reference_sql(run, statement):
    assert_same_table(run.table, run_sql(statement, run.folder))
    plan = get_physical_plan(run.result)
    assert not [op for op in UNSCALABLE_OPERATORS if op in plan]


@pytest.mark.parametrize("name", ["audit_run", "baseline_report", "stage_summary"])
def test_intermediate_job_plans_avoid_unscalable_operators(
    spark, awkward, executed_plans, name
):
    get_query_catalogue()[name](spark, awkward)
    assert len(executed_plans) > 3
    assert not [
        op for op in UNSCALABLE_OPERATORS for plan in executed_plans if op in plan
    ]
