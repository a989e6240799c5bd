"""Tests that each query with reference DuckDB SQL matches its result and avoids unscalable physical operators."""

import pytest

from tests.support import QUERIES_WITH_SQL, assert_same_rows, get_physical_plan, run_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
    "Coalesce (",
)
CASES = [
    pytest.param((query, dataset), statement, id=f"{name}-{dataset}")
    for name, (query, statement) in QUERIES_WITH_SQL.items()
    for dataset in ("data_dir", "awkward_dir", "empty_dir")
]


@pytest.mark.parametrize(("outcome", "statement"), CASES, indirect=["outcome"])
def test_query_matches_reference_sql(outcome, statement):
    assert_same_rows(outcome.rows, run_sql(outcome.folder, statement))
    plan = get_physical_plan(outcome.result)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
