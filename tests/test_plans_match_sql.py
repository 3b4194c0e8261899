"""Test that every plan with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from duecast import plans
from tests.comparing import assert_same_rows, run_sql


def discover_plans_with_sql():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("common_sql"):
            plan_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(
                    plan := getattr(plan_module, name.lower(), None)
                ):
                    yield pytest.param(
                        statement, id=plan.__name__, marks=pytest.mark.runs(plan=plan)
                    )


@pytest.fixture(scope="module")
def book(odd_book):
    return odd_book


@pytest.mark.parametrize("statement", list(discover_plans_with_sql()))
def test_plan_matches_reference_sql(run, book, statement):
    assert_same_rows(run.rows, run_sql(book, statement))
    physical_plan = run.frame._jdf.queryExecution().executedPlan().toString()
    assert (
        "CartesianProduct" not in physical_plan
        and "NestedLoopJoin" not in physical_plan
    )
