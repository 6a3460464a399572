"""Check that every report with a reference SQL query returns the same columns, types and rows as that query."""

import importlib
import inspect
import pkgutil

import pytest

import rillstat.queries
from tests.comparison import assert_matches_sql


def _reports_with_sql() -> list:
    modules = [
        importlib.import_module(f"rillstat.queries.{m.name}")
        for m in pkgutil.iter_modules(rillstat.queries.__path__)
    ]
    return [
        pytest.param(report, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, report in inspect.getmembers(module, inspect.isfunction)
        if report.__module__ == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    ]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(("report", "sql"), _reports_with_sql())
def test_report_matches_reference_sql(spark, request, report, sql, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(report(spark, input_dir), sql, input_dir)
