"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB.

The SQL states each result independently of the Spark plan; the comparison
runs on the smallest scale factor and on the odd tables (nulls, copies,
repeated keys), as multisets with a float tolerance.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from conftest import assert_same_rows, duck
from veracity import plans
from veracity.plans.oracle import reference_sql

SQL = reference_sql()


def _plan_functions() -> dict:
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"veracity.plans.{info.name}")
        for name in SQL:
            fn = getattr(module, name, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


JOBS = _plan_functions()


def test_every_reference_sql_has_a_job():
    assert sorted(SQL) == sorted(JOBS)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, tables_dir)
    cols = df.columns
    actual = [tuple(r[c] for c in cols) for r in df.collect()]
    expected = duck(tables_dir).sql(SQL[name]).fetchall()
    assert_same_rows(actual, expected)
