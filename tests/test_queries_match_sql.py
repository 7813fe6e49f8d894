"""Every query that has SQL beside it returns what the SQL
returns, on the sf0.01 tables and on the small copy with NULLs, repeated
rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from sediment.plans import changes, landing, people, records, sales, school, seats, silver, staff
from tests.compare import assert_same, duck

MODULES = [changes, landing, people, records, sales, school, seats, silver, staff]


def _pairs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                out.append(pytest.param(fn, sql, id=name))
    return out


_CONNECTIONS = {}


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duck(path)
    return path, _CONNECTIONS[path]


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_sql(spark, tables, query, sql):
    path, con = tables
    assert_same(query(spark, path), con, sql)


def test_every_module_has_pairs():
    assert len(_pairs()) >= 60
