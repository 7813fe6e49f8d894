"""Every job with SQL beside it, run on empty copies of the tables: no job
may assume a row exists, and the results must still match the SQL."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck
from tests.test_queries_match_sql import _pairs


@pytest.fixture(scope="module")
def empty_tables(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            schema = pq.read_schema(os.path.join(sf001, name))
            pq.write_table(schema.empty_table(), os.path.join(folder, name))
    return str(folder), duck(str(folder))


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_on_empty_tables(spark, empty_tables, query, sql):
    path, con = empty_tables
    assert_same(query(spark, path), con, sql)
