"""Queries whose result SQL cannot state exactly, checked against brute
force or against the bound their purpose sets."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sediment.plans import changes, people, staff
from sediment.plans import silver as silver_jobs
from sediment.sources.landing import PERSON_SCHEMA, rescue
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


def test_approx_distinct_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(con.sql("SELECT load_folder, count(DISTINCT id) FROM person_landing "
                         "GROUP BY 1").fetchall())
    for r in people.approx_distinct_persons_per_folder(spark, path).collect():
        assert abs(r["distinct_ids_estimate"] - exact[r["load_folder"]]) <= 0.05 * exact[r["load_folder"]]


def test_approx_quartiles_within_one_percent_rank(spark, tables):
    path, con = tables
    salaries = {}
    for folder, salary in con.sql("SELECT load_folder, salary FROM person_landing "
                                  "WHERE salary IS NOT NULL").fetchall():
        salaries.setdefault(folder, []).append(salary)
    for r in people.approx_salary_quartiles(spark, path).collect():
        values = sorted(salaries[r["load_folder"]])
        n = len(values)
        for q, frac in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            below = sum(1 for v in values if v < r[q])
            at_most = sum(1 for v in values if v <= r[q])
            target = frac * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def _org(con):
    nodes = dict(con.sql("SELECT emp_id, min(mgr_id) FROM staff GROUP BY emp_id").fetchall())
    return nodes


def test_subtree_sizes_brute_force(spark, tables):
    path, con = tables
    nodes = _org(con)
    children = {}
    for emp, mgr in nodes.items():
        if mgr is not None and emp not in staff.TOP_MANAGERS:
            children.setdefault(mgr, []).append(emp)
    expect = {}

    def size(e):
        total = 0
        for c in children.get(e, []):
            total += 1 + size(c)
        expect[e] = (len(children.get(e, [])), total)
        return total

    for top in staff.TOP_MANAGERS:
        if top in nodes:
            size(top)
    got = {r["emp_id"]: (r["direct_reports"], r["all_reports"])
           for r in staff.org_subtree_size(spark, path).collect()}
    assert got == expect


def test_broken_chains_brute_force(spark, tables):
    path, con = tables
    nodes = _org(con)
    expect = {}
    for emp in nodes:
        seen, cur = {emp}, emp
        while True:
            if cur in staff.TOP_MANAGERS:
                break
            mgr = nodes[cur]
            if mgr is None:
                expect[emp] = "no_manager"
                break
            if mgr not in nodes:
                expect[emp] = "missing"
                break
            if mgr in seen:
                expect[emp] = "cycle"
                break
            seen.add(mgr)
            cur = mgr
    got = {r["emp_id"]: r["problem"] for r in staff.hierarchy_broken_chains(spark, path).collect()}
    assert got == expect


def test_key_partition_keeps_keys_together_and_is_stable(spark, tables):
    path, _ = tables
    first = staff.staff_key_partition(spark, path)
    per_key = first.groupBy("emp_id").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where(F.col("n") > 1).count() == 0
    assert first.where(~F.col("partition").between(0, 7)).count() == 0
    again = {(r["emp_id"], r["partition"]) for r in staff.staff_key_partition(spark, path).collect()}
    assert again == {(r["emp_id"], r["partition"]) for r in first.collect()}


def test_repartition_by_id_keeps_ids_together(spark, tables):
    path, con = tables
    parts = people.people_repartition_by_id(spark, path)
    assert parts.count() == con.sql("SELECT count(*) FROM person_landing").fetchall()[0][0]
    per_id = parts.groupBy("id").agg(F.countDistinct("part").alias("n"))
    assert per_id.where(F.col("n") > 1).count() == 0
    assert parts.where(~F.col("part").between(0, 9)).count() == 0


def test_silver_sample_rows_are_silver_rows(spark, tables):
    path, _ = tables
    sample = changes.silver_sample_rows(spark, path)
    silver = changes.silver_from_changes(spark, path).select(*sample.columns)
    assert sample.count() == min(10, silver.count())
    assert sample.subtract(silver).count() == 0


def test_rescue_keeps_columns_outside_the_schema(spark, sf001, con):
    out = rescue(people.landing(spark, sf001), PERSON_SCHEMA, keep=["file_path", "load_folder"])
    assert out.count() == con.sql("SELECT count(*) FROM person_landing").fetchall()[0][0]
    row = out.where(F.col("_rescued_data").contains("email")).first()
    blob = json.loads(row["_rescued_data"])
    assert set(blob) <= {"email", "op", "extracted_at"} and "email" in blob


def test_first_seen_merge_passes_lowest_version_once(spark, sf001):
    silver = silver_jobs.silver_first_seen_merge(spark, sf001)
    changes = spark.read.parquet(f"{sf001}/person_changes.parquet")
    lowest = changes.groupBy("id").agg(F.min("_commit_version").alias("v"))
    got = silver.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.first("bronze_version").alias("v"))
    assert got.where(F.col("n") != 1).count() == 0
    joined = got.join(lowest, got["id"].eqNullSafe(lowest["id"]))
    assert joined.where(got["v"] != lowest["v"]).count() == 0
    assert silver.count() == lowest.count()
