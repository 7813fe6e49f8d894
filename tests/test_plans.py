"""Physical plans of the jobs: JVM-only expressions, no accidental
Cartesian products, pruning where a read asks for one partition."""

from __future__ import annotations

import inspect

import pytest

from sediment.plans import changes, landing, people, sales, school, seats, staff

MODULES = [changes, landing, people, sales, school, seats, staff]

# The one job whose result is by definition a cross product (every student
# with every assignment); its small side is broadcast after a size check.
CROSS_PRODUCT_JOBS = {"missing_submissions"}


def _jobs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and f"{name.upper()}_SQL" in vars(module):
                out.append(pytest.param(fn, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", _jobs())
def test_plan_has_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if job.__name__ not in CROSS_PRODUCT_JOBS:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_partition_read_prunes(spark, sf001, tmp_dir):
    sales.write_year_ranges(sales.sales(spark, sf001), f"{tmp_dir}/ranges")
    one = sales.read_partition(spark, f"{tmp_dir}/ranges", "p1")
    assert "PartitionFilters: [isnotnull(partition" in _plan(one)
    assert one.select("partition").distinct().collect()[0][0] == "p1"


def test_version_filter_reaches_the_scan(spark, sf001):
    plan = _plan(changes.changes_in_version_range(spark, sf001))
    assert "GreaterThanOrEqual(_commit_version,10)" in plan


def test_latest_row_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(people.latest_record_per_person(spark, sf001))
    assert plan.count("SortAggregate") == 2  # partial (map side) and final
    assert "Window" not in plan
