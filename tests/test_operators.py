"""Operators on small hand-built rows, checked against brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sediment.functions.columns import PERSON_COLUMNS, ts_literal
from sediment.operators import constraints as con
from sediment.operators import dml, hierarchy, layout, merge, ordered, series
from sediment.operators.changes import diff_snapshots, removable_rows, without_removable
from sediment.operators.latest import latest_per_key
from sediment.operators.subqueries import equals_any, greater_than_all


def _key(row):
    return tuple((v is None, v) for v in row)


def ordered_rows(values):
    return sorted(values, key=_key)


def rows(df, *cols):
    return ordered_rows(tuple(r[c] for c in cols) for r in df.collect())


# --- latest per key -------------------------------------------------------------

def test_latest_per_key_nulls_lowest_and_hot_key(spark):
    data = [(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (2, None, "x"), (None, 1, "n")]
    data += [(7, i, f"v{i}") for i in range(500)]  # one key holding most rows
    df = spark.createDataFrame(data, "k long, t int, v string")
    got = rows(latest_per_key(df, ["k"], ["t"]), "k", "t", "v")
    assert got == ordered_rows([(1, 5, "c"), (2, None, "x"), (None, 1, "n"), (7, 499, "v499")])


# --- whole-table orderings ------------------------------------------------------

def test_running_total_ties_share_total(spark):
    random.seed(3)
    data = [(random.randint(0, 40), random.randint(1, 9)) for _ in range(300)]
    df = spark.createDataFrame(data, "k int, v int")
    got = ordered.running_total(df, [("k", "asc")], "v", "total", partitions=5)
    expect = {k: sum(v for kk, v in data if kk <= k) for k, _ in data}
    for r in got.collect():
        assert r["total"] == expect[r["k"]]
    assert got.count() == len(data)


def test_running_total_unique_key(spark):
    data = [(i, (i * 7) % 11) for i in range(1, 200)]
    df = spark.createDataFrame(data, "k long, v long")
    got = {r["k"]: r["t"] for r in ordered.running_total(df, [("k", "asc")], "v", "t",
                                                         unique=True, partitions=7).collect()}
    acc = 0
    for k, v in data:
        acc += v
        assert got[k] == acc


def test_ranks_match_sql_semantics_with_nulls(spark):
    vals = [None, None, 3, 3, 3, 5, 8, 8, 10]
    df = spark.createDataFrame([(v,) for v in vals], "g int")
    got = {r["g"]: (r["rank"], r["dense_rank"])
           for r in ordered.key_ranks(df, [("g", "asc_nulls_first")], partitions=3).collect()}
    assert got == {None: (1, 1), 3: (3, 2), 5: (6, 3), 8: (7, 4), 10: (9, 5)}


def test_numbered_rows_regenerates_copies(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROW_CHUNK", 4)
    data = [(1, "a")] * 11 + [(0, "z")] * 3 + [(2, None)]
    df = spark.createDataFrame(data, "k int, s string")
    got = ordered.numbered_rows(df, [("k", "asc"), ("s", "asc")], "n", partitions=3)
    assert sorted(r["n"] for r in got.collect()) == list(range(1, 16))
    by_n = {r["n"]: (r["k"], r["s"]) for r in got.collect()}
    assert [by_n[i] for i in range(1, 16)] == sorted(data, key=lambda r: (r[0], r[1] or ""))


# --- runs, gaps, series -------------------------------------------------------------

def _brute_runs(keys, min_len):
    keys = sorted(keys)
    out, start = {}, 0
    for i in range(1, len(keys) + 1):
        if i == len(keys) or keys[i] != keys[i - 1] + 1:
            run = keys[start:i]
            if len(run) >= min_len:
                for k in run:
                    out[k] = (run[0], len(run))
            start = i
    return out


def test_consecutive_runs_cross_block_edges(spark):
    random.seed(5)
    keys = sorted({k for k in range(0, 120) if random.random() < 0.7})
    df = spark.createDataFrame([(k,) for k in keys], "seat_id long")
    got = {r[0]: (r[1], r[2]) for r in series.consecutive_runs(df, "seat_id", 2, block=8).collect()}
    assert got == _brute_runs(keys, 2)


def test_number_series_empty_table_is_one(spark):
    empty = spark.createDataFrame([], "seat_id long")
    assert rows(series.number_series(empty, "seat_id"), "n") == [(1,)]
    assert rows(series.missing_numbers(empty, "seat_id"), "n") == [(1,)]


def test_missing_numbers(spark):
    df = spark.createDataFrame([(2,), (3,), (7,)], "seat_id long")
    assert rows(series.missing_numbers(df, "seat_id"), "n") == [(1,), (4,), (5,), (6,)]


# --- quantified comparisons ------------------------------------------------------------

@pytest.mark.parametrize("members,value,expected", [
    ([], 5, True), ([], None, True),
    ([1, 2], 3, True), ([1, 2], 2, False), ([1, None], 3, None), ([1, None], 1, False),
    ([None], 3, None), ([1, 2], None, None),
])
def test_greater_than_all(spark, members, value, expected):
    s = spark.createDataFrame([(m,) for m in members], "x int")
    v = spark.createDataFrame([(value,)], "y int")
    got = v.select(greater_than_all(F.col("y"), s, "x").alias("r")).first()["r"]
    assert got is expected


def test_equals_any_keeps_each_row_once(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, price int")
    members = spark.createDataFrame([(10,), (10,), (None,)], "price int")
    assert rows(equals_any(df, "price", members, "price"), "id") == [(1,)]


# --- merges and change application ---------------------------------------------------------

def _change(id_, v, kind, salary, ts="2025-01-01 00:00:00", src="f", ing=None):
    # Made-up person rows for the test.
    return (id_, "Ann", None, "Lee", "F", None, "000-00-0000", salary, None,
            ing or ts, src, kind, v, ts)


CHANGE_SCHEMA = ("id bigint, firstName string, middleName string, lastName string, "
                 "gender string, birthDate timestamp_ntz, ssn string, salary int, "
                 "_rescued_data string, ingestion_time string, source_file string, "
                 "_change_type string, _commit_version bigint, _commit_timestamp string")


def _changes(spark, data):
    return (spark.createDataFrame(data, CHANGE_SCHEMA)
            .withColumn("ingestion_time", F.col("ingestion_time").cast("timestamp_ntz"))
            .withColumn("_commit_timestamp", F.col("_commit_timestamp").cast("timestamp_ntz")))


def _silver(state):
    return rows(merge.visible(state), "id", "salary", "bronze_version", "change_type")


def test_apply_changes_delete_tombstone_and_revival(spark):
    first = _changes(spark, [_change(1, 1, "insert", 10), _change(2, 1, "insert", 20),
                             _change(None, 1, "insert", 99)])
    s1 = merge.apply_changes(None, first, PERSON_COLUMNS)
    deletes = _changes(spark, [_change(1, 3, "delete", 10)])
    s2 = merge.apply_changes(s1, deletes, PERSON_COLUMNS)
    assert _silver(s2) == [(2, 20, 1, "insert")]
    late_old = _changes(spark, [_change(1, 2, "update_postimage", 15)])
    s3 = merge.apply_changes(s2, late_old, PERSON_COLUMNS)
    assert _silver(s3) == [(2, 20, 1, "insert")]  # an older change cannot revive
    revive = _changes(spark, [_change(1, 4, "insert", 30)])
    assert _silver(merge.apply_changes(s3, revive, PERSON_COLUMNS)) == \
        [(1, 30, 4, "insert"), (2, 20, 1, "insert")]


def test_apply_changes_any_split_and_replay(spark):
    random.seed(11)
    data = []
    for v in range(1, 9):
        for _ in range(12):
            kind = random.choice(["insert", "update_preimage", "update_postimage", "delete"])
            data.append(_change(random.randint(1, 6), v, kind, random.randint(1, 50),
                                src=random.choice(["a", "b"])))
    whole = _silver(merge.apply_changes(None, _changes(spark, data), PERSON_COLUMNS))
    state = None
    for lo in (1, 3, 6):
        part = [d for d in data if lo <= d[12] < {1: 3, 3: 6, 6: 9}[lo]]
        state = merge.apply_changes(state, _changes(spark, part), PERSON_COLUMNS)
    state = merge.apply_changes(state, _changes(spark, data[:20]), PERSON_COLUMNS)  # replay
    assert _silver(state) == whole


def test_upsert_rejects_repeated_keys_and_inserts_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (None, "n1"), (None, "n2"), (3, "c")],
                                   "id long, v string")
    got = rows(merge.upsert(target, source, "id"), "id", "v", "matched")
    assert got == ordered_rows([(1, "a", False), (2, "B", True), (None, "n1", False),
                                (None, "n2", False), (3, "c", False)])
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "id long, v string")
    with pytest.raises(merge.DuplicateSourceKeyError):
        merge.upsert(target, dup, "id")


def test_diff_then_apply_gives_new(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "id long, x string, y int")
    new = spark.createDataFrame([(2, "b", 1), (3, "C", 2), (4, "d", None)], "id long, x string, y int")
    diff = diff_snapshots(old, new, "id", ["id", "x", "y"])
    changes = {(r["id"], r["_change_type"]) for r in diff.collect()}
    assert changes == {(1, "delete"), (3, "update_preimage"), (3, "update_postimage"), (4, "insert")}
    applied = {r["id"]: (r["x"], r["y"]) for r in old.collect()}
    for r in diff.collect():
        if r["_change_type"] in ("delete", "update_preimage"):
            applied.pop(r["id"], None)
    for r in diff.collect():
        if r["_change_type"] in ("insert", "update_postimage"):
            applied[r["id"]] = (r["x"], r["y"])
    assert applied == {r["id"]: (r["x"], r["y"]) for r in new.collect()}


def test_retention_keeps_state_reproducible(spark):
    data = [_change(1, 1, "insert", 10, "2025-01-01 00:00:00"),
            _change(1, 2, "update_postimage", 11, "2025-02-01 00:00:00"),
            _change(1, 3, "update_postimage", 12, "2025-05-01 00:00:00"),
            _change(2, 1, "insert", 5, "2025-01-01 00:00:00"),
            _change(None, 1, "insert", 7, "2025-01-01 00:00:00")]
    changes = _changes(spark, data)
    horizon = ts_literal("2025-04-01 00:00:00")
    assert rows(removable_rows(changes, horizon), "id", "_commit_version") == [(1, 1)]
    kept = without_removable(changes, horizon)
    assert kept.count() == 4
    assert _silver(merge.apply_changes(None, kept, PERSON_COLUMNS)) == \
        _silver(merge.apply_changes(None, changes, PERSON_COLUMNS))


# --- constraints and DML --------------------------------------------------------------------

def test_key_violations(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None), (2, None)],
                               "a long, b int")
    got = rows(con.key_violations(df, ["a", "b"]), "a", "b", "rows", "problem")
    assert got == ordered_rows([(1, 1, 2, "duplicate"), (None, 3, 1, "null_key"),
                                (2, None, 2, "null_key")])


def test_referential_actions_leave_null_references(spark):
    child = spark.createDataFrame([(1, 10), (2, 50), (3, None), (4, 999)], "e long, p int")
    removed = spark.createDataFrame([(50,)], "p int")
    assert rows(con.cascade_delete(child, removed, "p", "p"), "e") == [(1,), (3,), (4,)]
    assert rows(con.set_null(child, removed, "p", "p"), "e", "p") == \
        ordered_rows([(1, 10), (2, None), (3, None), (4, 999)])
    parents = spark.createDataFrame([(10,), (50,)], "p int")
    assert rows(con.orphans(child, parents, "p", "p"), "e") == [(4,)]


def test_update_and_delete_treat_null_predicate_as_false(spark):
    df = spark.createDataFrame([(1, 100), (2, None), (3, 10)], "id int, s int")
    pred = F.col("s") < 50
    assert rows(dml.delete_where(df, pred), "id") == [(1,), (2,)]
    up = dml.update_where(df, pred, {"s": F.col("s") * 2}, flag="hit")
    assert rows(up, "id", "s", "hit") == [(1, 100, False), (2, None, False), (3, 20, True)]


def test_insert_with_defaults(spark):
    table = spark.createDataFrame([(1, "x")], "project_id int, project_name string")
    out = dml.insert_with_defaults(table, [{"project_id": 2}], ["project_id"],
                                   {"project_name": "Untitled"})
    out = dml.insert_with_defaults(out, [{"project_id": 3, "project_name": None}],
                                   ["project_id", "project_name"], {"project_name": "Untitled"})
    assert rows(out, "project_id", "project_name") == [(1, "x"), (2, "Untitled"), (3, None)]


# --- layout -------------------------------------------------------------------------------------

def test_range_and_list_labels(spark):
    df = spark.createDataFrame([(None,), (2019,), (2021,), (2024,), (2030,)], "y int")
    ranges = [("p0", 2021), ("p1", 2023), ("p2", 2025), ("p3", None)]
    got = [r[0] for r in df.select(layout.range_label("y", ranges)).collect()]
    assert got == ["p0", "p0", "p1", "p2", "p3"]
    regions = spark.createDataFrame([("North",), (" north",), (None,), ("West",)], "r string")
    labels = [r[0] for r in regions.select(
        layout.list_label("r", {"ns": ["North", "South"], "ew": ["East", "West"]})).collect()]
    assert labels == ["ns", None, None, "ew"]


def test_partitioned_write_prunes(spark, tmp_dir):
    df = spark.createDataFrame([(i, f"p{i % 3}") for i in range(30)], "id int, partition string")
    layout.write_partitioned(df, f"{tmp_dir}/t", "partition")
    one = spark.read.parquet(f"{tmp_dir}/t").where(F.col("partition") == "p1")
    assert "PartitionFilters: [isnotnull(partition" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 10


# --- hierarchy ----------------------------------------------------------------------------------

def test_hierarchy_levels_sizes_and_broken_chains(spark):
    # Made-up organisation: 1 is the top; 5 and 6 manage each other; 7 reports
    # to a missing manager; 8 has none; 9 reports into the cycle.
    edges = [(1, None), (2, 1), (3, 1), (4, 2), (10, 4), (5, 6), (6, 5), (7, 77), (8, None),
             (9, 5), (2, 3)]
    staff = spark.createDataFrame(edges, "emp long, mgr long")
    nodes = hierarchy.single_parent(staff, "emp", "mgr")
    seeds = nodes.where(F.col("emp") == 1).select("emp")
    levels = hierarchy.descend(nodes, seeds, "emp", "mgr")
    assert rows(levels, "emp", "level") == [(1, 0), (2, 1), (3, 1), (4, 2), (10, 3)]
    sizes = rows(hierarchy.subtree_sizes(levels, "emp", "mgr"), "emp", "direct_reports",
                 "all_reports")
    assert sizes == [(1, 2, 4), (2, 1, 2), (3, 0, 0), (4, 1, 1), (10, 0, 0)]
    broken = rows(hierarchy.broken_chains(nodes, "emp", "mgr", [1]), "emp", "problem")
    assert broken == [(5, "cycle"), (6, "cycle"), (7, "missing"), (8, "no_manager"),
                      (9, "cycle")]


# --- steps the jobs promise ------------------------------------------------------------------

def test_unsafe_retention_horizon_is_refused(spark, tmp_dir):
    from sediment.plans.changes import UnsafeHorizonError, compact_changes
    data = [_change(1, 1, "insert", 10, "2025-01-01 00:00:00"),
            _change(1, 2, "update_postimage", 11, "2025-02-01 00:00:00")]
    changes = _changes(spark, data)
    with pytest.raises(UnsafeHorizonError):
        compact_changes(changes, "2025-06-01 00:00:00", f"{tmp_dir}/refused")
    assert not os.path.exists(f"{tmp_dir}/refused")
    kept = compact_changes(changes, "2025-06-01 00:00:00", f"{tmp_dir}/forced", force=True)
    assert rows(kept, "id", "_commit_version") == [(1, 2)]


def test_restricted_delete_leaves_parents(spark, sf001):
    from sediment.plans import staff
    blocking, after = staff.restrict_project_delete(spark, sf001)
    assert blocking.count() > 0
    assert after.count() == staff.projects(spark, sf001).count()


def test_no_action_writes_nothing_while_violations_remain(spark, sf001, tmp_dir):
    from sediment.plans import staff
    moved, remaining, violations = staff.apply_project_changes(spark, sf001)
    assert violations.count() > 0
    with pytest.raises(con.ConstraintViolation):
        con.write_if_clean({"staff": moved, "projects": remaining}, violations, f"{tmp_dir}/out")
    assert not os.path.exists(f"{tmp_dir}/out")
    con.write_if_clean({"projects": remaining}, violations.limit(0), f"{tmp_dir}/clean")
    assert spark.read.parquet(f"{tmp_dir}/clean/projects").count() == remaining.count()


def test_generated_domain_follows_updates(spark):
    from sediment.functions.columns import email_domain
    # Made-up addresses for the test.
    df = spark.createDataFrame([(1, "a@old.example"), (2, None), (3, "plain")], "id int, email_id string")
    gen = {"email_domain": email_domain("email_id")}
    stored = dml.with_generated(df, gen)
    updated = dml.update_where(stored, F.col("id") == 1, {"email_id": F.lit("a@new.example")})
    again = dml.with_generated(updated, gen)
    assert rows(again, "id", "email_domain") == [(1, "new.example"), (2, None), (3, "plain")]


def test_file_counts_report_rows_and_bytes_per_file(spark, tmp_dir):
    df = spark.range(100).repartition(4)
    df.write.parquet(f"{tmp_dir}/t")
    counts = layout.file_counts(spark.read.parquet(f"{tmp_dir}/t")).collect()
    assert len(counts) == 4
    assert sum(r["rows"] for r in counts) == 100
    for r in counts:
        assert os.path.getsize(r["file"].replace("file:", "", 1)) == r["size_bytes"]


def test_hierarchy_has_no_depth_limit(spark, monkeypatch):
    # A made-up chain of 10,000 managers, deeper than a recursive CTE's default limit.
    chain = [(0, None)] + [(i, i - 1) for i in range(1, 10_001)]
    rounds = []
    stored = hierarchy._stored
    monkeypatch.setattr(hierarchy, "_stored", lambda df: rounds.append(1) or stored(df))
    nodes = hierarchy.single_parent(spark.createDataFrame(chain, "emp long, mgr long"),
                                    "emp", "mgr")
    levels = hierarchy.descend(nodes, nodes.where(F.col("emp") == 0).select("emp"), "emp", "mgr")
    assert levels.where("level = emp").count() == 10_001
    assert len(rounds) < 20
    sizes = hierarchy.subtree_sizes(levels, "emp", "mgr")
    assert sizes.where("all_reports = 10000 - emp").count() == 10_001


def test_update_case_maps_listed_keys_only(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    out = dml.update_case(df, "v", "k", {1: "one", 3: "three"})
    assert rows(out, "k", "v") == ordered_rows([(1, "one"), (2, "b"), (3, "three"), (None, "d")])


def test_with_ranks_attaches_rank_to_every_row(spark):
    df = spark.createDataFrame([(5, "x"), (5, "y"), (None, "z"), (7, "w")], "g int, s string")
    out = ordered.with_ranks(df, [("g", "desc_nulls_last")], partitions=2)
    assert rows(out, "s", "rank", "dense_rank") == [("w", 1, 1), ("x", 2, 2), ("y", 2, 2),
                                                      ("z", 4, 3)]


def test_running_total_on_text_order_does_not_depend_on_exchange_reuse(spark):
    table = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"),
                                       (F.col("id") % 7).alias("extra"), F.lit(1).alias("one"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            total = ordered.running_total(table, [("name", "asc"), ("extra", "asc")], "one", "total",
                                          unique=True)
            assert total.agg(F.countDistinct("total"), F.max("total")).head() == (60_000, 60_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_lookup_by_either_column_reads_few_files(spark, tmp_dir):
    from sediment.operators.lookup import look_up, write_lookup_copy
    people = spark.range(4000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("ssn"),
        F.when(F.col("id") % 4 > 0, F.concat(F.lit("P"), F.col("id") % 900, F.lit("@x.example"))).alias("email"))
    people = people.unionByName(people.where("id = 7"))
    copy = write_lookup_copy(people, f"{tmp_dir}/copy", {"ssn": F.col("ssn"), "email": F.lower("email")})
    assert rows(copy, "id", "ssn", "email") == rows(people, "id", "ssn", "email")
    for name, value, ids in (("ssn", "7", [7, 7]), ("email", "p7@x.example", [7, 7, 907, 1807, 2707, 3607])):
        found = look_up(copy, name, spark.createDataFrame([(value,), (value,), (None,)], "value string"))
        assert sorted(r.id for r in found.collect()) == ids
        scan = found._jdf.queryExecution().optimizedPlan().toString()
        assert f"{name}_cell" in scan
        cells = copy.where(F.col(f"{name}_key") == value).select(f"{name}_cell").distinct().collect()
        folders = copy.where(F.col(f"{name}_cell") == cells[0][0]).select("_metadata.file_path").distinct().count()
        assert len(cells) == 1 and folders <= len(copy.inputFiles()) / 4
