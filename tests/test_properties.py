"""Properties over generated inputs: merges are idempotent and independent
of batch boundaries, diffs replay to the new snapshot, and the distributed
orderings equal plain windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sediment.functions.columns import PERSON_COLUMNS
from sediment.operators import merge, ordered
from sediment.operators.changes import diff_snapshots

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

CHANGE_SCHEMA = ("id bigint, firstName string, middleName string, lastName string, "
                 "gender string, birthDate timestamp_ntz, ssn string, salary int, "
                 "ingestion_time timestamp_ntz, source_file string, _change_type string, "
                 "_commit_version bigint, _commit_timestamp timestamp_ntz")

change = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.integers(1, 6),
                   st.sampled_from(["insert", "update_preimage", "update_postimage", "delete"]),
                   st.integers(0, 9), st.sampled_from(["a", "b"]))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, v) for v in t))


def _frame(spark, items):
    rows = [(i, "N", None, "L", None, None, None, s, None, f, kind, v, None)
            for i, v, kind, s, f in items]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _visible(state):
    return _sorted(merge.visible(state)
                   .select("id", "salary", "bronze_version", "change_type").collect())


@SETTINGS
@given(items=st.lists(change, min_size=1, max_size=25), cut=st.integers(1, 6))
def test_batches_and_replays_do_not_change_silver(spark, items, cut):
    whole = _visible(merge.apply_changes(None, _frame(spark, items), PERSON_COLUMNS))
    early = [x for x in items if x[1] <= cut]
    late = [x for x in items if x[1] > cut]
    state = merge.apply_changes(None, _frame(spark, early), PERSON_COLUMNS) if early else None
    if late:
        state = merge.apply_changes(state, _frame(spark, late), PERSON_COLUMNS)
    state = merge.apply_changes(state, _frame(spark, items), PERSON_COLUMNS)
    assert _visible(state) == whole


snapshot = st.dictionaries(st.integers(1, 12), st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                                                         st.sampled_from(["x", "y", None])),
                           max_size=10)


@SETTINGS
@given(old=snapshot, new=snapshot)
def test_diff_replays_to_new(spark, old, new):
    schema = "id long, a int, b string"
    o = spark.createDataFrame([(k, *v) for k, v in old.items()], schema)
    n = spark.createDataFrame([(k, *v) for k, v in new.items()], schema)
    state = dict(old)
    diff = diff_snapshots(o, n, "id", ["id", "a", "b"]).collect()
    for r in diff:
        if r["_change_type"] in ("delete", "update_preimage"):
            assert state.pop(r["id"]) == (r["a"], r["b"])
    for r in diff:
        if r["_change_type"] in ("insert", "update_postimage"):
            state[r["id"]] = (r["a"], r["b"])
    assert state == new


@SETTINGS
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 8)), st.integers(0, 3)),
                       min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_distributed_rankings_equal_plain_windows(spark, values, parts):
    df = spark.createDataFrame(values, "g int, t int")
    order = [("g", "asc_nulls_first"), ("t", "asc")]
    plain = Window.orderBy(F.col("g").asc_nulls_first(), "t")
    by_g = Window.orderBy(F.col("g").asc_nulls_first())
    expected = _sorted(df.select(
        "g", "t", F.rank().over(by_g), F.dense_rank().over(by_g),
        F.row_number().over(plain)).collect())
    ranks = ordered.key_ranks(df, [("g", "asc_nulls_first")], partitions=parts)
    numbered = ordered.numbered_rows(df, order, "rn", partitions=parts)
    got = _sorted(ordered.join_on_keys(numbered, ranks, ["g"])
                  .select("g", "t", "rank", "dense_rank", "rn").collect())
    assert got == expected
    totals = ordered.running_total(df.withColumn("v", F.col("t") + 1), [("g", "asc_nulls_first")],
                                   "v", "run", partitions=parts)
    plain_totals = df.withColumn("v", F.col("t") + 1).withColumn("run", F.sum("v").over(by_g))
    assert _sorted(totals.select("g", "t", "run").collect()) == \
        _sorted(plain_totals.select("g", "t", "run").collect())
