"""Jobs over the records of one person across loads, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sediment.operators import merge
from sediment.plans import changes, records
from sediment.streaming.silver import SilverLoad
from sediment.streaming.snapshots import SnapshotTable
from sediment.streaming.summary import SummarisedSilver
from tests.test_streaming import _change_table


def test_identity_groups_follow_long_chains(spark):
    # Made-up people: 0 to 60 are linked one to the next, by turns through the
    # number and the address; 100 to 299 share one address; the others stand alone.
    chain = [(k, f"000-{(k + 1) // 2:04d}", f"a{k // 2}@x.org") for k in range(61)]
    shared = [(k, None, " All@X.org ") for k in range(100, 300)]
    alone = [(400, None, None), (401, "- -", "  "), (401, None, None)]
    people = spark.createDataFrame(chain + shared + alone, "id long, ssn string, email string")
    found = {r.id: (r.person_id, r.ids_in_group) for r in records.identity_groups(people).collect()}
    assert found == {**{k: (0, 61) for k in range(61)}, **{k: (100, 200) for k in range(100, 300)},
                     400: (400, 1), 401: (401, 1)}


def test_purge_leaves_silver_as_it_was(spark, sf001, tmp_dir):
    feed = changes.change_feed(spark, sf001)
    silver = SnapshotTable(spark, f"{tmp_dir}/silver")
    kept = records.purge_deleted(feed, f"{tmp_dir}/bronze", silver)
    before, after = merge.visible(changes.silver_state(feed)), merge.visible(silver.read())
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert silver.read().where("_deleted").isEmpty()
    removed = feed.count() - kept.count()
    assert removed > 0
    again = records.purge_deleted(kept, f"{tmp_dir}/again", SnapshotTable(spark, f"{tmp_dir}/silver2"))
    assert again.count() == kept.count()


def test_summary_takes_back_replaced_and_deleted_records(spark, tmp_dir):
    def load(name="silver", **options):
        return SummarisedSilver(spark, f"{tmp_dir}/changes", f"{tmp_dir}/{name}", **options)

    def figures(of):
        return [tuple(r) for r in of.summary().collect()]

    _change_table(spark, f"{tmp_dir}/changes", [(1, 900, "insert", 1, "2025-01-01"), (2, -20, "insert", 1, "2025-01-01"),
                                                (3, None, "insert", 1, "2025-01-01")])
    assert load().run() == 1
    assert figures(load()) == [(None, 3, 2, 880, 900)]
    _change_table(spark, f"{tmp_dir}/changes", [(1, 900, "update_preimage", 2, "2025-01-02"),
                                                (1, 10, "update_postimage", 2, "2025-01-02"),
                                                (2, -20, "delete", 2, "2025-01-02")])
    assert load().run() == 1 and load().run() == 0
    assert figures(load()) == [(None, 2, 1, 10, 10)]
    # A new load in small batches, and a replay of everything, give the same.
    split = load("split", files_per_batch=1)
    assert split.run() > 1
    assert figures(split) == figures(load())
    assert load("split", checkpoint=f"{tmp_dir}/other").run() == 1
    assert figures(split) == figures(load())
    assert isinstance(split, SilverLoad) and split.silver().agg(F.count("*")).head()[0] == 2
