"""Named tables: creation, widening, partitions made visible after commit,
one-step relocation, truncation of snapshot tables, drops that keep files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sediment.sources import catalog
from sediment.streaming.snapshots import SnapshotTable


def test_partitions_show_once_registered_and_columns_widen(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    spark.range(3).withColumn("v", F.lit(1)).write.parquet(f"{root}/v=1")
    schema = StructType([StructField("id", LongType()), StructField("v", LongType())])
    catalog.ensure_table(spark, "cat_parts", schema, root, partition_by=["v"])
    assert spark.table("cat_parts").count() == 0  # nothing registered yet
    catalog.add_partition(spark, "cat_parts", "v", 1)
    assert spark.table("cat_parts").count() == 3
    spark.range(2).withColumn("note", F.lit("x")).write.parquet(f"{root}/v=2")
    wider = StructType([StructField("id", LongType()), StructField("note", StringType()),
                        StructField("v", LongType())])
    catalog.ensure_table(spark, "cat_parts", wider, root, partition_by=["v"])
    catalog.add_partition(spark, "cat_parts", "v", 2)
    rows = spark.table("cat_parts")
    assert "note" in rows.columns and rows.count() == 5
    catalog.drop_table(spark, "cat_parts")
    assert not catalog.table_exists(spark, "cat_parts") and os.path.exists(f"{root}/v=1")


def test_snapshot_table_switches_and_truncates(spark, tmp_dir):
    table = SnapshotTable(spark, f"{tmp_dir}/snap", name="cat_snap")
    table.publish(spark.range(4))
    assert spark.table("cat_snap").count() == 4
    table.publish(spark.range(7))
    assert spark.table("cat_snap").count() == 7
    first, second = sorted(os.listdir(f"{tmp_dir}/snap"))
    assert first.startswith("v00000001-") and second.startswith("v00000002-")
    table.truncate()
    assert spark.table("cat_snap").count() == 0 and table.counter() == 3
    assert table.read().columns == ["id"]


def test_incomplete_snapshot_is_never_current(spark, tmp_dir):
    table = SnapshotTable(spark, f"{tmp_dir}/snap2")
    table.publish(spark.range(3))
    # A later write that died before committing leaves a folder without _SUCCESS.
    spark.range(9).write.parquet(f"{tmp_dir}/snap2/v00000002-0badc0ffee00")
    os.remove(f"{tmp_dir}/snap2/v00000002-0badc0ffee00/_SUCCESS")
    assert table.read().count() == 3 and table.counter() == 1


def test_changes_function_skips_earlier_versions(spark, tmp_dir):
    rows = spark.createDataFrame([(k, k) for k in range(1, 6)], "id long, _commit_version long")
    rows.write.partitionBy("_commit_version").parquet(f"{tmp_dir}/changes")
    catalog.point_partitioned(spark, "cat_changes", rows.schema, f"{tmp_dir}/changes", ["_commit_version"])
    catalog.create_changes_function(spark, "changes_from", "cat_changes")
    late = spark.sql("SELECT id FROM changes_from(4)")
    assert sorted(r.id for r in late.collect()) == [4, 5]
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_commit_version" in plan and ">= 4" in plan
    catalog.drop_table(spark, "cat_changes")
