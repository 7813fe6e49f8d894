"""Bronze change feed to the keyed silver table.

With ``buckets``, silver snapshots are stored bucketed on the key, so each
merge shuffles only the new changes and reads the stored table in place.

``SilverLoad`` streams the change table (a file stream over its
version-partitioned folders, ``availableNow``, progress in the checkpoint)
and merges every non-empty micro-batch into silver with
``sediment.operators.merge.apply_changes``: per key the last change wins,
deletes stay as tombstones, and the result is published as a new snapshot,
so readers switch from the old table to the new one in one step.  Empty
batches are skipped.  The merge is idempotent, so a batch that Spark replays
after a failure changes nothing.

``FirstSeenSilver`` is the first-row-wins variant: per key the stream keeps
the change of the lowest version (streaming aggregation state in the
checkpoint) and upserts it, so later changes to a key never reach silver.
It serves loads that must keep the first record ever delivered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sediment.functions.columns import PERSON_COLUMNS, ts_literal
from sediment.operators import merge as merge_ops
from sediment.sources import catalog, fs
from sediment.streaming.commits import for_each_commit
from sediment.streaming.snapshots import SnapshotTable

SILVER_COLUMNS = PERSON_COLUMNS + ["bronze_version", "change_type", "commit_timestamp"]


def change_table_schema(spark: SparkSession, change_root: str) -> StructType:
    """Schema of a version-partitioned change table, the version as BIGINT
    (partition inference would give INT)."""
    inferred = spark.read.option("mergeSchema", "true").parquet(change_root).schema
    return StructType([StructField(f.name, LongType()) if f.name == "_commit_version" else f
                       for f in inferred.fields])


def read_changes_stream(spark: SparkSession, change_root: str, schema: StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(change_root)


class SilverLoad:
    """Incremental merge of a change table into a silver snapshot table."""

    def __init__(self, spark: SparkSession, change_root: str, silver_root: str,
                 checkpoint: str | None = None, order: list[Column] | None = None,
                 start_time: str | None = None, files_per_batch: int | None = None,
                 schema: StructType | None = None, table_name: str | None = None,
                 buckets: int | None = None, audit_root: str | None = None):
        """With ``audit_root`` the load follows the change table's audit log, so
        rows of an attempt that was never committed are not read."""
        self.spark = spark
        self.change_root = change_root
        self.table_name = table_name
        self.buckets = buckets
        self.table = SnapshotTable(spark, silver_root,
                                   name=f"{table_name}_state" if table_name else None,
                                   bucket_by=("id", buckets) if buckets else None)
        self.checkpoint = checkpoint or f"{silver_root.rstrip('/')}_checkpoint"
        self.order = order
        self.start_time = start_time
        self.files_per_batch = files_per_batch
        self.schema = schema
        self.audit_root = audit_root
        self.batches_merged = 0

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if self.start_time is not None:
            batch = batch.where(F.col("_commit_timestamp") >= ts_literal(self.start_time))
        if batch.isEmpty():
            return
        state = self.table.read()
        new_state = merge_ops.apply_changes(state, batch, PERSON_COLUMNS, self.order,
                                            buckets=self.buckets)
        self.table.publish(new_state)
        if self.table_name:
            catalog.create_view(
                self.spark, self.table_name,
                f"SELECT {', '.join(SILVER_COLUMNS)} FROM {self.table_name}_state "
                "WHERE NOT _deleted")
        self.batches_merged += 1

    def run(self) -> int:
        """Apply every change not yet applied; returns the batches merged."""
        self.batches_merged = 0
        if not fs.exists(self.spark, self.change_root):
            return 0  # no change has been committed yet
        schema = self.schema or change_table_schema(self.spark, self.change_root)
        if self.audit_root:
            for_each_commit(self.spark, self.change_root, self.audit_root, schema, self.checkpoint,
                            self._merge, self.files_per_batch)
            return self.batches_merged
        stream = read_changes_stream(self.spark, self.change_root, schema, self.files_per_batch)
        query = (stream.writeStream.foreachBatch(self._merge)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.batches_merged

    def state(self) -> DataFrame | None:
        return self.table.read()

    def silver(self) -> DataFrame:
        """Silver as readers see it (live keys, public columns); through the
        catalog view when the table is named."""
        state = self.table.read()
        if state is None:
            return _empty_silver(self.spark)  # a view of this name is from another load
        if self.table_name and catalog.table_exists(self.spark, self.table_name):
            return self.spark.table(self.table_name)
        return merge_ops.visible(state).select(*SILVER_COLUMNS)


class FirstSeenSilver:
    """First-row-wins silver: per key only a change of its lowest version
    passes, and passing rows are upserted.

    The stream keeps, per key (NULL being one key), the smallest
    ``(version, row)`` seen so far as streaming aggregation state in the
    checkpoint, so the first version wins however the versions are split
    into micro-batches and across restarts.  Each micro-batch upserts the
    keys it touched, matching keys NULL-safe, so a key re-emitted with the
    same first row changes nothing.
    """

    def __init__(self, spark: SparkSession, change_root: str, silver_root: str,
                 checkpoint: str | None = None, start_version: int = 1,
                 files_per_batch: int | None = None, key: str = "id",
                 schema: StructType | None = None):
        self.spark = spark
        self.change_root = change_root
        self.table = SnapshotTable(spark, silver_root)
        self.checkpoint = checkpoint or f"{silver_root.rstrip('/')}_checkpoint"
        self.start_version = start_version
        self.files_per_batch = files_per_batch
        self.key = key
        self.schema = schema
        self.batches_merged = 0

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        source = batch.select(self.key, "_first.*").select(
            *SILVER_COLUMNS)
        target = self.table.read()
        if target is None:
            merged = source
        else:
            kept = target.select(*SILVER_COLUMNS).join(
                source.select(F.col(self.key).alias("_k")),
                F.col(self.key).eqNullSafe(F.col("_k")), "left_anti")
            merged = kept.unionByName(source)
        self.table.publish(merged)
        self.batches_merged += 1

    def run(self) -> int:
        self.batches_merged = 0
        if not fs.exists(self.spark, self.change_root):
            return 0
        schema = self.schema or change_table_schema(self.spark, self.change_root)
        rows = (read_changes_stream(self.spark, self.change_root, schema, self.files_per_batch)
                .where(F.col("_commit_version") >= self.start_version))
        first = F.struct(F.col("_commit_version").cast("bigint").alias("bronze_version"),
                         *[F.col(c) for c in PERSON_COLUMNS if c != self.key],
                         F.col("_change_type").alias("change_type"),
                         F.col("_commit_timestamp").alias("commit_timestamp"))
        firsts = rows.groupBy(self.key).agg(F.min(first).alias("_first"))
        query = (firsts.writeStream.outputMode("update").foreachBatch(self._merge)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.batches_merged

    def silver(self) -> DataFrame:
        state = self.table.read()
        return _empty_silver(self.spark) if state is None else state.select(*SILVER_COLUMNS)


def _empty_silver(spark: SparkSession) -> DataFrame:
    types = {"id": "bigint", "birthDate": "timestamp_ntz", "salary": "int",
             "bronze_version": "bigint", "commit_timestamp": "timestamp_ntz"}
    return spark.range(0).select(*[F.lit(None).cast(types.get(c, "string")).alias(c)
                                   for c in SILVER_COLUMNS])
