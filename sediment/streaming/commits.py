"""A change table read as a stream of its commits.

The rows of a version are written first and its audit row last, so files that a
failed attempt left behind have no audit row.  The stream therefore follows the
audit table: its position is the set of commits handed on so far, and each
micro-batch holds exactly the rows of newly committed attempts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sediment.sources import fs

_AUDIT = "_attempt string, _commit_version bigint"


def rows_of_commits(spark: SparkSession, change_root: str, schema: StructType, commits: DataFrame) -> DataFrame:
    """Rows of the change table that the given audit rows commit.

    Only the folders between the first and the last version are read.  An audit
    row without an attempt commits all rows of its version.
    """
    first, last = commits.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    rows = spark.read.schema(StructType(schema.fields).add("_attempt", StringType())).parquet(change_root) \
        .where(F.col("_commit_version").between(first, last))
    named = commits.select(F.col("_commit_version").alias("_version"), F.col("_attempt").alias("_committed"))
    same = (rows["_commit_version"] == named["_version"]) \
        & F.coalesce(rows["_attempt"] == named["_committed"], named["_committed"].isNull())
    return rows.join(F.broadcast(named), same, "left_semi").drop("_attempt")


def for_each_commit(spark: SparkSession, change_root: str, audit_root: str, schema: StructType,
                    checkpoint: str, handle: Callable[[DataFrame, int], None],
                    commits_per_batch: int | None = None) -> None:
    """Hand the rows of every commit not handled yet to ``handle(rows, batch_id)``
    and return when there is none left.  A replayed batch holds the same rows."""
    if not fs.exists(spark, audit_root):
        return

    def batch(commits: DataFrame, batch_id: int) -> None:
        if not commits.isEmpty():
            handle(rows_of_commits(commits.sparkSession, change_root, schema, commits), batch_id)

    reader = spark.readStream.schema(_AUDIT)
    if commits_per_batch:
        reader = reader.option("maxFilesPerTrigger", commits_per_batch)
    reader.parquet(audit_root).writeStream.foreachBatch(batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
