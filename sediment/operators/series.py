"""Number series, gaps and runs over integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the key blocks that runs are first found in.  A block holds at most
# this many distinct keys, so the per-block window is bounded however the
# keys are spread.
RUN_BLOCK = 1 << 20

# Rows per task when generating a series.
SERIES_ROWS_PER_PART = 4_000_000


def series_upper_bound(df: DataFrame, key: str) -> int:
    """``greatest(max(key), 1)``; 1 for an empty table.  One scalar."""
    return int(df.agg(F.greatest(F.coalesce(F.max(key), F.lit(1)), F.lit(1))).first()[0])


def number_series(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """The whole numbers from 1 up to the greatest ``key`` (at least 1),
    generated in parallel rather than by recursion, so there is no depth
    limit."""
    spark = df.sparkSession
    hi = series_upper_bound(df, key)
    parts = max(spark.sparkContext.defaultParallelism, hi // SERIES_ROWS_PER_PART + 1)
    return spark.range(1, hi + 1, numPartitions=parts).select(F.col("id").alias(out))


def series_with_presence(df: DataFrame, key: str, out: str = "n",
                         flag: str = "present") -> DataFrame:
    """The series from 1 to max(key) with whether each number is a key."""
    keys = df.select(F.col(key).alias(out)).distinct().withColumn(flag, F.lit(True))
    return (number_series(df, key, out).join(keys, out, "left")
            .select(out, F.coalesce(F.col(flag), F.lit(False)).alias(flag)))


def missing_numbers(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Numbers from 1 to max(key) that are not keys (an anti join)."""
    keys = df.select(F.col(key).alias(out))
    return number_series(df, key, out).join(keys, out, "left_anti")


def consecutive_runs(df: DataFrame, key: str, min_length: int = 2,
                     block: int = RUN_BLOCK) -> DataFrame:
    """Members of runs of consecutive integers (``key`` unique), with the run's
    first key and length, for runs of at least ``min_length``.

    Keys are cut into fixed blocks; inside a block, ``key - row_number()`` is
    constant along a run (gaps and islands), so each block is one bounded
    window task.  Only islands touching a block edge can continue into the
    next block: there are at most two per block, and those few rows are
    stitched in key order.  No window ever spans the whole table.
    """
    blk = F.floor(F.col(key) / F.lit(block))
    inside = Window.partitionBy("_blk").orderBy(key)
    local = (df.select(key).withColumn("_blk", blk)
               .withColumn("_grp", F.col(key) - F.row_number().over(inside)))
    islands = (local.groupBy("_blk", "_grp")
                    .agg(F.min(key).alias("_s"), F.max(key).alias("_e")))
    lo = F.col("_blk") * F.lit(block)
    edge = islands.where((F.col("_s") == lo) | (F.col("_e") == lo + block - 1))
    ordered = Window.orderBy("_s")
    stitched = (edge.withColumn("_new", F.when(F.lag("_e").over(ordered) + 1 == F.col("_s"), 0)
                                 .otherwise(1))
                    .withColumn("_run", F.sum("_new").over(
                        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    spans = stitched.groupBy("_run").agg(F.min("_s").alias("_rs"), F.max("_e").alias("_re"))
    edge_span = stitched.join(spans, "_run").select("_blk", "_grp", "_rs", "_re")
    runs = (islands.join(edge_span, ["_blk", "_grp"], "left")
                   .select("_blk", "_grp",
                           F.coalesce("_rs", "_s").alias("run_start"),
                           (F.coalesce("_re", "_e") - F.coalesce("_rs", "_s") + 1)
                           .alias("run_length"))
                   .where(F.col("run_length") >= min_length))
    return (local.join(runs, ["_blk", "_grp"])
                 .select(key, F.col("run_start").cast("bigint"),
                         F.col("run_length").cast("bigint")))
