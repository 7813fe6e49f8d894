"""Whole-table orderings without a single-partition window.

A window with ORDER BY and no PARTITION BY moves the whole table into one
task.  These operators instead:

1. aggregate per distinct order key (partial aggregation absorbs hot keys),
2. range-partition the distinct keys, take running sums inside each range,
   then add the totals of all earlier ranges (one small row per range,
   broadcast: its size is the partition count, not the data size),
3. join the per-key figures back, or regenerate rows from counts.

Orders are lists of ``(column, direction)`` with direction one of ``asc``,
``desc``, ``asc_nulls_first``, ``asc_nulls_last``, ``desc_nulls_first``,
``desc_nulls_last`` (``asc`` puts NULL first and ``desc`` last, as in Spark).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column
from pyspark.sql.types import NumericType

Order = list[tuple[str, str]]

# Copies of one row are regenerated in chunks of this many, spread over tasks.
ROW_CHUNK = 1 << 16


def sort_columns(order: Order, prefix: str = "") -> list[Column]:
    return [getattr(F.col(prefix + name), direction)() for name, direction in order]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Relative rank error of the sampled range bounds.
BOUND_ERROR = 0.001


def _quantile_ranges(df: DataFrame, name: str, direction: str, n: int) -> DataFrame:
    """Label rows of a single numeric order key with ordered ranges taken
    from sampled quantiles (``approxQuantile``; at most ``n - 1`` bounds reach
    the driver).  ``Bucketizer`` finds each row's range by binary search in
    the JVM; equal keys always share a range and ranges follow key order, so
    no range shuffle is needed."""
    probabilities = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(name, probabilities, BOUND_ERROR))) \
        if probabilities else []
    splits = [float("-inf")] + [b for b in bounds if b not in (float("-inf"), float("inf"))] \
        + [float("inf")]
    if len(splits) < 3:
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol=name, outputCol="_bucket",
                              handleInvalid="keep").transform(df)
    descending = direction.startswith("desc")
    nulls_first = direction.endswith("nulls_first") or direction == "asc"
    rank = -F.col("_bucket") if descending else F.col("_bucket")
    null_range = F.lit(-(1 << 30)) if nulls_first else F.lit(1 << 30)
    return bucketed.withColumn("_range", F.when(F.col(name).isNull(), null_range)
                                          .otherwise(rank).cast("int")).drop("_bucket")


def exclusive_prefix(df: DataFrame, order: Order, values: dict[str, str],
                     partitions: int | None = None) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over all rows that
    come strictly before each row in ``order``.  Rows must be unique under
    ``order``; aggregate first otherwise.

    Rows are cut into ordered ranges: by sampled quantiles when the order is
    one numeric column (one shuffle, for the per-range window), otherwise by
    ``repartitionByRange`` (a range shuffle, then the window's).  Its bounds are
    sampled anew each time the plan runs, so the ranged rows are checkpointed:
    the running sums and the range totals must see the same cut."""
    n = _partitions(df, partitions)
    name, direction = order[0]
    if len(order) == 1 and isinstance(df.schema[name].dataType, NumericType):
        ranged = _quantile_ranges(df, name, direction, n)
    else:
        ranged = (df.repartitionByRange(n, *sort_columns(order))
                    .withColumn("_range", F.spark_partition_id())
                    .checkpoint())
    inside = (Window.partitionBy("_range").orderBy(*sort_columns(order))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for out, value in values.items():
        local = local.withColumn(f"_run_{out}", F.sum(value).over(inside))
    totals = local.groupBy("_range").agg(
        *[F.sum(value).alias(f"_tot_{out}") for out, value in values.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}")
          for out in values])
    joined = local.join(F.broadcast(offsets), "_range")
    for out, value in values.items():
        joined = joined.withColumn(
            out, F.col(f"_off_{out}") + F.col(f"_run_{out}") - F.col(value))
    return joined.drop("_range", *[f"_run_{o}" for o in values],
                       *[f"_off_{o}" for o in values])


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` with NULL matching NULL (order keys may be NULL)."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def running_total(df: DataFrame, order: Order, value: str, out: str,
                  unique: bool = False, partitions: int | None = None) -> DataFrame:
    """``SUM(value) OVER (ORDER BY order)`` with the default RANGE frame: rows
    tied on the order key share one total.  ``unique=True`` skips the per-key
    aggregation when the order key is known to be unique."""
    if unique:
        return exclusive_prefix(df, order, {"_before": value}, partitions) \
            .withColumn(out, F.col("_before") + F.col(value)).drop("_before")
    keys = [name for name, _ in order]
    per_key = df.groupBy(*keys).agg(F.sum(value).alias("_key_sum"))
    prefixed = exclusive_prefix(per_key, order, {"_before": "_key_sum"}, partitions) \
        .select(*keys, (F.col("_before") + F.col("_key_sum")).alias(out))
    return join_on_keys(df, prefixed, keys)


def key_ranks(df: DataFrame, order: Order, rank: str | None = "rank",
              dense_rank: str | None = "dense_rank",
              partitions: int | None = None) -> DataFrame:
    """Per distinct order key: ``RANK()`` (gaps after ties) and ``DENSE_RANK()``.
    Returns the key columns plus the rank columns, one row per key."""
    keys = [name for name, _ in order]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")) \
        .withColumn("_one", F.lit(1))
    prefixed = exclusive_prefix(per_key, order, {"_rows_before": "_rows",
                                                 "_keys_before": "_one"}, partitions)
    cols = list(keys)
    if rank:
        cols.append((F.col("_rows_before") + 1).alias(rank))
    if dense_rank:
        cols.append((F.col("_keys_before") + 1).alias(dense_rank))
    return prefixed.select(*cols)


def with_ranks(df: DataFrame, order: Order, rank: str | None = "rank",
               dense_rank: str | None = "dense_rank",
               partitions: int | None = None) -> DataFrame:
    """Attach rank columns to every row of ``df`` (null-safe join on the key)."""
    keys = [name for name, _ in order]
    return join_on_keys(df, key_ranks(df, order, rank, dense_rank, partitions), keys)


def numbered_rows(df: DataFrame, order: Order, out: str,
                  partitions: int | None = None) -> DataFrame:
    """``ROW_NUMBER() OVER (ORDER BY order)`` where ``order`` covers every
    column of ``df``: rows equal in all columns are interchangeable and take
    consecutive numbers.  Copies are counted, then regenerated from the counts
    in chunks spread over tasks, so a heavily repeated row never lands whole
    in one task."""
    keys = [name for name, _ in order]
    missing = [c for c in df.columns if c not in keys]
    if missing:
        raise ValueError(f"order must cover every column; missing {missing}")
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    based = exclusive_prefix(counted, order, {"_base": "_copies"}, partitions)
    chunked = (based
               .withColumn("_chunk", F.explode(F.sequence(
                   F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / ROW_CHUNK).cast("long"))))
               .repartition(_partitions(df, partitions)))
    first = F.col("_base") + F.col("_chunk") * ROW_CHUNK + 1
    last = F.least(F.col("_base") + F.col("_copies"), first + ROW_CHUNK - 1)
    return (chunked.withColumn(out, F.explode(F.sequence(first, last)))
                   .drop("_copies", "_base", "_chunk"))
