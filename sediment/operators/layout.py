"""Physical layout: partition labels, partitioned and clustered writes,
compaction.

Range, list and hash partitioning of a relational database become a label
column plus ``write.partitionBy``: one folder per label, and a filter on the
label prunes folders at read time.  Indexes become files sorted on the
lookup columns, so Parquet min/max statistics let a lookup skip row groups
and whole files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_label(col: str, ranges: list[tuple[str, object]]) -> Column:
    """Label by ``PARTITION BY RANGE``: ``ranges`` is ``[(name, upper), ...]``
    in ascending order with exclusive upper bounds; ``upper=None`` is
    MAXVALUE, the catch-all.  NULL sorts below every value, so it goes to the
    lowest range.  Without a catch-all, values past the last bound get NULL
    (rejected)."""
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(ranges[0][0]))
    for name, upper in ranges:
        expr = expr.when(F.lit(True) if upper is None else c < F.lit(upper), F.lit(name))
    return expr


def list_label(col: str, lists: dict[str, list]) -> Column:
    """Label by ``PARTITION BY LIST``: exact membership; a value in no list,
    NULL included, gets NULL (rejected, not caught)."""
    c = F.col(col)
    expr = None
    for name, values in lists.items():
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def remainder_label(col: str, parts: int) -> Column:
    """``PARTITION BY HASH (int) PARTITIONS n``: the non-negative remainder."""
    return F.pmod(F.col(col), F.lit(parts)).cast("int")


def hash_label(col: str, parts: int) -> Column:
    """``PARTITION BY KEY``: Spark's Murmur3 hash modulo ``parts``, the same
    bucket id ``bucketBy`` assigns; stable across runs and machines."""
    return F.pmod(F.hash(F.col(col)), F.lit(parts)).cast("int")


def write_partitioned(df: DataFrame, path: str, label: str, mode: str = "errorifexists") -> None:
    """Write one folder per label value.  Rows are sorted by label inside each
    task so every task keeps one open file at a time; there is no shuffle,
    so a label holding most rows is still written by many tasks."""
    df.sortWithinPartitions(label).write.mode(mode).partitionBy(label).parquet(path)


def write_clustered(df: DataFrame, path: str, columns: list[str],
                    files: int | None = None, mode: str = "errorifexists") -> None:
    """Rewrite ``df`` range-partitioned and sorted on ``columns`` so each file
    covers a narrow key range and Parquet statistics skip the rest."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *columns).sortWithinPartitions(*columns)
       .write.mode(mode).parquet(path))


def compact(df: DataFrame, path: str, files: int = 1, mode: str = "errorifexists") -> None:
    """Rewrite a folder's rows into ``files`` files without a full shuffle
    (``coalesce`` merges input partitions)."""
    df.coalesce(files).write.mode(mode).parquet(path)


def file_counts(df: DataFrame) -> DataFrame:
    """Rows and bytes per physical file of a scanned DataFrame, from the file
    metadata (one partial aggregate; contents are not collected)."""
    return (df.select(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_size").alias("size_bytes"))
              .groupBy("file", "size_bytes").agg(F.count(F.lit(1)).alias("rows")))


def key_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """The lowest and highest key of every file of a scanned DataFrame, keys
    compared column by column."""
    key = F.struct(*columns)
    return (df.groupBy(F.col("_metadata.file_path").alias("file"))
              .agg(F.min(key).alias("low"), F.max(key).alias("high")))


def files_between(ranges: DataFrame, low: Column, high: Column) -> list[str]:
    """Paths of the files whose key range overlaps ``low`` to ``high``."""
    return [r.file for r in ranges.where((F.col("low") <= high) & (F.col("high") >= low))
            .select("file").collect()]
