"""Change data: diffs between snapshots, version windows, history, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.functions.columns import rows_differ


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, columns: list[str],
                   change_col: str = "_change_type") -> DataFrame:
    """Row-level changes that turn ``old`` into ``new`` (both one row per key).

    One full outer join; each joined row expands into zero, one or two change
    rows, so the join runs once.  NULL equals NULL when comparing values.
    """
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    values = list(columns)

    def side(alias: str, kind: str):
        return F.struct(F.lit(kind).alias(change_col),
                        *[F.col(f"{alias}.{c}").alias(c) for c in values])

    changes = (F.when(F.col(f"o.{key}").isNull(), F.array(side("n", "insert")))
                .when(F.col(f"n.{key}").isNull(), F.array(side("o", "delete")))
                .when(rows_differ("o", "n", values),
                      F.array(side("o", "update_preimage"), side("n", "update_postimage"))))
    return (joined.select(F.explode(changes).alias("_c"))
                  .select(*[F.col(f"_c.{c}").alias(c) for c in values],
                          F.col(f"_c.{change_col}").alias(change_col)))


def versions_between(changes: DataFrame, start: int, end: int,
                     version_col: str = "_commit_version") -> DataFrame:
    """Changes whose version lies in ``[start, end]``; empty when start > end.
    The bounds are literals, so a version-partitioned table prunes folders."""
    return changes.where(F.col(version_col).between(start, end))


def versions_since(changes: DataFrame, start: int,
                   version_col: str = "_commit_version") -> DataFrame:
    """Changes from version ``start`` onward, inclusive."""
    return changes.where(F.col(version_col) >= start)


def commit_history(changes: DataFrame, operation: str = "STREAMING UPDATE") -> DataFrame:
    """One row per commit version: time, operation, row counts by change type."""
    def typed(kind: str):
        return F.count(F.when(F.col("_change_type") == kind, F.lit(1))).cast("bigint")
    return (changes.groupBy(F.col("_commit_version").alias("version"))
                   .agg(F.max("_commit_timestamp").alias("timestamp"),
                        F.count(F.lit(1)).cast("bigint").alias("rows"),
                        typed("insert").alias("inserts"),
                        typed("update_preimage").alias("update_preimages"),
                        typed("update_postimage").alias("update_postimages"),
                        typed("delete").alias("deletes"))
                   .select("version", "timestamp", F.lit(operation).alias("operation"),
                           "rows", "inserts", "update_preimages", "update_postimages",
                           "deletes"))


def removable_rows(changes: DataFrame, horizon_col, key: str = "id") -> DataFrame:
    """Rows a retention horizon may drop: the same key has a later version
    committed before the horizon.  NULL keys are never removable.

    The newest pre-horizon version per key is a partial aggregate (hot keys
    collapse map-side); joining it back is an equi-join that adaptive
    execution splits when one key dominates.
    """
    newest = (changes.where(F.col(key).isNotNull()
                            & (F.col("_commit_timestamp") < horizon_col))
                     .groupBy(key)
                     .agg(F.max("_commit_version").alias("_superseded_below")))
    return (changes.join(newest, key, "inner")
                   .where(F.col("_commit_version") < F.col("_superseded_below"))
                   .drop("_superseded_below"))


def without_removable(changes: DataFrame, horizon_col, key: str = "id") -> DataFrame:
    """Every change row a retention horizon keeps, unchanged, repeats kept."""
    newest = (changes.where(F.col(key).isNotNull()
                            & (F.col("_commit_timestamp") < horizon_col))
                     .groupBy(key)
                     .agg(F.max("_commit_version").alias("_superseded_below")))
    cols = changes.columns
    return (changes.join(newest, key, "left")
                   .where(F.col("_superseded_below").isNull()
                          | (F.col("_commit_version") >= F.col("_superseded_below")))
                   .select(*cols))
