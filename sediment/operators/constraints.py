"""Key and reference constraints as table-wide checks and repairs.

Spark tables carry no enforced keys, so each constraint is a query that
finds its violations, and each referential action is a rewrite of the child
table.  All of them are aggregations or equi-joins; a NULL reference never
matches a parent and is never a violation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of a (composite) key that repeat or have a NULL part.  NULLs
    group together, as GROUP BY does.  Returns keys, ``rows``, ``problem``."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
              .where((F.col("rows") > 1) | any_null)
              .withColumn("problem", F.when(any_null, "null_key").otherwise("duplicate")))


def unique_violations(df: DataFrame, column: str, owner: str,
                      owners_col: str = "owners") -> DataFrame:
    """Values of ``column`` on more than one row (NULLs may repeat), with the
    row count and the number of distinct ``owner`` values using it."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.countDistinct(owner).alias(owners_col))
              .where(F.col("rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference names no parent."""
    parents = parent.select(F.col(pk).alias(fk)).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti") \
        .select(*child.columns)


def cascade_delete(child: DataFrame, removed: DataFrame, fk: str, pk: str) -> DataFrame:
    """ON DELETE CASCADE: drop child rows referencing a removed parent."""
    return child.join(removed.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti") \
        .select(*child.columns)


def cascade_update(child: DataFrame, rekeyed: DataFrame, fk: str, old: str,
                   new: str) -> DataFrame:
    """ON UPDATE CASCADE: carry each parent's new key to its children."""
    mapping = rekeyed.select(F.col(old).alias(fk), F.col(new).alias("_new_key"))
    cols = child.columns
    return (child.join(mapping, fk, "left")
                 .withColumn(fk, F.coalesce(F.col("_new_key"), F.col(fk))
                             .cast(child.schema[fk].dataType))
                 .select(*cols))


def _flag_removed(child: DataFrame, removed: DataFrame, fk: str, pk: str) -> DataFrame:
    hits = removed.select(F.col(pk).alias(fk)).distinct().withColumn("_removed", F.lit(True))
    return child.join(hits, fk, "left")


def set_null(child: DataFrame, removed: DataFrame, fk: str, pk: str) -> DataFrame:
    """ON DELETE SET NULL: clear references to removed parents."""
    cols = child.columns
    return (_flag_removed(child, removed, fk, pk)
            .withColumn(fk, F.when(F.col("_removed"), F.lit(None)).otherwise(F.col(fk))
                        .cast(child.schema[fk].dataType))
            .select(*cols))


def set_default(child: DataFrame, removed: DataFrame, fk: str, pk: str,
                default) -> DataFrame:
    """ON DELETE SET DEFAULT: point references to removed parents at ``default``."""
    cols = child.columns
    return (_flag_removed(child, removed, fk, pk)
            .withColumn(fk, F.when(F.col("_removed"), F.lit(default)).otherwise(F.col(fk))
                        .cast(child.schema[fk].dataType))
            .select(*cols))


def reference_ok(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                 out: str = "fk_ok") -> DataFrame:
    """Flag each child row whose reference is NULL or names an existing parent."""
    parents = parent.select(F.col(pk).alias(fk)).distinct().withColumn("_exists", F.lit(True))
    cols = child.columns
    return (child.join(parents, fk, "left")
                 .withColumn(out, F.col(fk).isNull() | F.coalesce(F.col("_exists"), F.lit(False)))
                 .select(*cols, out))


def restrict(child: DataFrame, removed: DataFrame, fk: str, pk: str) -> DataFrame:
    """RESTRICT: the child rows that block deleting ``removed`` parents."""
    return child.join(removed.select(F.col(pk).alias(fk)).distinct(), fk, "left_semi") \
        .select(*child.columns)


class ConstraintViolation(RuntimeError):
    """A change set leaves references without a parent."""


def write_if_clean(tables: dict[str, DataFrame], violations: DataFrame, out_root: str) -> None:
    """NO ACTION: write the final tables of a change set only when the
    deferred check found nothing; otherwise write nothing and fail."""
    if not violations.isEmpty():
        raise ConstraintViolation("the change set leaves references without a parent")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{name}")
