"""Quantified and scalar subquery comparisons.

Spark parses neither ``= ANY (subquery)`` nor ``> ALL (subquery)``.  ``ANY``
is a semi join; ``ALL`` needs three facts about the set (its size, how many
values are non-NULL, its maximum), which are scalar subqueries: Spark runs
each once and feeds the value into the outer plan, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greater_than_all(value: Column, values: DataFrame, column: str) -> Column:
    """SQL's ``value > ALL (SELECT column FROM values)``, three-valued:
    true for an empty set; false when value <= the greatest non-NULL member;
    NULL when value is NULL or the set holds a NULL; otherwise true."""
    stats = values.select(F.count(F.lit(1)).alias("n"), F.count(column).alias("nn"),
                          F.max(column).alias("mx"))
    n = stats.select("n").scalar()
    nn = stats.select("nn").scalar()
    mx = stats.select("mx").scalar()
    return (F.when(n == 0, F.lit(True))
             .when(value <= mx, F.lit(False))
             .when(value.isNull() | (nn < n), F.lit(None).cast("boolean"))
             .otherwise(F.lit(True)))


def equals_any(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals at least one member of the set,
    each row once however many members match (a left semi join)."""
    members = values.select(F.col(value_column).alias(column)).where(F.col(column).isNotNull())
    return df.join(members, column, "left_semi")


def below_scalar(df: DataFrame, column: str, values: DataFrame, agg: Column) -> DataFrame:
    """Rows whose ``column`` is below a one-value subquery ``agg`` over
    ``values``; a NULL subquery result keeps no row."""
    return df.where(F.col(column) < values.select(agg).scalar())
