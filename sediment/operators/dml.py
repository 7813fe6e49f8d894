"""Row-level DML as DataFrame rewrites.

Parquet tables take no in-place UPDATE or DELETE; each statement becomes one
projection or filter over the table, and the caller writes the result to a
fresh folder.  Every rewrite is narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sediment.functions.columns import email_domain


def _literal_frame(spark, schema: StructType, rows: list[dict]) -> DataFrame:
    """Literal rows typed by ``schema``; text values are cast (dates, decimals)."""
    names = [f.name for f in schema.fields]
    frames = None
    for row in rows:
        cols = []
        for field in schema.fields:
            value = row.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
        one = spark.range(1).select(*cols)
        frames = one if frames is None else frames.unionByName(one)
    return frames.select(*names)


def insert_rows(table: DataFrame, rows: list[dict]) -> DataFrame:
    """``INSERT INTO t (cols) VALUES ...``: append rows by column name; a
    column a row does not name is NULL."""
    new = _literal_frame(table.sparkSession, table.schema, rows)
    return table.unionByName(new)


def insert_with_defaults(table: DataFrame, rows: list[dict], named: list[str],
                         defaults: dict[str, object]) -> DataFrame:
    """Insert rows that name only ``named`` columns: an omitted column takes
    its declared default (NULL without one); a named column keeps the value
    given, an explicit NULL included."""
    filled = []
    for row in rows:
        full = {}
        for field in table.schema.fields:
            if field.name in named:
                full[field.name] = row.get(field.name)
            else:
                full[field.name] = defaults.get(field.name)
        filled.append(full)
    return table.unionByName(_literal_frame(table.sparkSession, table.schema, filled))


def update_where(table: DataFrame, predicate: Column, assignments: dict[str, Column],
                 flag: str | None = None) -> DataFrame:
    """``UPDATE t SET c = v WHERE p``: a NULL predicate leaves the row as is.
    ``flag`` adds a boolean column telling which rows were updated."""
    hit = F.coalesce(predicate, F.lit(False))
    cols = []
    for field in table.schema.fields:
        if field.name in assignments:
            cols.append(F.when(hit, assignments[field.name]).otherwise(F.col(field.name))
                         .cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    if flag:
        cols.append(hit.alias(flag))
    return table.select(*cols)


def update_case(table: DataFrame, column: str, key: str, mapping: dict) -> DataFrame:
    """``SET column = CASE key WHEN k THEN v ... END WHERE key IN (...)``:
    rows whose key is not in the mapping keep their value."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    cols = [expr.otherwise(F.col(column)).cast(table.schema[column].dataType).alias(column)
            if c == column else F.col(c) for c in table.columns]
    return table.select(*cols)


def rewrite_email_domains(table: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace the domain (text after the last '@', compared exactly) by its
    mapped value; addresses without '@', NULLs and unmapped domains stay."""
    c = F.col(column)
    domain = email_domain(c)
    local = F.expr(f"substring({column}, 1, length({column}) - length(substring_index({column}, '@', -1)))")
    expr = None
    for old, new in mapping.items():
        cond = c.contains("@") & (domain == F.lit(old))
        value = F.concat(local, F.lit(new))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    cols = [expr.otherwise(c).alias(column) if name == column else F.col(name)
            for name in table.columns]
    return table.select(*cols)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where p is NULL stay."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def with_generated(table: DataFrame, generated: dict[str, Column]) -> DataFrame:
    """Add stored generated columns.  Apply on every write (including after an
    update of their inputs) so they stay in step."""
    base = table.drop(*[c for c in generated if c in table.columns])
    return base.withColumns(generated)
