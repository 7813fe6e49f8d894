"""Named tables and views in the session catalog.

Tables here are external Parquet tables: the catalog holds a name, a schema
and a location, and dropping a table leaves its files.  That makes two
all-or-nothing switches cheap metadata operations:

* a snapshot table is replaced by pointing the name at a new, complete
  folder (``ALTER TABLE ... SET LOCATION``);
* an append-only table partitioned by commit version shows a version only
  once its partition is registered, which happens after the version is
  committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sediment.sources import fs


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _columns_ddl(schema: StructType, defaults: dict[str, str] | None = None) -> str:
    texts = {name: value.replace("'", "\\'") for name, value in (defaults or {}).items()}
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     + (f" DEFAULT '{texts[f.name]}'" if f.name in texts else "") for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    if not table_exists(spark, name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None, replace: bool = False,
                 bucket_by: tuple[str, int] | None = None,
                 defaults: dict[str, str] | None = None) -> None:
    """``CREATE TABLE [IF NOT EXISTS]`` an external Parquet table; with
    ``replace`` an existing registration is dropped first (its files stay).
    ``bucket_by=(column, n)`` declares files written bucketed and sorted on
    that column, so scans keep the hash partitioning and joins on the
    column need no shuffle of this side.  An ``INSERT`` that leaves out a column
    named in ``defaults`` stores the text given there."""
    if replace:
        drop_table(spark, name)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    buckets = (f" CLUSTERED BY (`{bucket_by[0]}`) SORTED BY (`{bucket_by[0]}`) "
               f"INTO {bucket_by[1]} BUCKETS") if bucket_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_columns_ddl(schema, defaults)}) "
              f"USING parquet{parts}{buckets} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``: the name goes, an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Register ``name`` at ``location``; a registration pointing elsewhere is
    replaced, columns the table lacks are added (never dropped or narrowed)."""
    current = table_location(spark, name)
    if current is not None and current.rstrip("/") != fs.qualify(spark, location).rstrip("/"):
        drop_table(spark, name)
        current = None
    if current is None:
        create_table(spark, name, schema, location, partition_by)
        return
    have = {c.lower() for c in spark.table(name).columns}
    missing = [f for f in schema.fields if f.name.lower() not in have]
    if missing:
        spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({_columns_ddl(StructType(missing))})")


def add_partition(spark: SparkSession, name: str, column: str, value) -> None:
    """Make one partition folder of a partitioned table visible."""
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION (`{column}` = {value})")


def point_partitioned(spark: SparkSession, name: str, schema: StructType, location: str,
                      partition_by: list[str]) -> None:
    """Register ``name`` as the partitioned table at ``location`` (replacing
    a registration elsewhere; files stay) and register every partition
    folder found there."""
    create_table(spark, name, schema, location, partition_by, replace=True)
    spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def create_changes_function(spark: SparkSession, name: str, table: str,
                            columns: list[str] | None = None) -> None:
    """Let SQL users read a change table from a version onward, inclusive, with
    ``SELECT ... FROM name(start_version)``.  The function lasts as long as the
    session, and folders of earlier versions are not read."""
    fields = [f for f in spark.table(table).schema.fields if columns is None or f.name in columns]
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {_quote(name)}(start_version BIGINT) "
              f"RETURNS TABLE ({_columns_ddl(StructType(fields))}) "
              f"RETURN SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM {_quote(table)} "
              "WHERE _commit_version >= start_version")


def relocate(spark: SparkSession, name: str, location: str) -> None:
    """Point a table at another complete folder in one metadata step."""
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """``CREATE OR REPLACE VIEW`` over catalog tables; the view reads the
    tables as they are at query time."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def append_widening(spark: SparkSession, name: str, rows: DataFrame, location: str) -> None:
    """Append ``rows`` to the external table ``name`` at ``location``.  Columns
    the table lacks are added first, and rows written before read NULL there."""
    ensure_table(spark, name, rows.schema, location)
    rows.write.mode("append").parquet(location)
    spark.catalog.refreshTable(name)
