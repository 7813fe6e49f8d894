"""Jobs over the bronze change feed (``person_changes``): version windows,
history, silver state, retention and rescued values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sediment.functions.columns import PERSON_COLUMNS, change_type_rank, ts_literal
from sediment.operators import changes as chg
from sediment.operators import merge as merge_ops
from sediment.operators.latest import latest_per_key
from sediment.session import scratch_root
from sediment.sources import catalog
from sediment.sources.tables import read_table

CHANGE_COLUMNS = PERSON_COLUMNS + ["_rescued_data", "ingestion_time", "source_file",
                                   "_change_type", "_commit_version", "_commit_timestamp"]
_CHANGE_COLS_SQL = ", ".join(CHANGE_COLUMNS)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_changes")


def changes_in_version_range(spark: SparkSession, data_dir: str, start_version: int = 10,
                             end_version: int = 20) -> DataFrame:
    """Change rows with a commit version in an inclusive range."""
    return chg.versions_between(change_feed(spark, data_dir), start_version, end_version) \
        .select(*CHANGE_COLUMNS)


CHANGES_IN_VERSION_RANGE_SQL = f"""
SELECT {_CHANGE_COLS_SQL} FROM person_changes WHERE _commit_version BETWEEN 10 AND 20
"""


def changes_since_version(spark: SparkSession, data_dir: str, start_version: int = 35) -> DataFrame:
    """Change rows from a commit version onward, inclusive, read in SQL through a
    table function."""
    change_feed(spark, data_dir).createOrReplaceTempView("people_change_feed")
    catalog.create_changes_function(spark, "people_changes", "people_change_feed", CHANGE_COLUMNS)
    return spark.sql(f"SELECT {_CHANGE_COLS_SQL} FROM people_changes({int(start_version)})")


CHANGES_SINCE_VERSION_SQL = f"""
SELECT {_CHANGE_COLS_SQL} FROM person_changes WHERE _commit_version >= 35
"""


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per commit version with its time, operation and counts."""
    return chg.commit_history(change_feed(spark, data_dir))


COMMIT_HISTORY_SQL = """
SELECT _commit_version AS version, max(_commit_timestamp) AS timestamp,
       'STREAMING UPDATE' AS operation, count(*) AS rows,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_preimage') AS update_preimages,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS update_postimages,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM person_changes GROUP BY _commit_version
"""


def latest_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit time and version of the newest load; NULLs on an empty table."""
    return change_feed(spark, data_dir).agg(
        F.max("_commit_timestamp").alias("latest_commit_time"),
        F.max("_commit_version").alias("latest_version"))


LATEST_COMMIT_TIME_SQL = """
SELECT max(_commit_timestamp) AS latest_commit_time, max(_commit_version) AS latest_version
FROM person_changes
"""


def commit_version_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last commit version and the number of versions."""
    return change_feed(spark, data_dir).agg(
        F.min("_commit_version").alias("first_version"),
        F.max("_commit_version").alias("last_version"),
        F.countDistinct("_commit_version").alias("versions"))


COMMIT_VERSION_BOUNDS_SQL = """
SELECT min(_commit_version) AS first_version, max(_commit_version) AS last_version,
       count(DISTINCT _commit_version) AS versions
FROM person_changes
"""


def silver_state(changes: DataFrame) -> DataFrame:
    """Silver state (tombstones included) from a change feed in one batch."""
    return merge_ops.apply_changes(None, changes, PERSON_COLUMNS)


def silver_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as readers see it after applying the whole change feed."""
    return merge_ops.visible(silver_state(change_feed(spark, data_dir)))


SILVER_COLUMNS = PERSON_COLUMNS + ["bronze_version", "change_type", "commit_timestamp"]

# Silver in SQL: per id the last change wins (version, ingestion time, source
# file, change type); a winning delete hides the id.
SILVER_APPLY_CHANGES_SQL = f"""
SELECT {', '.join(PERSON_COLUMNS)}, _commit_version AS bronze_version,
       _change_type AS change_type, _commit_timestamp AS commit_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC NULLS LAST,
           ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST,
           CASE _change_type WHEN 'insert' THEN 1 WHEN 'update_postimage' THEN 3
                             WHEN 'delete' THEN 4 ELSE 0 END DESC,
           firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST,
           gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST,
           salary DESC NULLS LAST) AS rn
  FROM person_changes
  WHERE id IS NOT NULL AND _change_type <> 'update_preimage') w
WHERE rn = 1 AND _change_type <> 'delete'
"""


def silver_as_of_version(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Silver as it stood after one bronze version, rebuilt from the change
    feed, to see what its readers saw then."""
    state = silver_state(change_feed(spark, data_dir).where(F.col("_commit_version") <= version))
    return merge_ops.visible(state).select(*SILVER_COLUMNS)


SILVER_AS_OF_VERSION_SQL = SILVER_APPLY_CHANGES_SQL.replace(
    "WHERE id IS NOT NULL", "WHERE _commit_version <= 20 AND id IS NOT NULL")


def silver_person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a person's record stayed the same, with the
    versions and times between which it held; an open period ends in NULL.

    Changes are first cut down to the last one per id and version, so the
    window of one id never holds more rows than there are versions.
    """
    fields = PERSON_COLUMNS[1:]
    feed = change_feed(spark, data_dir).where(
        F.col("id").isNotNull() & (F.col("_change_type") != "update_preimage"))
    last = latest_per_key(feed, ["id", "_commit_version"],
                          ["ingestion_time", "source_file", change_type_rank("_change_type")],
                          columns=fields + ["_change_type", "_commit_timestamp"])
    by_version = Window.partitionBy("id").orderBy("_commit_version")
    # A deleted person has no record; equal neighbours belong to one period.
    record = F.when(F.col("_change_type") != "delete", F.struct(*fields))
    turns = (last.withColumn("_record", record)
             .withColumn("_before", F.lag("_record").over(by_version))
             .where(~F.col("_record").eqNullSafe(F.col("_before"))))
    periods = turns.select(
        "id", *fields, "_record", F.col("_commit_version").alias("valid_from_version"),
        F.lead("_commit_version").over(by_version).alias("valid_to_version"),
        F.col("_commit_timestamp").alias("valid_from"),
        F.lead("_commit_timestamp").over(by_version).alias("valid_to"))
    return periods.where(F.col("_record").isNotNull()).drop("_record")


# A period starts at a record unlike the one before it and ends at the next
# version that starts another or deletes the person.
SILVER_PERSON_HISTORY_SQL = f"""
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, _commit_version ORDER BY
             ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST,
             CASE _change_type WHEN 'insert' THEN 1 WHEN 'update_postimage' THEN 3
                               WHEN 'delete' THEN 4 ELSE 0 END DESC,
             {', '.join(f'{c} DESC NULLS LAST' for c in PERSON_COLUMNS[1:])}) AS rn
    FROM person_changes WHERE id IS NOT NULL AND _change_type <> 'update_preimage') w
  WHERE rn = 1),
turns AS (
  SELECT n.* FROM last n
  ASOF LEFT JOIN last p ON n.id = p.id AND n._commit_version > p._commit_version
  WHERE CASE WHEN n._change_type = 'delete' THEN p._change_type <> 'delete'
             ELSE p.id IS NULL OR p._change_type = 'delete'
                  OR {' OR '.join(f'n.{c} IS DISTINCT FROM p.{c}' for c in PERSON_COLUMNS[1:])} END)
SELECT t.id, {', '.join(f't.{c}' for c in PERSON_COLUMNS[1:])},
       t._commit_version AS valid_from_version, u._commit_version AS valid_to_version,
       t._commit_timestamp AS valid_from, u._commit_timestamp AS valid_to
FROM turns t ASOF LEFT JOIN turns u ON t.id = u.id AND t._commit_version < u._commit_version
WHERE t._change_type <> 'delete'
"""


def silver_resume_version(spark: SparkSession, data_dir: str, through: int = 30) -> DataFrame:
    """The version an incremental silver load restarts from: the highest
    bronze version silver holds after versions 1..through, or 1 if none."""
    state = silver_state(chg.versions_between(change_feed(spark, data_dir), 1, through))
    return merge_ops.visible(state).agg(F.max("bronze_version").alias("max_bronze_version")) \
        .select("max_bronze_version",
                F.coalesce(F.col("max_bronze_version"), F.lit(1)).cast("bigint")
                .alias("resume_version"))


SILVER_RESUME_VERSION_SQL = f"""
WITH silver AS ({SILVER_APPLY_CHANGES_SQL.replace('FROM person_changes', 'FROM (SELECT * FROM person_changes WHERE _commit_version <= 30) pc')})
SELECT max(bronze_version) AS max_bronze_version,
       coalesce(max(bronze_version), 1) AS resume_version
FROM silver
"""


def silver_sample_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ten current silver records, to eyeball a load."""
    return silver_from_changes(spark, data_dir) \
        .select("id", "firstName", "lastName", "salary", "bronze_version").limit(n)


# --- retention ----------------------------------------------------------------

def retention_dry_run(spark: SparkSession, data_dir: str,
                      horizon: str = "2025-04-01 00:00:00") -> DataFrame:
    """Change rows a retention horizon would remove."""
    return chg.removable_rows(change_feed(spark, data_dir), ts_literal(horizon)) \
        .select("id", "_commit_version", "_change_type", "_commit_timestamp")


RETENTION_DRY_RUN_SQL = """
SELECT c.id, c._commit_version, c._change_type, c._commit_timestamp
FROM person_changes c
JOIN (SELECT id, max(_commit_version) AS v FROM person_changes
      WHERE id IS NOT NULL AND _commit_timestamp < TIMESTAMP '2025-04-01 00:00:00'
      GROUP BY id) m ON c.id = m.id
WHERE c._commit_version < m.v
"""


class UnsafeHorizonError(RuntimeError):
    """A retention horizon lies past the silver consumer's position."""


def consumer_position(changes: DataFrame) -> DataFrame:
    """One row: the commit time of the version a silver consumer that has
    applied the whole feed would resume from."""
    state = merge_ops.visible(silver_state(changes))
    resume = state.agg(F.coalesce(F.max("bronze_version"), F.lit(1)).alias("v"))
    return (changes.join(resume, changes["_commit_version"] == resume["v"])
                   .agg(F.max("_commit_timestamp").alias("position")))


def compact_changes(changes: DataFrame, horizon: str, out_path: str,
                    force: bool = False, table_name: str | None = None) -> DataFrame:
    """Rewrite the change feed without the rows a horizon removes.

    Refuses (nothing written) when the horizon lies past the silver
    consumer's position, unless ``force``.  Survivors go to ``out_path``, a
    new location partitioned by version; with ``table_name`` that catalog
    table is switched to it in one metadata step.  A silver consumer of the
    compacted feed starts with a fresh checkpoint (a file stream tracks files
    by path).
    """
    if not force:
        position = consumer_position(changes).first()[0]
        if position is not None and _later(horizon, position):
            raise UnsafeHorizonError(
                f"horizon {horizon} is past the consumer position {position}")
    kept = chg.without_removable(changes, ts_literal(horizon))
    kept.write.mode("errorifexists").partitionBy("_commit_version").parquet(out_path)
    spark = changes.sparkSession
    if table_name:
        ordered = StructType([f for f in kept.schema.fields if f.name != "_commit_version"]
                             + [kept.schema["_commit_version"]])
        catalog.point_partitioned(spark, table_name, ordered, out_path, ["_commit_version"])
        return spark.table(table_name).select(*changes.columns)
    return spark.read.schema(kept.schema).parquet(out_path).select(*changes.columns)


def _later(horizon: str, position) -> bool:
    from datetime import datetime
    return datetime.fromisoformat(horizon) > position


def retention_compact(spark: SparkSession, data_dir: str,
                      horizon: str = "2025-04-01 00:00:00", force: bool = False) -> DataFrame:
    """The change feed rewritten without removable rows, read back from its
    new location."""
    out = scratch_root(spark, "changes-compacted")
    return compact_changes(change_feed(spark, data_dir), horizon, out, force,
                           table_name="people_changes_compacted").select(*CHANGE_COLUMNS)


RETENTION_COMPACT_SQL = f"""
SELECT {', '.join('c.' + c for c in CHANGE_COLUMNS)}
FROM person_changes c
LEFT JOIN (SELECT id, max(_commit_version) AS v FROM person_changes
           WHERE id IS NOT NULL AND _commit_timestamp < TIMESTAMP '2025-04-01 00:00:00'
           GROUP BY id) m ON c.id = m.id
WHERE m.v IS NULL OR c._commit_version >= m.v
"""


# --- rescued values ------------------------------------------------------------

def rescued_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rescued column name: rows carrying it, distinct raw values, and the
    first version it appeared in.  Text that is not a JSON object is skipped."""
    parsed = (change_feed(spark, data_dir)
              .where(F.col("_rescued_data").isNotNull())
              .select(F.from_json("_rescued_data", "map<string,string>").alias("_m"),
                      "_commit_version"))
    pairs = parsed.where(F.col("_m").isNotNull()).select(
        F.explode("_m").alias("column_name", "_value"), "_commit_version")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_value").alias("distinct_values"),
        F.min("_commit_version").alias("first_version"))


RESCUED_VALUE_REPORT_SQL = """
WITH objs AS (
  SELECT _rescued_data AS j, _commit_version FROM person_changes
  WHERE _rescued_data IS NOT NULL AND json_valid(_rescued_data)
    AND json_type(_rescued_data) = 'OBJECT'),
kv AS (SELECT unnest(json_keys(j)) AS column_name, j, _commit_version FROM objs)
SELECT column_name, count(*) AS rows,
       count(DISTINCT json_extract_string(j, '$."' || column_name || '"')) AS distinct_values,
       min(_commit_version) AS first_version
FROM kv GROUP BY column_name
"""
