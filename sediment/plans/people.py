"""Jobs over the landed person rows (``person_landing``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  Where a job's result can be stated in SQL, the SQL sits beside it
as a constant (DuckDB dialect, one view per table) and the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.columns import (PERSON_COLUMNS, folder_month_start,
                                        gender_label, next_month_folder, ssn_digits,
                                        ts_literal)
from sediment.operators import merge as merge_ops
from sediment.operators.changes import diff_snapshots
from sediment.operators.latest import latest_per_key
from sediment.session import scratch_root
from sediment.sources import catalog
from sediment.sources.tables import read_table
from sediment.streaming.snapshots import SnapshotTable

# Order that picks one landed row per person: newest extract, then the
# greatest file path, then name and salary; NULL lowest at every step.
LATEST_ROW_ORDER = ["extracted_at", "file_path", "firstName", "lastName", "salary"]

# The same ordering in SQL, with the remaining columns as final tie-breaks.
_LATEST_SQL_ORDER = ("extracted_at DESC NULLS LAST, file_path DESC NULLS LAST, "
                     "firstName DESC NULLS LAST, lastName DESC NULLS LAST, "
                     "salary DESC NULLS LAST")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_landing")


def folder_snapshot(rows: DataFrame, folder: str, live_only: bool = False,
                    extra: list[str] | None = None) -> DataFrame:
    """A landing folder as a keyed snapshot: one row per non-NULL id, the
    latest extract winning.  ``live_only`` drops rows flagged 'delete'
    before choosing (a NULL op is a plain record)."""
    picked = rows.where((F.col("load_folder") == folder) & F.col("id").isNotNull())
    if live_only:
        picked = picked.where(F.coalesce(F.col("op"), F.lit("insert")) != "delete")
    carried = PERSON_COLUMNS[1:] + (extra or [])
    return latest_per_key(picked, ["id"], LATEST_ROW_ORDER, columns=carried + [
        c for c in ["extracted_at", "file_path"] if c not in carried])


def _snapshot_sql(folder: str, live_only: bool = False) -> str:
    live = " AND coalesce(op, 'insert') <> 'delete'" if live_only else ""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_SQL_ORDER},
             middleName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST,
             ssn DESC NULLS LAST) AS rn
      FROM person_landing WHERE load_folder = '{folder}' AND id IS NOT NULL{live}) s
    WHERE rn = 1"""


# --- duplicates and latest record -----------------------------------------

def find_duplicate_ids(spark: SparkSession, data_dir: str,
                       load_folder: str | None = None) -> DataFrame:
    """Person ids landed more than once, with their copy counts.  NULL ids
    form one group, as in SQL grouping."""
    rows = landing(spark, data_dir)
    if load_folder is not None:
        rows = rows.where(F.col("load_folder") == load_folder)
    return (rows.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))


FIND_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS copies FROM person_landing GROUP BY id HAVING count(*) > 1
"""


def latest_record_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person id: the most recently extracted landed record."""
    cols = PERSON_COLUMNS[1:] + ["email", "op", "extracted_at", "load_folder", "file_path"]
    rows = landing(spark, data_dir).where(F.col("id").isNotNull())
    return latest_per_key(rows, ["id"], LATEST_ROW_ORDER, columns=cols).drop("file_path")


LATEST_RECORD_PER_PERSON_SQL = f"""
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, email, op,
       extracted_at, load_folder
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_SQL_ORDER},
             middleName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST,
             ssn DESC NULLS LAST, email DESC NULLS LAST, op DESC NULLS LAST) AS rn
      FROM person_landing WHERE id IS NOT NULL) s
WHERE rn = 1
"""


def person_ssn_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social security numbers (dashes and spaces removed) that belong to two
    or more person ids.  Distinct (number, id) pairs are formed first, so the
    per-number list holds each id once."""
    pairs = (landing(spark, data_dir)
             .where(F.col("id").isNotNull() & F.col("ssn").isNotNull())
             .select(ssn_digits("ssn").alias("ssn_digits"), "id")
             .where(F.col("ssn_digits") != "")
             .distinct())
    return (pairs.groupBy("ssn_digits")
                 .agg(F.count(F.lit(1)).alias("ids"),
                      F.sort_array(F.collect_list("id")).alias("id_list"))
                 .where(F.col("ids") >= 2))


PERSON_SSN_SHARED_SQL = """
SELECT ssn_digits, count(*) AS ids, list_sort(list(id)) AS id_list
FROM (SELECT DISTINCT regexp_replace(ssn, '[- ]', '', 'g') AS ssn_digits, id
      FROM person_landing WHERE id IS NOT NULL AND ssn IS NOT NULL) p
WHERE ssn_digits <> ''
GROUP BY ssn_digits HAVING count(*) >= 2
"""


def gender_code_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gender codes with their CASE label (NULL when unmapped) and counts."""
    return (landing(spark, data_dir).groupBy("gender")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("gender", gender_label("gender").alias("label"), "rows"))


GENDER_CODE_CASE_SQL = """
SELECT gender, CASE gender WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS label,
       count(*) AS rows
FROM person_landing GROUP BY gender
"""


# --- sketches --------------------------------------------------------------

def approx_distinct_persons_per_folder(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ids per landing folder.
    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count while
    each sketch stays a few kilobytes per group."""
    return (landing(spark, data_dir).groupBy("load_folder")
            .agg(F.approx_count_distinct("id", rsd).cast("double")
                 .alias("distinct_ids_estimate")))


def approx_salary_quartiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles of non-NULL salary per landing folder; rank
    error is about 1/accuracy of the folder's rows."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return (landing(spark, data_dir).where(F.col("salary").isNotNull())
            .groupBy("load_folder").agg(q.alias("_q"))
            .select("load_folder", *[F.col("_q")[i].cast("double").alias(f"q{i + 1}")
                                     for i in range(3)]))


# --- late data and unions ---------------------------------------------------

def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows extracted before the month their landing folder names, per folder."""
    start = folder_month_start("load_folder")
    late = landing(spark, data_dir).where(F.col("extracted_at") < start)
    grouped = late.groupBy("load_folder").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("extracted_at").alias("oldest_extract"))
    lag_days = F.timestamp_diff("DAY", F.col("oldest_extract"), folder_month_start("load_folder"))
    return grouped.select("load_folder", "late_rows", "oldest_extract",
                          lag_days.cast("int").alias("max_lag_days"))


LATE_ROWS_REPORT_SQL = """
SELECT load_folder, count(*) AS late_rows, min(extracted_at) AS oldest_extract,
       CAST(floor((epoch_us(strptime(load_folder || '/01', '%Y/%m/%d'))
                   - epoch_us(min(extracted_at))) / 86400000000.0) AS INTEGER) AS max_lag_days
FROM person_landing
WHERE extracted_at < strptime(load_folder || '/01', '%Y/%m/%d')
GROUP BY load_folder
"""


def people_union_loads(spark: SparkSession, data_dir: str, folder_a: str = "2025/03",
                       folder_b: str = "2025/04") -> DataFrame:
    """UNION of two monthly loads (distinct person tuples) with the number of
    times each tuple occurs in their UNION ALL."""
    rows = landing(spark, data_dir)
    a = rows.where(F.col("load_folder") == folder_a).select(*PERSON_COLUMNS)
    b = rows.where(F.col("load_folder") == folder_b).select(*PERSON_COLUMNS)
    return a.unionAll(b).groupBy(*PERSON_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


PEOPLE_UNION_LOADS_SQL = """
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, count(*) AS copies
FROM (SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary
      FROM person_landing WHERE load_folder = '2025/03'
      UNION ALL
      SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary
      FROM person_landing WHERE load_folder = '2025/04') u
GROUP BY ALL
"""


def schema_drift_union(spark: SparkSession, data_dir: str,
                       email_since: str = "2025/01",
                       table: str = "people_of_all_loads") -> DataFrame:
    """Loads written before the email column existed and loads written after
    it, in one table.  The table is created from the older loads and gains the
    column when the newer ones are appended; older rows read NULL there."""
    rows = landing(spark, data_dir)
    base = PERSON_COLUMNS + ["op", "extracted_at", "load_folder"]
    older = rows.where(F.col("load_folder") < email_since).select(*base)
    newer = rows.where(F.col("load_folder") >= email_since).select(*base, "email")
    location = scratch_root(spark, "all-loads")
    catalog.append_widening(spark, table, older, location)
    catalog.append_widening(spark, table, newer, location)
    return (spark.table(table).groupBy("load_folder")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("email").alias("rows_with_email"))
            .withColumn("email_in_schema", F.col("load_folder") >= email_since))


SCHEMA_DRIFT_UNION_SQL = """
SELECT load_folder, count(*) AS rows,
       count(CASE WHEN load_folder >= '2025/01' THEN email END) AS rows_with_email,
       load_folder >= '2025/01' AS email_in_schema
FROM person_landing GROUP BY load_folder
"""


# --- snapshots and diffs ----------------------------------------------------

def snapshot_diff(spark: SparkSession, data_dir: str, old_folder: str = "2025/05",
                  new_folder: str = "2025/06") -> DataFrame:
    """Row-level changes between two monthly snapshots of people."""
    rows = landing(spark, data_dir)
    old = folder_snapshot(rows, old_folder, live_only=True)
    new = folder_snapshot(rows, new_folder, live_only=True)
    return diff_snapshots(old, new, "id", PERSON_COLUMNS)


def _diff_sql(old_sql: str, new_sql: str) -> str:
    cols = ", ".join(PERSON_COLUMNS[1:])
    differ = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PERSON_COLUMNS[1:])
    return f"""
WITH o AS ({old_sql}), n AS ({new_sql})
SELECT id, {cols}, 'insert' AS _change_type FROM n WHERE id NOT IN (SELECT id FROM o)
UNION ALL
SELECT id, {cols}, 'delete' FROM o WHERE id NOT IN (SELECT id FROM n)
UNION ALL
SELECT o.id, {', '.join('o.' + c for c in PERSON_COLUMNS[1:])}, 'update_preimage'
FROM o JOIN n ON o.id = n.id WHERE {differ}
UNION ALL
SELECT n.id, {', '.join('n.' + c for c in PERSON_COLUMNS[1:])}, 'update_postimage'
FROM o JOIN n ON o.id = n.id WHERE {differ}
"""


SNAPSHOT_DIFF_SQL = _diff_sql(_snapshot_sql("2025/05", True), _snapshot_sql("2025/06", True))


def monthly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and deleted people between each folder and the month
    before it, for every folder after the first.

    All snapshots are built in one aggregation keyed by (folder, id); each
    snapshot is paired with the next month's by shifting its folder label,
    so one full outer join compares every consecutive pair at once.
    """
    rows = landing(spark, data_dir).where(
        F.col("id").isNotNull() & (F.coalesce(F.col("op"), F.lit("insert")) != "delete"))
    snaps = latest_per_key(rows, ["load_folder", "id"], LATEST_ROW_ORDER,
                           columns=PERSON_COLUMNS[1:])
    old = snaps.withColumn("_pair", next_month_folder("load_folder")).drop("load_folder")
    new = snaps.withColumnRenamed("load_folder", "_pair")
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, (F.col("o._pair") == F.col("n._pair")) & (F.col("o.id") == F.col("n.id")),
                    "full")
    differ = F.lit(False)
    for c in PERSON_COLUMNS[1:]:
        differ = differ | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    pair = F.coalesce(F.col("n._pair"), F.col("o._pair"))
    counts = joined.groupBy(pair.alias("new_folder")).agg(
        F.count(F.when(F.col("o.id").isNull(), 1)).alias("inserts"),
        F.count(F.when(F.col("o.id").isNotNull() & F.col("n.id").isNotNull() & differ, 1))
         .alias("updates"),
        F.count(F.when(F.col("n.id").isNull(), 1)).alias("deletes"))
    folders = landing(spark, data_dir).select("load_folder").distinct()
    first = folders.agg(F.min("load_folder")).scalar()
    later = folders.where(F.col("load_folder") > first) \
        .withColumnRenamed("load_folder", "new_folder")
    return (later.join(counts, "new_folder", "left")
                 .select("new_folder",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["inserts", "updates", "deletes"]]))


MONTHLY_CHANGE_COUNTS_SQL = f"""
WITH live AS (
  SELECT * FROM person_landing
  WHERE id IS NOT NULL AND coalesce(op, 'insert') <> 'delete'),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY load_folder, id ORDER BY {_LATEST_SQL_ORDER},
           middleName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST,
           ssn DESC NULLS LAST) AS rn FROM live) s WHERE rn = 1),
folders AS (SELECT DISTINCT load_folder FROM person_landing),
pairs AS (
  SELECT load_folder AS new_folder,
         strftime(strptime(load_folder || '/01', '%Y/%m/%d') - INTERVAL 1 MONTH, '%Y/%m') AS old_folder
  FROM folders WHERE load_folder > (SELECT min(load_folder) FROM folders))
SELECT p.new_folder,
  (SELECT count(*) FROM snap n WHERE n.load_folder = p.new_folder
     AND NOT EXISTS (SELECT 1 FROM snap o WHERE o.load_folder = p.old_folder AND o.id = n.id)) AS inserts,
  (SELECT count(*) FROM snap n JOIN snap o ON o.id = n.id AND o.load_folder = p.old_folder
     WHERE n.load_folder = p.new_folder AND ({' OR '.join(f'o.{c} IS DISTINCT FROM n.{c}' for c in PERSON_COLUMNS[1:])})) AS updates,
  (SELECT count(*) FROM snap o WHERE o.load_folder = p.old_folder
     AND NOT EXISTS (SELECT 1 FROM snap n WHERE n.load_folder = p.new_folder AND o.id = n.id)) AS deletes
FROM pairs p
"""


# --- merges of one monthly batch into an older snapshot ----------------------

def upsert_batch_merge(spark: SparkSession, data_dir: str, target_folder: str = "2024/07",
                       source_folder: str = "2025/06") -> DataFrame:
    """Merge a monthly batch into a stored keyed target as the MERGE statement
    reads: matched rows are overwritten, NULL-key rows never match and are
    inserted.  The merged table replaces the target in one step; a batch that
    repeats a key is refused before anything is written."""
    rows = landing(spark, data_dir)
    table = SnapshotTable(spark, scratch_root(spark, "merged-people"))
    target = (folder_snapshot(rows, target_folder).select(*PERSON_COLUMNS)
              .withColumn("load_folder", F.lit(target_folder)))
    source = (folder_snapshot(rows, source_folder).select(*PERSON_COLUMNS)
              .unionByName(rows.where((F.col("load_folder") == source_folder)
                                      & F.col("id").isNull()).select(*PERSON_COLUMNS))
              .withColumn("load_folder", F.lit(source_folder)))
    table.publish(target)
    table.publish(merge_ops.upsert(table.read(), source, "id", matched_col="matched"))
    return table.read()


UPSERT_BATCH_MERGE_SQL = f"""
WITH t AS ({_snapshot_sql('2024/07')}),
s AS ({_snapshot_sql('2025/06')}
      UNION ALL SELECT * FROM person_landing WHERE load_folder = '2025/06' AND id IS NULL)
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary,
       '2024/07' AS load_folder, false AS matched
FROM t WHERE id NOT IN (SELECT id FROM s WHERE id IS NOT NULL)
UNION ALL
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary,
       '2025/06', id IN (SELECT id FROM t) AND id IS NOT NULL
FROM s
"""


def upsert_stamped_version(spark: SparkSession, data_dir: str, target_folder: str = "2024/07",
                           source_folder: str = "2025/06",
                           assign: tuple[str, ...] = ("firstName", "lastName", "salary"),
                           stamp: int = 12) -> DataFrame:
    """Upsert only the listed columns and stamp one version on every touched row."""
    rows = landing(spark, data_dir)
    target = (folder_snapshot(rows, target_folder).select(*PERSON_COLUMNS)
              .withColumn("end_version", F.lit(1).cast("bigint")))
    source = folder_snapshot(rows, source_folder).select(*PERSON_COLUMNS)
    return merge_ops.upsert_columns(target, source, "id", list(assign), "end_version", stamp)


UPSERT_STAMPED_VERSION_SQL = f"""
WITH t AS ({_snapshot_sql('2024/07')}), s AS ({_snapshot_sql('2025/06')})
SELECT coalesce(t.id, s.id) AS id,
       CASE WHEN s.id IS NOT NULL THEN s.firstName ELSE t.firstName END AS firstName,
       CASE WHEN t.id IS NOT NULL THEN t.middleName ELSE s.middleName END AS middleName,
       CASE WHEN s.id IS NOT NULL THEN s.lastName ELSE t.lastName END AS lastName,
       CASE WHEN t.id IS NOT NULL THEN t.gender ELSE s.gender END AS gender,
       CASE WHEN t.id IS NOT NULL THEN t.birthDate ELSE s.birthDate END AS birthDate,
       CASE WHEN t.id IS NOT NULL THEN t.ssn ELSE s.ssn END AS ssn,
       CASE WHEN s.id IS NOT NULL THEN s.salary ELSE t.salary END AS salary,
       CAST(CASE WHEN s.id IS NOT NULL THEN 12 ELSE 1 END AS BIGINT) AS end_version
FROM t FULL OUTER JOIN s ON t.id = s.id
"""


def soft_delete_merge(spark: SparkSession, data_dir: str, target_folder: str = "2024/07",
                      source_folder: str = "2025/06",
                      now: str = "2025-07-01 00:00:00") -> DataFrame:
    """Merge a batch whose 'delete' rows mark the target row deleted with an
    end date instead of removing it."""
    rows = landing(spark, data_dir)
    target = (folder_snapshot(rows, target_folder).select(*PERSON_COLUMNS)
              .withColumn("isDelete", F.lit("N"))
              .withColumn("end_date", F.lit(None).cast("timestamp_ntz"))
              .withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))
    source = folder_snapshot(rows, source_folder, extra=["op"]).select(*PERSON_COLUMNS, "op")
    return merge_ops.soft_delete_merge(target, source, "id", PERSON_COLUMNS, ts_literal(now))


SOFT_DELETE_MERGE_SQL = f"""
WITH t AS ({_snapshot_sql('2024/07')}),
s AS (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_SQL_ORDER},
             middleName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST,
             ssn DESC NULLS LAST, email DESC NULLS LAST, op DESC NULLS LAST) AS rn
      FROM person_landing WHERE load_folder = '2025/06' AND id IS NOT NULL) x WHERE rn = 1),
j AS (SELECT t.id AS tid, s.id AS sid, coalesce(s.op = 'delete', false) AS del,
             {', '.join(f't.{c} AS t_{c}, s.{c} AS s_{c}' for c in PERSON_COLUMNS[1:])}
      FROM t FULL OUTER JOIN s ON t.id = s.id)
SELECT coalesce(tid, sid) AS id,
       {', '.join(f'CASE WHEN sid IS NOT NULL AND NOT del THEN s_{c} ELSE t_{c} END AS {c}' for c in PERSON_COLUMNS[1:])},
       CASE WHEN tid IS NOT NULL AND sid IS NOT NULL AND del THEN 'Y' ELSE 'N' END AS isDelete,
       CASE WHEN tid IS NOT NULL AND sid IS NOT NULL AND del
            THEN TIMESTAMP '2025-07-01 00:00:00' END AS end_date,
       CASE WHEN tid IS NOT NULL AND sid IS NOT NULL THEN TIMESTAMP '2025-07-01 00:00:00' END AS updated_at
FROM j WHERE tid IS NOT NULL OR NOT del
"""


# --- layout of the landed rows ------------------------------------------------

def people_repartition_by_id(spark: SparkSession, data_dir: str, parts: int = 10) -> DataFrame:
    """Hash-shuffle landed people into ``parts`` partitions by id and report
    the partition each row sits in; all rows of an id share one part."""
    rows = landing(spark, data_dir).select("id", "load_folder")
    return rows.repartition(parts, "id").withColumn("part", F.spark_partition_id())


PROFILED_COLUMNS = ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary",
                    "email", "op", "extracted_at"]
_PROFILED_TEXT = ["firstName", "middleName", "lastName", "gender", "ssn", "email", "op"]


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts, distinct values and the most frequent value's
    rows for every column of every landed month, so that a broken extract is
    noticed before bronze reads it."""
    landed = read_table(spark, data_dir, "person_landing")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in PROFILED_COLUMNS])
    # Counted per value first, so a value that fills a month is one row early on.
    counted = landed.select("load_folder", F.inline(cells)).groupBy("load_folder", "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("column_name").isin(_PROFILED_TEXT) & (F.trim("value") == "")
    known = F.col("value").isNotNull()
    return counted.groupBy("load_folder", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("most_common_rows"))


LANDING_COLUMN_PROFILE_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT load_folder, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {c in _PROFILED_TEXT} AS is_text "
    "FROM person_landing" for c in PROFILED_COLUMNS) + """),
counted AS (SELECT load_folder, column_name, value, is_text, count(*) AS n FROM cells GROUP BY ALL)
SELECT load_folder, column_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (is_text AND trim(value) = ''), 0) AS BIGINT) AS blanks,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS most_common_rows
FROM counted GROUP BY load_folder, column_name
"""
