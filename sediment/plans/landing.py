"""Jobs over the landing zone's file listing (``landing_files``) and the rows
those files hold (``person_landing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.columns import is_data_file
from sediment.sources.tables import read_table


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed Parquet data file with its size and row count (0 for an
    empty file).  Markers, hidden and stray files are left out.  Rows are
    counted per file before the join, so the join sees one row per file."""
    files = listing(spark, data_dir).where(is_data_file("file_path"))
    counts = read_table(spark, data_dir, "person_landing").groupBy("file_path") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    return (files.join(counts, "file_path", "left")
                 .select("file_path", "load_folder", "size_bytes",
                         F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
                         .alias("row_count")))


_DATA_FILE_SQL = ("regexp_extract(file_path, '[^/]*$') LIKE '%.parquet' "
                  "AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_') "
                  "AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')")

LANDING_FILE_AUDIT_SQL = f"""
SELECT f.file_path, f.load_folder, f.size_bytes, count(p.file_path) AS row_count
FROM landing_files f LEFT JOIN person_landing p ON p.file_path = f.file_path
WHERE {_DATA_FILE_SQL.replace('file_path', 'f.file_path')}
GROUP BY f.file_path, f.load_folder, f.size_bytes
"""


def landing_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month folder yields when the tree is read recursively with
    only Parquet data files kept: data files, rows, and skipped files."""
    files = listing(spark, data_dir).where(F.col("load_folder").isNotNull()) \
        .withColumn("_data", is_data_file("file_path"))
    per_folder = files.groupBy("load_folder").agg(
        F.count(F.when(F.col("_data"), 1)).alias("files"),
        F.count(F.when(~F.col("_data"), 1)).alias("skipped_files"))
    data_paths = files.where(F.col("_data")).select("file_path")
    rows = (read_table(spark, data_dir, "person_landing").select("file_path", "load_folder")
            .join(data_paths, "file_path", "left_semi")
            .groupBy("load_folder").agg(F.count(F.lit(1)).alias("rows")))
    return (per_folder.where(F.col("files") > 0).join(rows, "load_folder", "left")
            .select("load_folder", "files",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "skipped_files"))


LANDING_GLOB_SCAN_SQL = f"""
WITH f AS (SELECT *, ({_DATA_FILE_SQL}) AS is_data FROM landing_files WHERE load_folder IS NOT NULL),
per AS (SELECT load_folder, count(*) FILTER (WHERE is_data) AS files,
               count(*) FILTER (WHERE NOT is_data) AS skipped_files FROM f GROUP BY load_folder),
r AS (SELECT f.load_folder, count(*) AS rows FROM person_landing p
      JOIN f ON p.file_path = f.file_path AND f.is_data GROUP BY f.load_folder)
SELECT per.load_folder, per.files, coalesce(r.rows, 0) AS rows, per.skipped_files
FROM per LEFT JOIN r USING (load_folder) WHERE per.files > 0
"""


def relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files that hold the same records as a file that arrived earlier,
    with that file, so that a folder landed twice is noticed.

    Each file gets a signature that does not depend on row order or repeats:
    the number of its distinct records and the sums of the four parts of
    their SHA-256 digests.
    """
    people = read_table(spark, data_dir, "person_landing")
    files = listing(spark, data_dir).where(is_data_file("file_path")) \
        .select("file_path", "arrived_at")
    fields = [c for c in people.columns if c not in ("load_folder", "file_path")]
    # As text, times keep their microseconds; JSON would cut them.
    record = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields])), 256)
    copies = people.groupBy("file_path", record.alias("record")) \
        .agg(F.count(F.lit(1)).alias("copies"))
    parts = [F.sum(F.conv(F.substring("record", start, 16), 16, 10).cast("decimal(20,0)"))
             for start in (1, 17, 33, 49)]
    signed = (copies.groupBy("file_path")
              .agg(F.sum("copies").alias("rows"),
                   F.struct(F.count(F.lit(1)), *parts).alias("signature"))
              .join(files, "file_path"))
    first = signed.groupBy("signature").agg(
        F.min(F.struct("arrived_at", "file_path")).alias("first"))
    return (signed.join(first, "signature").where(F.col("file_path") != F.col("first.file_path"))
            .select("file_path", F.col("first.file_path").alias("first_file"),
                    F.col("first.arrived_at").alias("first_arrived_at"), "rows"))


RELANDED_FILES_SQL = f"""
WITH held AS (
  SELECT file_path, count(*) AS rows, list_sort(list(DISTINCT to_json(
           {{'a': id, 'b': firstName, 'c': middleName, 'd': lastName, 'e': gender, 'f': birthDate,
            'g': ssn, 'h': salary, 'i': email, 'j': op, 'k': extracted_at}})::VARCHAR)) AS records
  FROM person_landing GROUP BY file_path),
ranked AS (
  SELECT file_path, rows, arrived_at,
         first_value(file_path) OVER same AS first_file,
         first_value(arrived_at) OVER same AS first_arrived_at
  FROM held JOIN landing_files USING (file_path) WHERE {_DATA_FILE_SQL}
  WINDOW same AS (PARTITION BY records ORDER BY arrived_at, file_path))
SELECT file_path, first_file, first_arrived_at, rows FROM ranked WHERE file_path <> first_file
"""
