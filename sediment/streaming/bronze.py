"""Landing zone to bronze: an append-only change table with lineage.

Each run drains the landing files that arrived since the last run
(Structured Streaming file source, ``availableNow`` trigger, progress kept in
the checkpoint) and commits every non-empty micro-batch as one version:

* ``bronze/_commit_version=<v>``: the rows with a key, declared columns in
  their declared types (values that do not fit kept in ``_rescued_data``),
  plus ``source_file``, ``ingestion_time``, ``_change_type`` (the row's
  ``op``, else 'insert') and ``_commit_timestamp``;
* ``quarantine/_commit_version=<v>``: rows without a key, with the reason;
* ``files/_commit_version=<v>``: the files the version read and their rows;
* ``unreadable/_commit_version=<v>`` (``unreadable/run=<time>`` for files that
  no batch gave rows of): files that are not Parquet or are damaged inside;
* ``audit/_commit_version=<v>``: one row per commit, written last;
* ``empty_reads/batch=<id>``: files read by a batch that held no row (such a
  run makes no version, but its files count as ingested).

With a ``table_name``, bronze is also an external catalog table partitioned
by version; each version's partition is registered after its audit row, so
SQL readers see committed versions only, and new columns are added to it.

The audit row is the commit record: readers see only audited versions, and a
batch that Spark replays after a failure finds its audit row (or the
completed folders) and adds nothing twice.  Nothing is ever deleted.

The landing schema is inferred from the new files before each run, saved
beside the checkpoint and only ever widened, so later columns (such as an
e-mail column added mid-year) are appended and older rows read NULL.  A file
whose column types cannot widen into it is read under its own schema and
conformed in the batch, so its rows are kept.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from sediment.functions.columns import PERSON_COLUMNS, ts_literal
from sediment.sources import catalog, fs
from sediment.sources.landing import (EXTRACT_EXTRA, MAX_FILE_AGE, PERSON_SCHEMA, SavedSchema,
                                      infer_schema_split, list_data_files, relative_path,
                                      rescue)

BRONZE_COLUMNS = PERSON_COLUMNS + ["email", "op", "extracted_at", "source_file",
                                   "ingestion_time", "_change_type", "_commit_version",
                                   "_commit_timestamp"]
QUARANTINE_COLUMNS = PERSON_COLUMNS + ["source_file", "reason", "_commit_version"]
AUDIT_COLUMNS = ["_commit_version", "commit_timestamp", "operation", "files_read",
                 "rows_written", "rows_quarantined"]


class BronzeIngest:
    """Incremental ingest of one landing root into one bronze table root."""

    def __init__(self, spark: SparkSession, landing_root: str, table_root: str,
                 checkpoint: str | None = None, key: str = "id",
                 table_name: str | None = None, files_per_batch: int | None = None):
        """``files_per_batch`` bounds a micro-batch for large backfills: a run
        then commits one version per batch instead of one for everything
        that arrived."""
        self.spark = spark
        self.table_name = table_name
        self.files_per_batch = files_per_batch
        self.landing_root = landing_root
        self.root = table_root.rstrip("/")
        self.checkpoint = checkpoint or f"{self.root}/_checkpoints/bronze"
        self.key = key
        self.schema_store = SavedSchema(spark, f"{self.checkpoint}_schema.json")
        self._run_time: str | None = None
        self._attempt = ""
        self._new_files: DataFrame | None = None
        self._new_sized: list[tuple[str, str, int]] = []
        self._footers: DataFrame | None = None
        self._files_seen = 0
        self._conflicting: list[tuple[str, str]] = []
        self._added: list[tuple[int, int]] = []
        self._zero_row_files: DataFrame | None = None

    # -- paths ---------------------------------------------------------------
    def part(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/_commit_version={version}"

    # -- reading -------------------------------------------------------------
    def audit(self) -> DataFrame | None:
        if not fs.exists(self.spark, f"{self.root}/audit"):
            return None
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/audit")

    def _committed(self, table: str) -> DataFrame | None:
        audit = self.audit()
        if audit is None or not fs.exists(self.spark, f"{self.root}/{table}"):
            return None
        rows = self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/{table}")
        # An audit row names the attempt it commits.  Rows that an attempt left
        # behind before it failed carry another name and are not read.
        keys = ["_commit_version", *[c for c in ["_attempt"] if c in audit.columns]]
        return rows.join(F.broadcast(audit.select(*keys)), keys, "left_semi").drop("_attempt")

    # -- one run ---------------------------------------------------------------
    def run(self, run_time: str | None = None) -> dict:
        """Ingest everything that arrived since the last run.  ``run_time``
        (UTC wall clock, 'YYYY-MM-DD HH:MM:SS') stamps the commit; default
        now.  Returns the versions and rows this run added."""
        spark = self.spark
        fs.guard_checkpoint(spark, self.checkpoint, f"{self.root}/audit")
        self._run_time = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        self._added, self._files_seen = [], 0
        if not fs.exists(spark, self.landing_root):
            return {"versions_added": 0, "rows_added": 0}  # nothing has landed yet
        listing = list_data_files(spark, self.landing_root)
        logged = self._logged_files()
        new_files = listing if logged is None else listing.join(
            logged, "file_path", "left_anti")
        new_files = new_files.persist(StorageLevel.MEMORY_AND_DISK)
        new_sized = [tuple(r) for r in new_files.where(F.col("size_bytes") > 0)
                     .select("path", "file_path", "size_bytes").collect()]
        readable = [path for path, _, _ in new_sized]
        self._new_sized = new_sized
        schema, conflicting = infer_schema_split(spark, self.schema_store.load(), readable)
        if readable:
            self.schema_store.save(schema)
        # Files whose column types cannot widen into the saved schema are
        # skipped by the stream's reader; the batch reads them under their own
        # schema and conforms them, so their rows are not lost.
        by_path = {path: rel for path, rel, _ in new_sized}
        self._conflicting = [(p, by_path[p]) for p in conflicting]
        self._new_files = new_files
        self._zero_row_files = new_files.where(F.col("size_bytes") == 0) \
            .select("file_path", F.lit(0).cast("bigint").alias("rows"),
                    F.lit(0).cast("bigint").alias("null_keys"))
        if schema is None or not schema.fields:
            new_files.unpersist()
            return {"versions_added": 0, "rows_added": 0}
        root_uri = fs.qualify(spark, self.landing_root)
        self._footers = footer_rows(spark, readable, root_uri) if readable else None
        reader = (spark.readStream.schema(schema)
                  .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                  .option("ignoreCorruptFiles", "true").option("maxFileAge", MAX_FILE_AGE))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = (reader.parquet(self.landing_root)
                  .withColumn("source_file",
                              relative_path(F.col("_metadata.file_path"), root_uri)))
        with fs.few_listing_tasks(spark):
            query = (stream.writeStream.foreachBatch(self._commit_batch)
                     .option("checkpointLocation", self.checkpoint)
                     .trigger(availableNow=True).start())
            query.awaitTermination()
        new_files.unpersist()
        if self._files_seen < len(new_sized):
            self._check_unread_files(spark, new_sized)
        return {"versions_added": len(self._added),
                "rows_added": int(sum(rows for _, rows in self._added))}

    def _logged_files(self) -> DataFrame | None:
        """Files already ingested: those of committed versions and, without a
        version, those read by batches that held no row."""
        parts = []
        committed = self._committed("files")
        if committed is not None:
            parts.append(committed.select("file_path", "_commit_version"))
        if fs.exists(self.spark, f"{self.root}/empty_reads"):
            parts.append(self.spark.read.parquet(f"{self.root}/empty_reads").select(
                "file_path", F.lit(None).cast("int").alias("_commit_version")))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def versions(self) -> list[int]:
        """Committed versions, read from the audit folder names (completed
        writes only) without scanning the audit rows."""
        out = []
        for name in fs.list_names(self.spark, f"{self.root}/audit"):
            if name.startswith("_commit_version=") and fs.has_success_marker(
                    self.spark, f"{self.root}/audit/{name}"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        audit = self.audit()
        committed = [] if audit is None else audit.select("_commit_version", "batch_id").collect()
        if any(r["batch_id"] == batch_id for r in committed):
            return  # replay of a committed batch
        self._attempt = uuid.uuid4().hex
        batch = self._with_conflicting(spark, batch).persist(StorageLevel.MEMORY_AND_DISK)
        key_null = F.col(self.key).isNull()
        per_file = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(key_null, 1)).alias("null_keys")) \
            .withColumnRenamed("source_file", "file_path")
        damaged: list[str] = []
        files, totals = self._batch_totals(per_file)
        if totals["short_files"]:
            # Nothing of a damaged file is kept, so its next delivery adds
            # every row once.
            damaged = self._damaged(per_file)
            names = spark.createDataFrame([(name,) for name in damaged], "file_path string")
            batch = batch.join(names, F.col("source_file") == F.col("file_path"), "left_anti")
            per_file = per_file.join(names, "file_path", "left_anti")
            files, totals = self._batch_totals(per_file)
        self._files_seen += totals["files_with_rows"] + len(damaged)
        file_count = totals["files"]
        unreadable = None
        if damaged or (self.files_per_batch is None
                       and totals["files_with_rows"] < len(self._new_sized)):
            # Some new file with bytes gave no row: find out whether it is
            # Parquet at all.
            unreadable = self._unreadable(spark, damaged)
        if unreadable is not None:
            found = unreadable.select(
                "file_path", F.lit(0).cast("bigint").alias("rows"),
                F.lit(0).cast("bigint").alias("null_keys"))
            files = files.unionByName(found)
            file_count += found.count()
        if totals["rows"] == 0:
            # A batch that reads no row makes no version; its files still
            # count as ingested, so a later version does not claim them.
            if file_count > 0:
                self._write_once(files.select("file_path").coalesce(1),
                                 f"{self.root}/empty_reads/batch={batch_id}")
            batch.unpersist()
            self._new_files, self._new_sized, self._zero_row_files = None, [], None
            self._conflicting = []
            return
        version = max([r["_commit_version"] for r in committed], default=0) + 1
        stamp = ts_literal(self._run_time)
        cols = set(batch.columns)
        extra = [c for c in ["email", "op", "extracted_at"] if c in cols]
        change_type = F.coalesce(F.col("op"), F.lit("insert")) if "op" in cols else F.lit("insert")
        # Declared columns are stored with their declared types whatever type
        # a file carried (a widened or drifted column); a value that does not
        # fit is kept as text in _rescued_data.  Other columns pass through.
        declared = StructType(PERSON_SCHEMA.fields + [f for f in EXTRACT_EXTRA.fields
                                                      if f.name in extra])
        others = [c for c in batch.columns
                  if c not in declared.fieldNames() and c != "_rescued_data"]
        conformed = rescue(batch.where(~key_null), declared, keep=others)
        rows = conformed.select(
            *PERSON_COLUMNS, *extra, *[c for c in others if c != "source_file"], "source_file",
            stamp.alias("ingestion_time"), change_type.alias("_change_type"),
            stamp.alias("_commit_timestamp"), "_rescued_data")
        self._write_part(rows, "bronze", version)
        quarantined = rescue(batch.where(key_null), declared, keep=others).select(
            *PERSON_COLUMNS, "source_file", F.lit("null_id").alias("reason"), "_rescued_data")
        self._write_part(quarantined, "quarantine", version)
        self._write_part(files.coalesce(1), "files", version)
        if unreadable is not None:
            self._write_part(unreadable, "unreadable", version)
        audit_row = spark.range(1).select(
            stamp.alias("commit_timestamp"), F.lit("STREAMING UPDATE").alias("operation"),
            F.lit(file_count).cast("bigint").alias("files_read"),
            F.lit(totals["rows"] - totals["null_keys"]).cast("bigint").alias("rows_written"),
            F.lit(totals["null_keys"]).cast("bigint").alias("rows_quarantined"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        self._write_part(audit_row.coalesce(1), "audit", version)
        self._added.append((version, int(totals["rows"] - totals["null_keys"])))
        if self.table_name:
            # The catalog shows a version only after its audit row exists.
            table_schema = StructType(rows.schema.fields + [StructField("_commit_version", LongType())])
            catalog.ensure_table(spark, self.table_name, table_schema, f"{self.root}/bronze",
                                 partition_by=["_commit_version"])
            catalog.add_partition(spark, self.table_name, "_commit_version", version)
        batch.unpersist()
        # Zero-row, unreadable and set-aside files of a run belong to its
        # first version.
        self._new_files = None
        self._new_sized = []
        self._zero_row_files = None
        self._conflicting = []

    def _check_unread_files(self, spark: SparkSession,
                            new_sized: list[tuple[str, str, int]]) -> None:
        """After a run: new files with bytes that no batch logged although they
        are not Parquet or their footer counts rows are listed
        (``unreadable/run=<time>``) and marked read, so later runs skip them."""
        sized = spark.createDataFrame(new_sized, "path string, file_path string, size_bytes bigint")
        logged = self._logged_files()
        rest = sized if logged is None else sized.join(logged, "file_path", "left_anti")
        rest = [tuple(r) for r in rest.select("path", "file_path", "size_bytes").collect()]
        if rest:
            self._new_sized = rest
            counted = self._footers.where(F.col("footer_rows") > 0).select("file_path").join(
                spark.createDataFrame(rest, sized.schema).select("file_path"), "file_path")
            found = self._unreadable(spark, [r.file_path for r in counted.collect()])
            if found is not None:
                stamp = self._run_time.replace(" ", "T").replace(":", "")
                self._write_once(found, f"{self.root}/unreadable/run={stamp}")
                self._write_once(found.select("file_path"), f"{self.root}/empty_reads/run={stamp}")
        self._new_sized, self._footers = [], None

    def _batch_totals(self, per_file: DataFrame) -> tuple[DataFrame, Row]:
        """The files a batch accounts for, and their totals; ``short_files``
        gave fewer rows than their footers count."""
        files = per_file if self._zero_row_files is None else per_file.unionByName(self._zero_row_files)
        counted = files.withColumn("footer_rows", F.lit(0)) if self._footers is None \
            else files.join(self._footers, "file_path", "left")
        return files, counted.agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("rows") > 0, 1)).alias("files_with_rows"),
            F.count(F.when(F.col("rows") < F.col("footer_rows"), 1)).alias("short_files"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_keys")).first()

    def _damaged(self, per_file: DataFrame) -> list[str]:
        """Files of a batch that gave fewer rows than their footer counts: the
        reader leaves a file at its first damaged part."""
        short = per_file.join(self._footers, "file_path").where(F.col("rows") < F.col("footer_rows"))
        return [r.file_path for r in short.select("file_path").collect()]

    def _with_conflicting(self, spark: SparkSession, batch: DataFrame) -> DataFrame:
        """Add the rows of set-aside files, each read under its own schema and
        conformed to the batch's column types (values that do not fit go to
        ``_rescued_data``)."""
        if not self._conflicting:
            return batch
        target = StructType([f for f in batch.schema.fields if f.name != "source_file"])
        out = batch
        for path, rel in self._conflicting:
            own = spark.read.option("ignoreCorruptFiles", "true").parquet(path)
            conformed = rescue(own, target).withColumn("source_file", F.lit(rel))
            out = out.unionByName(conformed, allowMissingColumns=True)
        return out

    def _unreadable(self, spark: SparkSession, damaged: list[str]) -> DataFrame | None:
        """The ``damaged`` files and the new files without a Parquet footer."""
        if not self._new_sized and not damaged:
            return None
        sized = spark.createDataFrame(self._new_sized, "path string, file_path string, size_bytes bigint")
        broken = F.col("file_path").isin(damaged)
        found = (sized.join(self._footers, "file_path", "left")
                 .where(F.col("footer_rows").isNull() | broken)
                 .select("file_path", "size_bytes",
                         F.when(broken, "damaged").otherwise("not_parquet").alias("reason")))
        return None if found.isEmpty() else found

    def _write_part(self, df: DataFrame, table: str, version: int) -> None:
        """Write a table's rows of one version under this attempt's name.  An
        earlier attempt that failed may have left files in the same folder; the
        audit row decides which attempt counts."""
        df.withColumn("_attempt", F.lit(self._attempt)).write.mode("append") \
            .parquet(self.part(table, version))

    def _write_once(self, df: DataFrame, path: str) -> None:
        """Write a list of files that made no version, unless it is complete
        already.  Listing a file twice does no harm."""
        if fs.has_success_marker(self.spark, path):
            return
        df.write.mode("append").parquet(path)

    # -- public tables -------------------------------------------------------------
    def bronze(self) -> DataFrame:
        """Committed bronze rows, widest schema, older rows NULL in newer columns."""
        rows = self._committed("bronze")
        if rows is None:
            return _empty(self.spark, BRONZE_COLUMNS)
        for c in ["email", "op", "extracted_at"]:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(
                    "timestamp_ntz" if c == "extracted_at" else "string"))
        return rows.select(*BRONZE_COLUMNS).withColumn(
            "_commit_version", F.col("_commit_version").cast("bigint"))

    def quarantine(self) -> DataFrame:
        rows = self._committed("quarantine")
        if rows is None:
            return _empty(self.spark, QUARANTINE_COLUMNS)
        return rows.select(*QUARANTINE_COLUMNS).withColumn(
            "_commit_version", F.col("_commit_version").cast("bigint"))

    def audit_log(self) -> DataFrame:
        audit = self.audit()
        if audit is None:
            return _empty(self.spark, AUDIT_COLUMNS)
        return audit.select(F.col("_commit_version").cast("bigint"),
                            *AUDIT_COLUMNS[1:])

    def file_report(self) -> DataFrame:
        """Per ingested file: the version that read it (NULL for a run without
        rows), the rows and distinct keys in bronze and the rows set aside."""
        logged = self._logged_files()
        if logged is None:
            return self.spark.range(0).select(
                F.lit("").alias("source_file"),
                *[F.col("id").alias(c) for c in ["_commit_version", "rows_written", "distinct_ids",
                                                 "rows_quarantined"]])
        written = self.bronze().groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_written"), F.countDistinct(self.key).alias("distinct_ids"))
        aside = self.quarantine().groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ["rows_written", "distinct_ids", "rows_quarantined"]]
        return (logged.groupBy(F.col("file_path").alias("source_file"))
                .agg(F.max("_commit_version").cast("bigint").alias("_commit_version"))
                .join(written, "source_file", "left").join(aside, "source_file", "left")
                .select("source_file", "_commit_version", *counts))

    def table_schema(self) -> StructType:
        """Schema of the bronze change table as a stream reads it: the saved
        landing schema plus lineage and commit columns (version as BIGINT)."""
        landing = self.schema_store.load() or StructType([])
        declared = {f.name: f for f in PERSON_SCHEMA.fields + EXTRACT_EXTRA.fields}
        landing = StructType([declared.get(f.name, f) for f in landing.fields])
        lineage = StructType([
            StructField("source_file", StringType()),
            StructField("ingestion_time", TimestampNTZType()),
            StructField("_change_type", StringType()),
            StructField("_commit_timestamp", TimestampNTZType()),
            StructField("_commit_version", LongType())])
        return StructType(landing.fields + lineage.fields)

    def latest_commit_time(self) -> DataFrame:
        """The start point a downstream stream reads from: the newest commit."""
        return self.audit_log().agg(F.max("commit_timestamp").alias("latest_commit_time"),
                                    F.max("_commit_version").alias("latest_version"))


def footer_rows(spark: SparkSession, paths: list[str], root_uri: str) -> DataFrame:
    """Rows of each file by its footer; no column is read.  Files that are not
    Parquet are left out."""
    with fs.few_listing_tasks(spark):
        files = spark.read.schema("id bigint").option("ignoreCorruptFiles", "true").parquet(*paths)
    return (files.groupBy(relative_path(F.col("_metadata.file_path"), root_uri).alias("file_path"))
            .agg(F.count(F.lit(1)).alias("footer_rows")))


_TYPES = {"id": "bigint", "salary": "int", "birthDate": "timestamp_ntz",
          "extracted_at": "timestamp_ntz", "ingestion_time": "timestamp_ntz",
          "_commit_timestamp": "timestamp_ntz", "commit_timestamp": "timestamp_ntz",
          "_commit_version": "bigint", "files_read": "bigint", "rows_written": "bigint",
          "rows_quarantined": "bigint"}


def _empty(spark: SparkSession, columns: list[str]) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(_TYPES.get(c, "string")).alias(c)
                                   for c in columns])
