"""The landing zone: monthly folders of Parquet files under one root.

Folders are plain ``YYYY/MM`` paths, not ``key=value`` partitions, so reads
are recursive and no column is derived from folder names.  Only Parquet data
files count: names ending ``.parquet`` that do not start with ``_`` or ``.``
(markers, checksums and stray files are skipped).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from sediment.functions.columns import is_data_file, utc_wall_clock
from sediment.sources import fs

# The declared schema of the people extract, in export order.
PERSON_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("firstName", StringType()),
    StructField("middleName", StringType()),
    StructField("lastName", StringType()),
    StructField("gender", StringType()),
    StructField("birthDate", TimestampNTZType()),
    StructField("ssn", StringType()),
    StructField("salary", IntegerType()),
])

# Columns the extract gained over time, in the order they were added.
EXTRACT_EXTRA = StructType([
    StructField("email", StringType()),
    StructField("op", StringType()),
    StructField("extracted_at", TimestampNTZType()),
])

# A file stream ignores files older than this relative to the newest file it
# has seen; landed files may keep old modification times, so keep it wide.
MAX_FILE_AGE = "36500d"


def relative_path(path: Column, root_uri: str) -> Column:
    """Path of a file relative to the landing root (no scheme, no root)."""
    prefix = root_uri.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)) \
        .otherwise(path)


def normalize_uri(path: Column) -> Column:
    """One spelling for local file URIs: the file index reports 'file:///x'
    where scans report 'file:/x'."""
    return F.regexp_replace(path, r"^file:///", "file:/")


def month_folder(rel_path: Column) -> Column:
    """The ``YYYY/MM`` folder holding a file, or NULL outside a month folder."""
    folder = F.regexp_extract(rel_path, r"(^|/)(\d{4}/\d{2})/[^/]+$", 2)
    return F.when(folder == "", F.lit(None)).otherwise(folder)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every visible file under ``root`` (recursively) with size and
    modification time, contents never read.  Sizes and times come from a
    distributed metadata scan; that scan drops zero-length files, so the
    file index's path list (which keeps them) supplies those, with size 0."""
    if not fs.exists(spark, root):
        return spark.createDataFrame([], "path string, file_path string, size_bytes bigint, "
                                         "modified_at timestamp_ntz")
    root_uri = fs.qualify(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    sized = reader.select("path", "length", "modificationTime")
    every = spark.createDataFrame([(p,) for p in reader.inputFiles()], "path string") \
        .select(normalize_uri(F.col("path")).alias("path"))
    empty = every.join(sized.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("length"),
        F.lit(None).cast("timestamp").alias("modificationTime"))
    listed = sized.unionByName(empty)
    return listed.select(
        F.col("path"),
        relative_path(F.col("path"), root_uri).alias("file_path"),
        F.col("length").alias("size_bytes"),
        utc_wall_clock("modificationTime").alias("modified_at"))


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Parquet data files under ``root``, with their month folder."""
    files = list_files(spark, root).where(is_data_file("file_path"))
    return files.withColumn("load_folder", month_folder(F.col("file_path")))


def read_landing(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Batch read of every Parquet data file under ``root`` with lineage:
    ``source_file`` (relative path) and ``arrived_at`` (file modification
    time).  Unreadable files are skipped, not fatal."""
    root_uri = fs.qualify(spark, root)
    return (spark.read.schema(schema)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .option("ignoreCorruptFiles", "true").parquet(root)
            .select("*", relative_path(F.col("_metadata.file_path"), root_uri).alias("source_file"),
                    utc_wall_clock("_metadata.file_modification_time").alias("arrived_at")))


# --- schema inference, saved beside the checkpoint ----------------------------

def infer_schema(spark: SparkSession, paths: list[str]) -> StructType | None:
    """Merged schema of the given Parquet files (footers only).  Spark's own
    merge refuses a column that is INT in one file and BIGINT in another;
    then each file's footer is read and the schemas are merged with
    widening, as ``merge_schemas`` does."""
    if not paths:
        return None
    try:
        with fs.few_listing_tasks(spark):
            return (spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
                    .parquet(*paths).schema)
    except Exception as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    merged = None
    for path in paths:
        merged = merge_schemas(merged, spark.read.option("ignoreCorruptFiles", "true")
                               .parquet(path).schema)
    return merged


def infer_schema_split(spark: SparkSession, saved: StructType | None,
                       paths: list[str]) -> tuple[StructType | None, list[str]]:
    """Merge the schemas of new files into ``saved``, setting aside files
    whose column types cannot widen into it.  Returns the merged schema and
    the set-aside paths (read later under their own schema).  The common
    case is one distributed footer read; files are inspected one by one only
    when that merge fails."""
    if not paths:
        return saved, []
    try:
        return merge_schemas(saved, infer_schema(spark, paths)), []
    except TypeError:
        pass
    merged, conflicting = saved, []
    for path in paths:
        seen = spark.read.option("ignoreCorruptFiles", "true").parquet(path).schema
        try:
            merged = merge_schemas(merged, seen)
        except TypeError:
            conflicting.append(path)
    return merged, conflicting


_WIDENING = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"),
             ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
             ("float", "double"), ("timestamp_ntz", "timestamp")}


def _wider(a: DataType, b: DataType) -> DataType:
    sa, sb = a.simpleString(), b.simpleString()
    if sa == sb or (sb, sa) in _WIDENING:
        return a
    if (sa, sb) in _WIDENING:
        return b
    raise TypeError(f"cannot widen {sa} to {sb}")


def merge_schemas(saved: StructType | None, seen: StructType | None) -> StructType:
    """Saved fields keep their order and widen if needed; new fields are
    appended.  No field is dropped and no type narrows.  Names match
    case-insensitively, as Spark resolves them."""
    if saved is None:
        return seen if seen is not None else StructType([])
    if seen is None:
        return saved
    by_name = {f.name.lower(): f for f in seen.fields}
    fields = []
    for f in saved.fields:
        other = by_name.pop(f.name.lower(), None)
        fields.append(StructField(f.name, _wider(f.dataType, other.dataType) if other else f.dataType))
    for f in seen.fields:
        if f.name.lower() in by_name:
            fields.append(StructField(f.name, f.dataType))
    return StructType(fields)


class SavedSchema:
    """A schema stored as JSON in a file (beside a stream's checkpoint) and
    widened as new files bring new columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def load(self) -> StructType | None:
        text = fs.read_text(self.spark, self.path)
        return StructType.fromJson(json.loads(text)) if text else None

    def save(self, schema: StructType) -> None:
        fs.write_text(self.spark, self.path, schema.json())

    def update(self, seen: StructType | None) -> StructType:
        merged = merge_schemas(self.load(), seen)
        self.save(merged)
        return merged


# --- CSV extracts ---------------------------------------------------------------

def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   multi_line: bool = False) -> DataFrame:
    """Headered CSV under a declared schema.  Columns bind by position (the
    header names are ignored), a value that does not parse becomes NULL, and
    empty text reads as NULL.  Spaces, case and Unicode are kept, quotes inside
    a value are doubled, and a backslash is an ordinary character.

    With ``multi_line`` values may hold line breaks; each file is then read
    whole by one task."""
    df = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
          .option("enforceSchema", "true").option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false").option("multiLine", multi_line)
          .option("quote", '"').option("escape", '"')
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .option("encoding", "UTF-8").csv(path))
    return df.select(*[
        (F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
         if f.dataType.simpleString() == "string" else F.col(f.name))
        for f in schema.fields])


_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def read_csv_with_misfits(spark: SparkSession, path: str, schema: StructType,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Headered CSV under a declared schema, with the raw text of what does not
    fit it.

    Every data line gives a row.  Whole numbers and timestamps
    (``YYYY-MM-DD HH:MM:SS``, fractions allowed) that are written otherwise or
    lie outside their type are NULL, and ``misfits`` lists their
    ``column_name`` and ``raw_text`` as the file has it.  Empty fields are NULL
    and no misfits.  ``keep`` names partition folders to keep as text columns.
    """
    names = [*schema.fieldNames(), *keep]
    raw = read_csv_typed(spark, path, StructType([StructField(n, StringType()) for n in names]))
    values, misfits = [], []
    for field in schema.fields:
        text, kind = F.col(field.name), field.dataType.simpleString()
        if kind == "string":
            values.append(text)
            continue
        form = _DATE_TIME if kind.startswith("timestamp") else _WHOLE_NUMBER
        value = F.when(text.rlike(form), text.try_cast(field.dataType))
        values.append(value.alias(field.name))
        misfits.append(F.when(text.isNotNull() & value.isNull(),
                              F.struct(F.lit(field.name).alias("column_name"), text.alias("raw_text"))))
    found = F.filter(F.array(*misfits), lambda m: m.isNotNull()) if misfits else F.array()
    return raw.select(*values, *keep, found.alias("misfits"))


def land_with_misfits(spark: SparkSession, csv_root: str, out_root: str, schema: StructType,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Land CSV extracts as Parquet in ``rows`` under ``out_root``, and return
    the misfits recorded beside them: one row for each, with the line's first
    column and the ``keep`` columns."""
    read_csv_with_misfits(spark, csv_root, schema, keep).write.parquet(f"{out_root}/rows")
    landed = spark.read.parquet(f"{out_root}/rows")
    landed.select(*keep, schema.fieldNames()[0], F.inline("misfits")).write.parquet(f"{out_root}/misfits")
    return spark.read.parquet(f"{out_root}/misfits")


def land_extract(spark: SparkSession, csv_path: str, out_folder: str, parts: int,
                 schema: StructType) -> DataFrame:
    """Convert one CSV extract into exactly ``parts`` Parquet files in
    ``out_folder``, replacing what the folder held.  Returns one row: rows
    and files written, read back from the folder."""
    read_csv_typed(spark, csv_path, schema).repartition(parts) \
        .write.mode("overwrite").parquet(out_folder)
    written = spark.read.parquet(out_folder)
    return written.agg(F.count(F.lit(1)).alias("rows_written"),
                       F.countDistinct("_metadata.file_path").alias("files_written"))


# --- rescue of values that do not fit -------------------------------------------

def rescue(df: DataFrame, declared: StructType, rescued_col: str = "_rescued_data",
           keep: list[str] | None = None) -> DataFrame:
    """Conform rows to ``declared``: each declared column is cast with
    ``try_cast``; a non-NULL value that fails the cast, and every column
    outside the declared schema, is kept as raw text in a JSON object
    (column name to text) in ``rescued_col``, NULL for a clean row.
    ``keep`` columns pass through untouched (lineage).  Entries already in
    ``rescued_col`` are kept."""
    keep = [c for c in (keep or []) if c != rescued_col]
    present = {c.lower(): c for c in df.columns if c != rescued_col}
    cols, rescued = [], []
    for field in declared.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        cast = F.col(src).try_cast(field.dataType) if df.schema[src].dataType != field.dataType \
            else F.col(src)
        cols.append(cast.alias(field.name))
        if df.schema[src].dataType != field.dataType:
            failed = F.col(src).isNotNull() & cast.isNull()
            rescued.append((field.name, F.when(failed, F.col(src).cast("string"))))
    declared_names = {f.name.lower() for f in declared.fields} | {k.lower() for k in keep}
    for c in df.columns:
        if c != rescued_col and c.lower() not in declared_names:
            rescued.append((c, F.col(c).cast("string")))
    entries = F.create_map().cast("map<string,string>")
    if rescued:
        built = F.map_from_arrays(F.array(*[F.lit(name) for name, _ in rescued]),
                                  F.array(*[value for _, value in rescued]))
        entries = F.map_filter(built, lambda k, v: v.isNotNull())
    if rescued_col in df.columns:
        earlier = F.coalesce(F.from_json(F.col(rescued_col), "map<string,string>"),
                             F.create_map().cast("map<string,string>"))
        fresh = F.map_filter(entries, lambda k, v: ~F.array_contains(F.map_keys(earlier), k))
        entries = F.map_concat(earlier, fresh)
    blob = F.when(F.size(entries) > 0, F.to_json(entries))
    return df.select(*cols, blob.alias(rescued_col), *keep)
