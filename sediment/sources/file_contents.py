"""Parquet files given as rows of a table: path and whole content.

Every file is decoded by itself, so the column types of one file never change
what is read from another, and a damaged file neither stops the job nor loses
rows unseen.  A task holds one batch of file contents and one decoded batch of
rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROWS_PER_BATCH = 10_000


def _batches(content: bytes) -> Iterator[pa.RecordBatch]:
    if content:  # a file of zero bytes holds no rows
        yield from pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True) \
            .iter_batches(ROWS_PER_BATCH)


def _decodes(content: bytes) -> bool:
    try:
        for _ in _batches(content):
            pass
    except (pa.ArrowException, OSError):
        return False
    return True


def with_readable(files: DataFrame) -> DataFrame:
    """``files`` (``file_path``, ``content`` and others) without the contents,
    with ``size_bytes`` and ``readable``: whether every part of the file can be
    decoded."""
    kept = [c for c in files.columns if c != "content"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            sizes = [len(c.as_buffer()) for c in contents]
            readable = [_decodes(c.as_buffer()) for c in contents]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sizes, pa.int64()), pa.array(readable)],
                names=[*kept, "size_bytes", "readable"])

    schema = StructType([files.schema[c] for c in kept]).add("size_bytes", "long").add("readable", "boolean")
    return files.mapInArrow(check, schema)


def read_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Rows of the files that can be decoded whole, columns matched by name.

    A column stored as another type than ``schema`` gives is NULL, with its
    text in the field of that name in ``stored_text``.  ``lacks`` names the
    columns that the file does not have.
    """
    names = schema.fieldNames()
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def convert(path: str, rows: pa.RecordBatch) -> pa.RecordBatch:
        n, values, texts = rows.num_rows, [], []
        for name, wanted in zip(names, types):
            stored = rows.column(name) if name in rows.schema.names else pa.nulls(n, wanted)
            same = stored.type == wanted or pa.types.is_string(wanted) or (
                pa.types.is_timestamp(wanted) and pa.types.is_timestamp(stored.type))
            values.append(stored.cast(wanted) if same else pa.nulls(n, wanted))
            texts.append(pa.nulls(n, pa.string()) if same else stored.cast(pa.string()))
        lacks = [name for name in names if name not in rows.schema.names]
        return pa.RecordBatch.from_arrays(
            [*values, pa.StructArray.from_arrays(texts, names=names),
             pa.array([lacks] * n, pa.list_(pa.string())), pa.array([path] * n, pa.string())],
            names=[*names, "stored_text", "lacks", "file_path"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("file_path"), batch.column("content")):
                if _decodes(content.as_buffer()):
                    for rows in _batches(content.as_buffer()):
                        yield convert(path.as_py(), rows)

    text = StructType([StructField(name, StringType()) for name in names])
    return files.select("file_path", "content").mapInArrow(
        decode, StructType([*schema.fields, StructField("stored_text", text)])
        .add("lacks", ArrayType(StringType())).add("file_path", "string"))


# The text forms that denote a value of each type.
TEXT_FORMS = {"int": r"^[+-]?[0-9]+$", "bigint": r"^[+-]?[0-9]+$",
              "timestamp_ntz": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"}


def from_text(text: Column, type_name: str) -> Column:
    """The value that ``text`` denotes, else NULL."""
    form = TEXT_FORMS.get(type_name)
    value = text.try_cast(type_name)
    return value if form is None else F.when(text.rlike(form), value)


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Result of ``read_rows`` with text turned into values where it denotes
    one; ``_rescued_data`` keeps all other text as a JSON object of column name
    to text, NULL where every value fits."""
    values, misfits = [], []
    for field in schema.fields:
        text = F.col("stored_text")[field.name]
        value = from_text(text, field.dataType.simpleString())
        values.append(F.coalesce(F.col(field.name), value).alias(field.name))
        misfits.append(F.when(value.isNull(), text).alias(field.name))
    misfit = F.coalesce(*misfits).isNotNull()
    return rows.select(*values, F.when(misfit, F.to_json(F.struct(*misfits))).alias("_rescued_data"),
                       "lacks", F.col("file_path").alias("source_file"))
