"""Small file-system calls through Hadoop's FileSystem API.

Going through the JVM keeps them valid on any store Spark can read (local
disk, HDFS, object stores).  They move metadata only: names, sizes, markers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Spark looks up the files of a long path list with one task each.  Reads
    made and streams run in this block share them among a few tasks per core."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: write a uniquely named sibling, then rename it
    over the target in one step, so readers see the old or the new text."""
    import uuid
    fs, hpath = _fs_and_path(spark, path)
    sc = spark.sparkContext
    jvm = sc._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(sc._jsc.hadoopConfiguration())
    rename_opt = jvm.org.apache.hadoop.fs.Options.Rename
    opts = sc._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    ctx.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), opts)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` as Spark reports it in file metadata."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (its _SUCCESS marker)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


class CheckpointMismatch(RuntimeError):
    """Output written under batch ids exists, but the stream's checkpoint is
    new, so batch ids would start again at 0."""


def guard_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Refuse to pair a fresh checkpoint with output keyed by batch id: the
    restarted ids would be taken for replays and new data skipped."""
    if exists(spark, output) and not exists(spark, checkpoint.rstrip("/") + "/offsets"):
        raise CheckpointMismatch(
            f"{output} holds earlier batches but checkpoint {checkpoint} is new; "
            "resume with the original checkpoint or write to a new location")
