"""A table published as whole snapshots, switched atomically.

Each new state is written to a fresh folder named by the table's own counter
(``v00000001-<unique>``).  Spark writes ``_SUCCESS`` only after every file is
in place, so the current table is the newest folder carrying that marker: a
write that fails midway is never seen, and the previous snapshot stays
current.  Nothing is deleted; old snapshots are history.

With a catalog ``name``, publishing also points that external table at the
new folder, so SQL readers switch in the same single step.

With ``bucket_by=(column, n)`` every snapshot is written bucketed and sorted
on the column and read back through the catalog as a bucketed table: a merge
that joins on the column reads the stored snapshot in place and shuffles
only the incoming rows.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from sediment.sources import catalog, fs

_NAME = re.compile(r"^v(\d{8})-[0-9a-f]+$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, name: str | None = None,
                 bucket_by: tuple[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_by = bucket_by
        if name is None and bucket_by is not None:
            name = "snapshot_" + hashlib.md5(self.root.encode()).hexdigest()[:16]
        self.name = name
        self._registered: str | None = None

    def _complete(self) -> list[tuple[int, str]]:
        found = []
        for name in fs.list_names(self.spark, self.root):
            m = _NAME.match(name)
            if m:
                found.append((int(m.group(1)), name))
        found.sort(reverse=True)
        return [(n, name) for n, name in found
                if fs.has_success_marker(self.spark, f"{self.root}/{name}")]

    def current_path(self) -> str | None:
        done = self._complete()
        return f"{self.root}/{done[0][1]}" if done else None

    def counter(self) -> int:
        done = self._complete()
        return done[0][0] if done else 0

    def _register(self, path: str) -> None:
        """Point the catalog name at ``path`` (after a restart the session
        catalog is empty, so the newest complete folder is registered again)."""
        if self._registered == path and catalog.table_exists(self.spark, self.name):
            return
        location = catalog.table_location(self.spark, self.name)
        if location is None:
            schema = self.spark.read.parquet(path).schema
            catalog.create_table(self.spark, self.name, schema, path, bucket_by=self.bucket_by)
        elif location.rstrip("/") != fs.qualify(self.spark, path).rstrip("/"):
            catalog.relocate(self.spark, self.name, path)
        self._registered = path

    def read(self) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        if self.name:
            self._register(path)
            return self.spark.table(self.name)
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot; it becomes current once complete."""
        path = f"{self.root}/v{self.counter() + 1:08d}-{uuid.uuid4().hex[:12]}"
        if self.bucket_by:
            column, n = self.bucket_by
            writer_name = f"{self.name}_write_{uuid.uuid4().hex[:8]}"
            (df.write.format("parquet").bucketBy(n, column).sortBy(column)
               .option("path", path).mode("errorifexists").saveAsTable(writer_name))
            catalog.drop_table(self.spark, writer_name)
        else:
            df.write.mode("errorifexists").parquet(path)
        if self.name:
            self._register(path)
        return path

    def truncate(self) -> str | None:
        """``TRUNCATE``: publish an empty snapshot with the current schema."""
        current = self.read()
        if current is None:
            return None
        return self.publish(current.limit(0))
