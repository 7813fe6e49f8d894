"""A copy of a table laid out for exact lookups by any one of several columns.

One sort order serves one column.  Here each lookup column is hashed into a few
cells, and rows are stored in one folder for every combination of cells, which
is a grid with one axis per column.  A lookup by one column reads only the
folders of its cell, whatever the other columns hold.  Inside the files, Parquet
Bloom filters skip row groups that cannot hold the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cell(value: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(cells)).cast("int")


def write_lookup_copy(df: DataFrame, path: str, keys: dict[str, Column], cells: int = 8,
                      files_per_folder: int = 1) -> DataFrame:
    """Write all rows of ``df`` to ``path`` with a column ``<name>_key`` for each
    entry of ``keys``, the form in which its values are compared.  Returns the
    stored copy.

    Rows without a value are never looked up by it; they are spread over its
    cells, so a column that is mostly NULL makes no large folder.
    """
    anywhere = F.xxhash64(*df.columns)
    keyed = df.withColumns({f"{name}_key": F.nullif(value, F.lit("")) for name, value in keys.items()})
    placed = keyed.withColumns({
        f"{name}_cell": F.coalesce(F.when(F.col(f"{name}_key").isNotNull(), _cell(F.col(f"{name}_key"), cells)),
                                   _cell(anywhere + k, cells)) for k, name in enumerate(keys)})
    folders = [f"{name}_cell" for name in keys]
    writer = placed.repartition(*folders, F.pmod(anywhere, F.lit(files_per_folder))) \
        .sortWithinPartitions(*folders, *[f"{name}_key" for name in keys]).write.partitionBy(*folders)
    for name in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}_key", "true")
    writer.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def look_up(copy: DataFrame, name: str, requests: DataFrame, cells: int = 8) -> DataFrame:
    """Every stored row whose ``name`` has a value in the ``value`` column of
    ``requests``, with that ``value``.  Equal requests count once.

    The cells of the requests, at most ``cells`` numbers, are found first, so only
    their folders are read.
    """
    wanted = requests.select("value").where(F.col("value").isNotNull()).distinct()
    hit = [r[0] for r in wanted.select(_cell(F.col("value"), cells)).distinct().collect()]
    own = [c for c in copy.columns if not c.endswith(("_key", "_cell"))]
    return copy.where(F.col(f"{name}_cell").isin(hit)) \
        .join(wanted, F.col(f"{name}_key") == F.col("value")).select("value", *own)


def look_up_all(copy: DataFrame, requests: dict[str, DataFrame], cells: int = 8) -> DataFrame:
    """``look_up`` for several columns, with the column's name in ``looked_up_by``
    and the value in ``looked_up``.  A row found by two columns appears twice."""
    found = [look_up(copy, name, values, cells).withColumnRenamed("value", "looked_up")
             .select(F.lit(name).alias("looked_up_by"), "*") for name, values in requests.items()]
    return reduce(DataFrame.unionByName, found)
