"""Connected components of a link table, computed as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.session import scratch_root


# Links, counted both ways, from which a graph is contracted first.
_LARGE = 2_000_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b", large: int = _LARGE) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    that has a link.

    While there are more than ``large`` links, every node is merged into the
    neighbour that comes first in a random order, which shrinks the graph by a
    constant factor each time.  So all merges together move little more data
    than the first.  The rest is labelled by ``_spread_labels``.
    """
    spark, root = links.sparkSession, scratch_root(links.sparkSession, "components")
    _write_links(links.select(F.col(a).alias("node"), F.col(b).alias("other")).unionByName(
        links.select(F.col(b).alias("node"), F.col(a).alias("other"))), f"{root}/links-0")
    merges = 0
    while True:
        sides = spark.read.parquet(f"{root}/links-{merges}")
        if sides.count() <= large or sides.isEmpty():
            break

        def place(node: str, turn: int = merges):
            return F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("node"))

        sides.groupBy("node").agg(F.min(place("other")).alias("first")) \
            .select("node", F.least("first", place("node"))["node"].alias("into")) \
            .write.parquet(f"{root}/merge-{merges}")
        merged = spark.read.parquet(f"{root}/merge-{merges}")
        merges += 1
        _write_links(sides.join(merged, "node").select(F.col("into").alias("near"), F.col("other").alias("node"))
                     .join(merged, "node").select(F.col("near").alias("node"), F.col("into").alias("other")),
                     f"{root}/links-{merges}")
    found = _spread_labels(sides, root)
    if merges == 0:
        return found
    for turn in reversed(range(merges)):
        found = spark.read.parquet(f"{root}/merge-{turn}") \
            .join(found.withColumnRenamed("node", "into"), "into", "left") \
            .select("node", F.coalesce("component", "into").alias("component"))
    found.write.parquet(f"{root}/merged")
    found = spark.read.parquet(f"{root}/merged")
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(least, "component").select("node", F.col("least").alias("component"))


def _write_links(sides: DataFrame, path: str) -> None:
    sides.where("node <> other").distinct().write.parquet(path)


def _spread_labels(sides: DataFrame, root: str) -> DataFrame:
    """Components of links that are listed both ways.

    In each round a node takes the smallest label among its neighbours' and its
    label's own label, so long chains close in a few rounds.  Labels are written
    to the shared checkpoint folder after every round, which also lets Spark
    split the join tasks of a label that very many nodes share.
    """
    spark = sides.sparkSession
    sides.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).distinct() \
        .write.parquet(f"{root}/round-0")
    rounds = 0
    while True:
        labels = spark.read.parquet(f"{root}/round-{rounds}")
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        held = labels.select(F.col("node").alias("held"), F.col("label").alias("offer"))
        none = F.lit(None).cast(labels.schema["label"].dataType)
        own = labels.select("node", F.col("label").alias("offer"), F.col("label").alias("before"))
        near = sides.join(held, sides.other == held.held).select("node", "offer", none.alias("before"))
        far = labels.join(held, labels.label == held.held).select("node", "offer", none.alias("before"))
        rounds += 1
        own.union(near).union(far).groupBy("node") \
            .agg(F.min("offer").alias("label"), F.max("before").alias("before")) \
            .select("node", "label", (F.col("label") < F.col("before")).alias("changed")) \
            .write.parquet(f"{root}/round-{rounds}")
