"""Hierarchies stored as an adjacency list (node, parent).

Chains are followed by path doubling: every node knows the ancestor a number of
steps above it, and each round doubles that number by asking the ancestor for
its own.  The rounds therefore grow with the logarithm of the depth; a chain of
10,000 nodes takes 14.  Each round is written to the session's checkpoint folder
and read again, so plans stay short and a lost executor replays one round at most.
Chains that run into a cycle stop counting once a round settles no node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.session import scratch_root


def _stored(df: DataFrame) -> DataFrame:
    """The rows written to a fresh folder and read back."""
    folder = scratch_root(df.sparkSession, "hierarchy")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def single_parent(df: DataFrame, node: str, parent: str) -> DataFrame:
    """One row per distinct node; its parent is the least non-NULL parent
    over its rows (NULL when it has none)."""
    return df.groupBy(node).agg(F.min(parent).alias(parent))


def descend(nodes: DataFrame, seeds: DataFrame, node: str, parent: str,
            label: str | None = None) -> DataFrame:
    """Every node reachable downward from ``seeds``, with its depth ``level``
    (seeds are 0) and the seed's ``label`` column if given.

    ``nodes`` has one row per node with its single parent; ``seeds`` has a
    ``node`` column (and ``label``).
    """
    carried = [label] if label else []
    found = (seeds.join(nodes, node, "left")
                  .select(node, parent, F.lit(0).alias("level"), *carried))
    unknown = [F.lit(None).cast(seeds.schema[c].dataType).alias(c) for c in carried]
    below = (nodes.where(F.col(parent).isNotNull())
                  .join(seeds.select(node), node, "left_anti")
                  .select(node, parent, F.lit(None).cast("int").alias("level"), *unknown))
    # Nodes still on their way have an ancestor ``_up``, exactly ``steps`` above.
    table = _stored(found.withColumn("_up", F.lit(None).cast(nodes.schema[parent].dataType))
                         .unionByName(below.withColumn("_up", F.col(parent))))
    steps = 1
    while True:
        above = table.select(F.col(node).alias("_at"), F.col("level").alias("_level"),
                             F.col("_up").alias("_next"), *[F.col(c).alias(f"_{c}") for c in carried])
        moved = (table.where(F.col("_up").isNotNull())
                      .join(above, F.col("_up") == F.col("_at"))
                      .select(node, parent, (F.col("_level") + steps).alias("level"),
                              *[F.col(f"_{c}").alias(c) for c in carried], F.col("_next").alias("_up")))
        before = table.where(F.col("_up").isNull())
        table, steps = _stored(before.unionByName(moved)), 2 * steps
        # The nodes settled in this round lie at least half its reach down.
        if table.where(F.col("level") >= steps // 2).isEmpty():
            return table.where(F.col("level").isNotNull()).drop("_up")


def subtree_sizes(tree: DataFrame, node: str, parent: str) -> DataFrame:
    """Direct and total reports of every node in a tree, as ``descend`` returns
    it.

    A node's count covers the levels below it up to a distance.  Each round adds
    the counts of the nodes exactly that far below, which doubles the distance.
    """
    up = F.when(F.col("level") > 0, F.col(parent))
    table = _stored(tree.select(node, up.alias("_up"), F.lit(1).cast("bigint").alias("_size")))
    direct = (table.where(F.col("_up").isNotNull()).groupBy(F.col("_up").alias("_at"))
                   .agg(F.count(F.lit(1)).alias("direct_reports")))
    direct = (tree.select(node).join(direct, F.col(node) == F.col("_at"), "left")
                  .select(node, F.coalesce("direct_reports", F.lit(0)).alias("direct_reports")))
    while not table.where(F.col("_up").isNotNull()).isEmpty():
        gained = (table.where(F.col("_up").isNotNull()).groupBy(F.col("_up").alias("_below"))
                       .agg(F.sum("_size").alias("_gained")))
        above = table.select(F.col(node).alias("_at"), F.col("_up").alias("_next"))
        table = _stored(table.join(gained, F.col(node) == F.col("_below"), "left")
                             .join(above, F.col("_up") == F.col("_at"), "left")
                             .select(node, F.col("_next").alias("_up"),
                                     (F.col("_size") + F.coalesce("_gained", F.lit(0))).alias("_size")))
    sizes = table.select(F.col(node).alias("_at"), (F.col("_size") - 1).alias("all_reports"))
    return direct.join(sizes, F.col(node).eqNullSafe(F.col("_at"))) \
        .select(node, "direct_reports", "all_reports")


def broken_chains(nodes: DataFrame, node: str, parent: str, tops: list) -> DataFrame:
    """Nodes whose chain upward never reaches one of ``tops``.

    Chains end at a top (fine), at a parent that is no node ('missing'), at a
    node without parent that is not a top ('no_manager'), or run into a cycle
    ('cycle').  The three kinds of chain end are found directly; descending
    from them labels every node whose chain leads there, and the nodes no
    chain end reaches are exactly those caught in or behind a cycle.
    """
    is_top = F.col(node).isin(tops)
    known = nodes.select(F.col(node).alias(parent)).distinct()
    missing = (nodes.where(F.col(parent).isNotNull() & ~is_top)
                    .join(known, parent, "left_anti")
                    .select(node, F.lit("missing").alias("problem")))
    no_parent = (nodes.where(F.col(parent).isNull() & ~is_top)
                      .select(node, F.lit("no_manager").alias("problem")))
    top_seeds = nodes.where(is_top).select(node, F.lit("ok").alias("problem"))
    seeds = top_seeds.unionByName(missing).unionByName(no_parent)
    reached = descend(nodes, seeds, node, parent, label="problem")
    cycles = (nodes.join(reached.select(node), node, "left_anti")
                   .select(node, F.lit("cycle").alias("problem")))
    return (reached.where(F.col("problem") != "ok").select(node, "problem")
                   .unionByName(cycles))
