"""Exact top-k search by inner product with MaxScore.

Vectors are held as posting blocks: one row of weights per term (dimension).
For a query, the largest contribution a term can make inside a block bounds
it.  Terms whose bounds together stay below the k-th best score so far are
non-essential: no vector can win on them alone.  The postings of the essential
terms are traversed for the whole block, and the non-essential terms are probed
one by one only for vectors that can still reach the k-th best score.  The
winners of all blocks are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PACKED = "ids binary, postings binary"
_FOUND = "query_id long, vec_id long, score long"


def search_block(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, own: int,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a block's k best vectors for one query, itself
    excluded.  ``postings`` has a row for each term."""
    bounds = np.maximum(np.maximum(query * postings.max(axis=1), query * postings.min(axis=1)), 0)
    opening = query @ postings[:, :max(512, 4 * k)]
    opening = opening[ids[:len(opening)] != own]
    least = np.partition(opening, -k)[-k] if len(opening) >= k else -np.inf
    order = np.argsort(-bounds, kind="stable")
    beyond = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # best total from each term on
    essential = int(np.argmax(beyond < max(least, 0))) if beyond[-1] < least else len(order)
    first = order[:essential]
    score = query[first] @ postings[first]
    alive = np.flatnonzero((score + beyond[essential] >= least) & (ids != own))
    score = score[alive]
    for place in range(essential, len(order)):
        term = order[place]
        score = score + query[term] * postings[term, alive]
        able = score + beyond[place + 1] >= least
        score, alive = score[able], alive[able]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[best]], score[best]


def _pack(block_size: int, terms: int):
    """Turn rows of (id, weights) into posting blocks, without a shuffle."""

    def packed(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                part = batch.slice(start, block_size)
                weights, n = part.column(1), part.num_rows
                lengths = np.diff(weights.offsets.to_numpy())
                dense = np.zeros((n, terms), np.int64)
                rows = np.repeat(np.arange(n), lengths)
                places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                dense[rows, places] = weights.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(dense.T).tobytes()], pa.binary())],
                    ["ids", "postings"])

    return packed


def _search(terms: int, k: int):
    def searched(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                asked, queries, ids, postings = (
                    np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in range(4))
                queries, postings = queries.reshape(terms, -1).T, postings.reshape(terms, -1)
                found = [search_block(query, postings, ids, own, k)
                         for own, query in zip(asked, queries)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    return searched


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
          weights_col: str = "weights", query_block: int = 512,
          block_size: int = 8192) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both inputs have a whole-number id and an array of whole-number weights, one
    per term; a shorter array has weight 0 for the missing terms.  Returns
    query_id, rank (from 1), vec_id and score.  Ties go to the smaller vec_id.  A
    candidate with the query's id is left out, a repeated candidate counts each
    time, and rows with a NULL id or weights take no part.  Scores must fit 64
    bits.

    Every block of queries meets every block of candidates once, in a task of
    its own size whatever the tables hold.
    """
    spark = queries.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"),
                           F.col(weights_col).cast("array<long>").alias("w")).dropna()

    asked, held = usable(queries), usable(candidates)
    terms = held.select(F.size("w").alias("n")).union(asked.select(F.size("w"))) \
        .agg(F.max("n")).head()[0] or 1
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = held.mapInArrow(_pack(block_size, terms), _PACKED) \
        .withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    packs = asked.mapInArrow(_pack(query_block, terms), _PACKED) \
        .select(F.col("ids").alias("asked"), F.col("postings").alias("queries"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
                .alias("shard"))
    found = packs.join(blocks, "shard").select("asked", "queries", "ids", "postings") \
        .mapInArrow(_search(terms, k), _FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
