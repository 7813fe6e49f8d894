"""Audit of how document filters act together, in every order.

For each filter and part of the corpus the failing documents are kept as sorted
posting lists, one for each range of document numbers.  What a filter removes
after others is the difference between its list and the union of theirs.  Unions
and differences are found by galloping merges: a list is passed over in doubling
steps up to the next range that matters, and only stretches where lists meet are
compared.  Sizes are added up over all ranges, so no list is ever held whole.

The removals of a filter depend only on the set of filters before it.  The sizes
of the unions of all sets therefore settle every order.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.session import scratch_root

_RANGE_BITS = 16
_STRETCH = 1024
_SYMBOLS = b"#$%&*|"
_UPPER = bytes(range(65, 91))


def gallop(ids: np.ndarray, start: int, target: int) -> int:
    """First place from ``start`` on whose id is not below ``target``."""
    step, low = 1, start
    while low + step < len(ids) and ids[low + step] < target:
        low, step = low + step, 2 * step
    return low + int(np.searchsorted(ids[low:low + step + 1], target))


def _stretches(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of ``a`` with the ids of ``b`` in the same range."""
    at = other = 0
    while at < len(a):
        if other == len(b):
            yield a[at:], b[:0]
            return
        alone = gallop(a, at, b[other])
        if alone > at:
            yield a[at:alone], b[:0]
        at = min(alone + _STRETCH, len(a))
        if at > alone:
            other = gallop(b, other, a[alone])
            end = gallop(b, other, a[at - 1] + 1)
            yield a[alone:at], b[other:end]
            other = end


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ids of the sorted list ``a`` that the sorted list ``b`` lacks."""
    kept = []
    for ours, theirs in _stretches(a, b):
        if len(theirs):
            place = np.searchsorted(theirs, ours)
            ours = ours[theirs[np.minimum(place, len(theirs) - 1)] != ours]
        kept.append(ours)
    return np.concatenate(kept) if kept else a[:0]


def union(lists: list[np.ndarray]) -> np.ndarray:
    """Ids in any of some sorted lists, the longest taken as a whole and the
    others merged into it."""
    whole = np.zeros(0, np.int64)
    for ids in sorted(lists, key=len, reverse=True):
        new = difference(ids, whole)
        if len(new):
            whole = np.insert(whole, np.searchsorted(whole, new), new)
    return whole


def union_sizes(failing: list[np.ndarray], marked: list[np.ndarray]) -> list[list[int]]:
    """For every set of filters, as a bit mask: how many ids fail one of them,
    and how many of these each list in ``marked`` holds."""
    unions, sizes = [np.zeros(0, np.int64)], []
    for chosen in range(1 << len(failing)):
        if chosen:
            last = chosen.bit_length() - 1
            unions.append(union([unions[chosen ^ 1 << last], failing[last]]))
        ids = unions[chosen]
        sizes.append([len(ids), *(len(m) - len(difference(m, ids)) for m in marked)])
    return sizes


def posting_lists(documents: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """Sorted lists of the documents that fail each filter or carry each mark.

    ``documents`` has ``part``, a unique number ``row``, and a boolean column for
    each filter and mark.  There is one row for each part and range of numbers,
    with the number of its ``documents``.
    """
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("row")))).alias(c) for c in filters + marks]
    return documents.groupBy("part", F.shiftright("row", _RANGE_BITS).alias("range")) \
        .agg(F.count("*").alias("documents"), *lists)


def interactions(lists: DataFrame, filters: list[str], marks: list[str]) -> DataFrame:
    """What each filter does at each step of each order, by part.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept``, ``removed``,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing this
    filter only), ``<mark>_lost`` for every mark, and ``shapley``: what the filter
    removes, summed over all orders.
    """
    width, every = 1 + len(marks), (1 << len(filters)) - 1

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = [batch.column(c)[k].values.to_numpy() for c in [*filters, *marks]]
                sizes = union_sizes(ids[:len(filters)], ids[len(filters):])
                yield pa.record_batch(
                    [batch.column("part")[k:k + 1], batch.column("documents")[k:k + 1],
                     pa.array([list(itertools.chain(*sizes))], pa.list_(pa.int64()))],
                    ["part", "documents", "sizes"])

    sums = [F.sum(F.col("sizes")[k]) for k in range(width << len(filters))]
    parts = lists.mapInArrow(sized, "part string, documents long, sizes array<long>") \
        .groupBy("part").agg(F.sum("documents").alias("documents"), F.array(*sums).alias("sizes"))
    steps = []
    for order in itertools.permutations(range(len(filters))):
        name, before = "".join(filters[k] for k in order), 0
        steps += [(name, step, k, before := before | 1 << k) for step, k in enumerate(order, 1)]
    steps = [F.struct(F.lit(name).alias("filter_order"), F.lit(step).alias("step"),
                      F.lit(k).alias("filter"), F.lit(after).alias("after")) for name, step, k, after in steps]
    bit = F.expr("shiftleft(1, filter)")

    def size(chosen: Column, kind: int = 0) -> Column:
        return F.get("sizes", chosen * width + kind)

    before = F.col("after").bitwiseXOR(bit)
    removed = size(F.col("after")) - size(before)
    lost = [(size(F.col("after"), k) - size(before, k)).alias(f"{mark}_lost") for k, mark in enumerate(marks, 1)]
    return parts.select("*", F.inline(F.array(*steps))).select(
        "part", "filter_order", "step", (F.col("documents") - size(F.col("after"))).alias("kept"),
        removed.alias("removed"), (size(bit) - removed).alias("redundant"),
        (size(F.lit(every)) - size(F.lit(every).bitwiseXOR(bit))).alias("unique_fails"), *lost,
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def _text_checks(text_col: Column) -> Column:
    """Failures of the checks A to D of one text, and its SHA-256."""
    kind = pa.struct([(c, pa.bool_()) for c in "ABCD"] + [("digest", pa.binary())])

    def checked(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            data = text.encode("utf-8", "replace")
            words = data.split()
            upper = len(data) - len(data.translate(None, _UPPER))
            rows.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                         "C": 100 * upper > 3 * len(text), "D": len(data.translate(None, _SYMBOLS)) < len(data),
                         "digest": hashlib.sha256(data).digest()})
        return pa.array(rows, kind)

    return F.arrow_udf(checked, "struct<A:boolean,B:boolean,C:boolean,D:boolean,digest:binary>")(text_col)


def audit(documents: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``interactions`` of five text filters, with the good and toxic documents lost.

    A document fails A with under 200 words, B if fewer than half of its words are
    distinct, C with over 3 % of capitals A to Z, D with one of the characters
    ``#$%&*|``, and E if a document with a smaller id has the same text.  NULL
    texts are empty ones and a NULL part is an empty string.  Rows that repeat an
    id count each on their own, and none of them is a copy of the others; a row
    without an id is no copy.  ``labels`` marks ids with ``quality`` 1 as good and
    with ``toxic`` 1 as toxic.
    """
    spark, root = documents.sparkSession, scratch_root(documents.sparkSession, "filters")
    documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                     F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                     _text_checks(F.col(text_col)).alias("found")) \
        .select("row", "id", "part", "found.*").write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    firsts = checked.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null") \
        .withColumn("is_first", F.lit(True))
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")) \
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = checked.join(firsts, ["id", "digest"], "left").join(known, "id", "left") \
        .withColumn("E", F.col("is_first").isNull() & F.col("id").isNotNull())
    filters, marks = list("ABCDE"), ["good", "toxic"]
    return interactions(posting_lists(marked, filters, marks), filters, marks)
