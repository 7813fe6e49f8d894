"""Phrase collocations, counted through a prefix-free parse of the corpus.

Texts are cut into overlapping chunks at places that depend only on the words
there, so passages that recur give the same chunks wherever they stand.  The
distinct chunks form a dictionary with the frequency of each in the parse.
Phrases are then counted inside the dictionary, weighted by these frequencies.

Neighbouring chunks share as many words as the longest phrase has, less one.  A
phrase that starts in the shared words belongs to the later chunk, so every
occurrence is counted exactly once.

Phrases that occur often enough can only be made of shorter ones that do.  Each
length is therefore counted only where both of its shorter parts are marked in
a bitmap of fixed size.  A wrong mark costs work, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.session import scratch_root

# Breaks between pieces of text.  A comma stands for all of them in chunks.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b","
_NORMAL = bytes.maketrans(BREAKS + bytes(range(65, 91)),
                          _BREAK * len(BREAKS) + bytes(range(97, 123)))
# One in so many word pairs starts a new chunk.
_WORDS_PER_CHUNK = 16
_MAP_BITS = 26
_BLOCK_WORDS = 2_000_000
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: pa.Array, group: str = "") -> np.ndarray:
    digest, seed = xxhash.xxh3_64_intdigest, xxhash.xxh32_intdigest(group)
    return np.fromiter((digest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def parse(texts: list[str | None], overlap: int = 2) -> list[bytes]:
    """Chunks of all texts: words and breaks, separated by single spaces.

    Every text ends in ``overlap`` breaks, so each chunk owns the phrases that
    start before its last ``overlap`` words.  Blank texts have no chunk.
    """
    lines = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").translate(_NORMAL).replace(_BREAK, b" , ").split()
        if words:
            lines.append(b" ".join(words + [_BREAK] * overlap))
    if not lines:
        return []
    words = pc.split_pattern(pa.array(lines, pa.large_binary()), b" ")
    first = np.asarray(words.offsets)[:-1]
    coded = words.flatten().dictionary_encode()
    hashes = _word_hashes(coded.dictionary)[np.asarray(coded.indices)]
    pair = hashes[:-1] * _FOLD + hashes[1:]
    starts = np.union1d(np.nonzero((pair >> np.uint64(32)) % np.uint64(_WORDS_PER_CHUNK) == 0)[0], first)
    text_end = np.append(first[1:], len(hashes))[np.searchsorted(first, starts, side="right") - 1]
    ends = np.minimum(np.append(starts[1:], len(hashes)) + overlap, text_end)
    place = np.append(0, np.cumsum(np.asarray(pc.binary_length(coded.dictionary))[np.asarray(coded.indices)] + 1))
    whole, keep = b" ".join(lines), ends - starts > overlap
    return [whole[a:b] for a, b in zip(place[starts[keep]].tolist(), (place[ends[keep]] - 1).tolist())]


def dictionary(texts: DataFrame, group_col: str, text_col: str, overlap: int = 2) -> DataFrame:
    """Distinct chunks of every group with their frequency in the parse."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            for group in pc.unique(groups):
                found = parse(batch.column(1).filter(pc.equal(groups, group)).to_pylist(), overlap)
                yield pa.record_batch([pa.array([group.as_py()] * len(found), pa.string()),
                                       pa.array(found, pa.binary())], ["part", "chunk"])

    return texts.select(F.col(group_col).alias("part"), F.col(text_col).alias("text")) \
        .mapInArrow(chunks, "part string, chunk binary") \
        .groupBy("part", "chunk").agg(F.count("*").alias("weight"))


def _fold(hashes: list[np.ndarray]) -> np.ndarray:
    """Bitmap places of phrases from the hashes of their words."""
    total = hashes[0]
    for more in hashes[1:]:
        total = total * _FOLD + more
    return (total * _FOLD) >> np.uint64(64 - _MAP_BITS)


def count_block(chunks: pa.Array, weights: np.ndarray, n: int, overlap: int, group: str = "",
                marked: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``n`` words in some chunks, and their weighted counts."""
    words = pc.split_pattern(chunks.cast(pa.large_binary()), b" ")
    offsets = np.asarray(words.offsets)
    coded = words.flatten().dictionary_encode()
    codes, known = np.asarray(coded.indices).astype(np.int64), coded.dictionary
    sizes = np.diff(offsets)
    owned = np.ones(len(codes), bool)
    for k in range(1, overlap + 1):
        owned[offsets[1:] - k] = False
    is_word = np.asarray(pc.not_equal(known, pa.scalar(_BREAK, known.type)))[codes]
    at = np.nonzero(owned & is_word)[0]
    for k in range(1, n):
        at = at[is_word[at + k]]
    if marked is not None:
        hashes = _word_hashes(known, group)
        for shift in (0, 1):
            places = _fold([hashes[codes[at + shift + k]] for k in range(n - 1)])
            at = at[marked[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0]
    weight = np.repeat(weights, sizes)[at]
    keys = codes[at]
    for k in range(1, n):
        if k > 1:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(known) + codes[at + k]
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.zeros(len(first), np.int64)
    np.add.at(counts, which, weight)
    parts = [known.take(pa.array(codes[at[first] + k])) for k in range(n)]
    phrases = parts[0] if n == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", known.type))
    return phrases, counts


def count_phrases(chunks: DataFrame, n: int, overlap: int = 2, marked: np.ndarray | None = None) -> DataFrame:
    """``part``, ``phrase`` and ``count`` of every phrase of ``n`` words in a
    dictionary.  With ``marked`` (see ``bitmap``), phrases are left out if one of
    their parts of ``n - 1`` words is not marked."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows * (_WORDS_PER_CHUNK + overlap)
            if size >= _BLOCK_WORDS:
                yield from block(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for group in pc.unique(table["part"]):
            rows = table.filter(pc.equal(table["part"], group))
            phrases, counts = count_block(rows["chunk"].combine_chunks(), rows["weight"].to_numpy(),
                                          n, overlap, group.as_py(), marked)
            for k in range(0, len(phrases), 100_000):
                some = phrases[k:k + 100_000].cast(pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.array([group.as_py()] * len(some), pa.string()), some,
                                       pa.array(counts[k:k + 100_000])], ["part", "phrase", "count"])

    return chunks.select("part", "chunk", "weight") \
        .mapInArrow(counted, "part string, phrase string, count long") \
        .groupBy("part", "phrase").agg(F.sum("count").alias("count"))


def bitmap(phrases: DataFrame) -> np.ndarray:
    """Marks of all phrases in a map of 8 MB, whatever their number."""

    def places(groups: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for group, text in zip(groups.to_pylist(), texts.to_pylist()):
            seed, total = xxhash.xxh32_intdigest(group), 0
            for word in text.encode().split(b" "):
                total = (total * int(_FOLD) + xxhash.xxh3_64_intdigest(word, seed)) & (1 << 64) - 1
            found.append((total * int(_FOLD) & (1 << 64) - 1) >> 64 - _MAP_BITS)
        return pa.array(found, pa.int64())

    place = F.arrow_udf(places, "long")(F.col("part"), F.col("phrase"))
    rows = phrases.select(place.alias("place")) \
        .groupBy(F.shiftright("place", 6).alias("slot")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    marks = np.zeros(1 << _MAP_BITS - 6, np.int64)
    marks[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return marks.astype("<i8").view(np.uint8)


def _cut_score(whole: str, left: str, right: str) -> Column:
    """floor(1000000 * whole^2 / (left * right)) in exact whole numbers, for
    counts below 10^14."""
    exact = "cast({} as decimal(14, 0))".format
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({exact(whole)} * {exact(whole)}))"
                  f" div ({exact(left)} * {exact(right)})")


def collocations(texts: DataFrame, group_col: str, text_col: str = "text", longest: int = 3,
                 least: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of every group whose words belong together most.

    A phrase of 2 to ``longest`` words is a candidate if it occurs ``least``
    times.  It is cut in two at every place; with ``a`` occurrences of the whole,
    ``l`` of the first and ``r`` of the second part, the lowest
    ``1000000 * a * a / (l * r)`` is its score.  Candidates that lie in a longer
    candidate with ``covered_percent`` of their occurrences are dropped.

    Returns ``part`` (the group; NULL is ``und``), ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words in the group) and ``score`` of the first ``most``
    phrases of every group.  NULL and blank texts hold no phrase.  Repeated rows
    count each time.
    """
    spark, root, overlap = texts.sparkSession, scratch_root(texts.sparkSession, "phrases"), longest - 1
    grouped = texts.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("part"),
                           F.col(text_col).alias("text"))
    dictionary(grouped, "part", "text", overlap).write.parquet(f"{root}/dictionary")
    chunks, marked = spark.read.parquet(f"{root}/dictionary"), None
    words = None
    for n in range(1, longest + 1):
        counted = count_phrases(chunks, n, overlap, marked)
        if n == 1:
            counted.write.parquet(f"{root}/words")
            words = spark.read.parquet(f"{root}/words")
            counted = words
        counted.where(F.col("count") >= least).write.parquet(f"{root}/frequent/n={n}")
        if n < longest:
            marked = bitmap(spark.read.parquet(f"{root}/frequent/n={n}"))
    frequent = spark.read.parquet(f"{root}/frequent")
    counts = frequent.select("part", "phrase", "count")
    candidates = frequent.where("n > 1").select("part", "phrase", "n", F.col("count").alias("a"))
    parts = F.split("phrase", " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n") - 1))) \
        .withColumn("first", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ")) \
        .withColumn("rest", F.array_join(F.slice(parts, F.col("k") + 1, F.col("n") - F.col("k")), " "))
    scored = cuts \
        .join(counts.select("part", F.col("phrase").alias("first"), F.col("count").alias("l")), ["part", "first"]) \
        .join(counts.select("part", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["part", "rest"]) \
        .withColumn("score", _cut_score("a", "l", "r")) \
        .groupBy("part", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inside = candidates.where("n > 2") \
        .withColumn("m", F.explode(F.sequence(F.lit(2), F.col("n") - 1))) \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n") - F.col("m") + 1))) \
        .select("part", F.array_join(F.slice(parts, F.col("k"), F.col("m")), " ").alias("phrase"), "a") \
        .groupBy("part", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(inside, ["part", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    order = Window.partitionBy("part").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = words.groupBy("part").agg(F.sum("count").alias("n"))
    return left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most) \
        .join(totals, "part") \
        .select("part", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                F.col("cut.score").cast("long").alias("score"))
