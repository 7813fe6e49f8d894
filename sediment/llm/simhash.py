"""SimHash near-duplicates found by Golay-code fuzzy hashing.

A fingerprint has 64 bits.  Two documents are linked if theirs differ in at
most two.  To find such pairs without comparing all fingerprints, they are cut
into three segments.  Two differing bits cannot spoil every segment: one segment
is equal, and the next one in a cycle has at most one differing bit.  The equal
segment is a key as it stands.  The other one is decoded with the perfect
(23, 12) Golay code: any word lies within three bits of exactly one codeword,
and a word one bit away lies within four bits of that codeword.  So one side of
the join is keyed by the nearest codeword and the other by all codewords within
four bits (one or six).
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.components import connected_components
from sediment.session import scratch_root

MOST_BITS = 2
# Width of the three segments, low bits first.
_SEGMENTS = (22, 21, 21)
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
_GENERATOR = 0b110001110101
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of one whole text.

    A-Z are lower-cased and words are runs without ASCII white space.  Each
    shingle, repeats included, votes with its XXH64 hash.  A bit is set if it
    is set in over half of the hashes.  A text with fewer words is one shingle;
    NULL and blank texts give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - words_per_shingle + 1)
    hashes = np.fromiter(
        (digest(line[start:end - 1], seed) for start, end
         in zip(starts, ends[words_per_shingle - 1:] or ends[-1:])), np.uint64, n)
    # Eight one-byte counters share a 64-bit sum; 255 hashes cannot overflow them.
    groups = np.arange(0, n, 255)
    ones = np.empty((8, 8), np.int64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, groups)
        ones[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(text_col: Column, words_per_shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of every text, as a signed 64-bit number."""

    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), words_per_shingle, seed) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(hashed, "long")(text_col)


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def codeword_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits of a word, and for every
    remainder the flips (up to four bits) that lead to a codeword: the nearest
    first, -1 where there are fewer than six."""
    low = np.array([_remainder(w) for w in range(1 << 12)])
    high = np.array([_remainder(w << 12) for w in range(1 << 11)])
    flips: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            flip = sum(1 << b for b in bits)
            flips[_remainder(flip)].append(flip)
    return low, high, np.array([f + [-1] * (6 - len(f)) for f in flips])


def fuzzy_keys(values: np.ndarray, tables, widest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and the position of the fingerprint each belongs to.

    With ``widest`` a segment's codewords within four bits are all used, without
    it only the nearest.
    """
    low, high, flips = tables
    bits, shift, segments = values.view(np.uint64), 0, []
    for width in _SEGMENTS:
        segments.append((bits >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1))
        shift += width
    keys, owners = [], []
    for k in range(3):
        equal, near = segments[k], segments[(k + 1) % 3]
        found = flips[low[near & 0xFFF] ^ high[near >> 12]][:, :6 if widest else 1]
        row, column = np.nonzero(found >= 0)
        codeword = (near[row] ^ found[row, column]) >> 11
        keys.append(k << 40 | equal[row] << 12 | codeword)
        owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def _keys(value_col: Column, widest: bool) -> Column:
    tables = codeword_tables()

    def keyed(values: pa.Array) -> pa.Array:
        numbers = values.to_numpy(zero_copy_only=False).astype(np.int64)
        keys, owners = fuzzy_keys(numbers, tables, widest)
        order = np.argsort(owners, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(owners, minlength=len(numbers))))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[order]))

    return F.arrow_udf(keyed, "array<long>")(value_col)


def links(distinct: DataFrame, value_col: str = "fingerprint", id_col: str = "first",
          most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``most_bits``
    (two at most).  ``distinct`` holds every fingerprint once."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError("the keys find fingerprints up to two bits apart")
    home = distinct.select(F.col(id_col).alias("a"), F.col(value_col).alias("x"),
                           F.explode(_keys(F.col(value_col), False)).alias("key"))
    reach = distinct.select(F.col(id_col).alias("b"), F.col(value_col).alias("y"),
                            F.explode(_keys(F.col(value_col), True)).alias("key"))
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    return home.join(reach, "key").where((F.col("x") < F.col("y")) & (apart <= most_bits)) \
        .select("a", "b").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and component of every document.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id reachable over links.  Equal fingerprints are gathered first,
    so thousands of copies are one node.  Rows with a NULL id get the component
    of their fingerprint (NULL if no row with an id shares it).
    """
    spark, root = documents.sparkSession, scratch_root(documents.sparkSession, "simhash")
    documents.select(F.col(id_col).alias("id"),
                     fingerprints(F.col(text_col), words_per_shingle).alias("fingerprint")) \
        .write.parquet(f"{root}/documents")
    marked = spark.read.parquet(f"{root}/documents")
    marked.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")
    linked = connected_components(links(distinct.where("first is not null"), most_bits=most_bits))
    distinct.join(linked, distinct["first"] == linked["node"], "left") \
        .select("fingerprint", F.coalesce("component", "first").alias("component_id")) \
        .write.parquet(f"{root}/components")
    groups = spark.read.parquet(f"{root}/components")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
