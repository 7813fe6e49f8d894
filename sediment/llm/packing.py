"""Vector best-fit packing of documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  What a piece of text needs of each follows from its length
alone, so pieces of equal length are interchangeable.  The packing is planned on
the number of pieces of every length, which is a small table however many
documents there are.  Spark then deals the pieces out to the planned places.

The plan takes lengths from the longest down.  A piece goes to the open sequence
that suits it best among those with room in every capacity: the one left with
the smallest weighted norm of its residual capacities, or the one whose residual
capacities have the largest weighted dot product with the piece's needs.
"""

from __future__ import annotations

import json
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sediment.session import scratch_root

# Rows that one task numbers at a time.
_ROWS_PER_GROUP = 200_000
# Words one worker remembers, under 250 MB in two generations.
_CACHED_WORDS = 600_000
_TEXTS_AT_ONCE = 4000
# How split patterns state that letters stand apart from other characters.
_LETTER_RUN = r"[\p{L}]+"
_PUNCTUATION = ".,;:!?"
# Below this character, letters are their own normal form.
_NORMAL_BELOW = "\u0250"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold.  None leaves a capacity unlimited."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens ** 2], np.int64)

    def scale(self) -> np.ndarray:
        """Weight of each capacity; unlimited ones do not count."""
        given = np.array([True, self.documents is not None, self.attention is not None])
        return np.where(given, self.weights, 0.0)


@dataclass
class Plan:
    """Places for the pieces of every length.

    Row k deals with pieces of one ``length`` from running number ``begin`` on:
    ``copies`` of them stand side by side in each of some consecutive sequences,
    the first at ``offset`` in ``sequence``.
    """

    length: np.ndarray
    begin: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by length and running number from 0."""
        span = max(int(numbers.max(initial=0)), int(self.begin.max(initial=0))) + 1
        row = np.searchsorted(self.length * span + self.begin, lengths * span + numbers, side="right") - 1
        turn, copy = np.divmod(numbers - self.begin[row], self.copies[row])
        return self.sequence[row] + turn, self.offset[row] + copy * lengths


def plan(counts: dict[int, int], capacity: Capacity = Capacity(), rule: str = "norm") -> Plan:
    """Best-fit decreasing packing of ``counts[length]`` pieces of each length.

    ``rule`` is ``norm`` (smallest residual norm) or ``dot`` (largest dot
    product).  Equal sequences are kept as one row with their number, and pieces
    of one length are placed in bulk; the result is that of placing them one by
    one, up to equally good choices.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule {rule!r}")
    limits, scale = capacity.limits(), capacity.scale()
    left = np.zeros((0, 3), np.int64)
    first, number = np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    least = min(lengths, default=1) ** np.array([1, 0, 2])
    for length in lengths:
        need = np.array([length, 1, length * length], np.int64)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        done, todo = 0, counts[length]
        room = (left >= least).all(axis=1)
        left, first, number = left[room], first[room], number[room]
        while todo:
            fits = np.nonzero((left >= need).all(axis=1))[0]
            if len(fits):
                if rule == "norm":
                    score = -((((left[fits] - need) / limits) ** 2) @ scale)
                else:
                    score = ((left[fits] / limits) * (need / limits)) @ scale
                best = fits[np.argmax(score)]
                have, begin, free = left[best], int(first[best]), int(number[best])
            else:
                best, have, begin, free = None, limits, sequences, todo
            most = int((have // need).min()) if rule == "norm" or best is None else 1
            copies = min(most, todo)
            used = min(free, todo // copies)
            rows.append((length, done, copies, begin, int(limits[0] - have[0])))
            done, todo = done + used * copies, todo - used * copies
            if best is None:
                sequences += used
            else:
                first[best] += used
                number[best] -= used
            left = np.vstack([left, have - copies * need])
            first, number = np.append(first, begin), np.append(number, used)
            if best is not None and not number[best]:
                left, first, number = (np.delete(x, best, axis=0) for x in (left, first, number))
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return Plan(*table.T, sequences)


class WordEncoder:
    """Token ids of whole texts, as packed 32-bit numbers.

    White space separates words for the tokenizer, so each distinct word is
    encoded once and then remembered.  Most tokenizers also keep runs of letters
    apart from other characters.  Then a word in front of punctuation is the same
    as the word alone, and letters need no normalizing.  Special tokens written in
    a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(definition)
        steps = [spec.get("normalizer") or {}, spec.get("pre_tokenizer") or {}]
        rules = [[s for s in step.get("normalizers") or step.get("pretokenizers") or [step]] for step in steps]
        self.folds_case = any(s.get("type") == "Lowercase" for s in rules[0])
        suffix = spec["model"].get("end_of_word_suffix")
        self.letters, self.last = None, np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix and self.folds_case and any(_LETTER_RUN in s.get("pattern", {}).get("Regex", "") for s in rules[1]) \
                and rules[1][-1].get("type") == "ByteLevel" and not rules[1][-1].get("add_prefix_space"):
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
            self.last[[k for token, k in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters.  Each ends in a token that only ends words."""
        ids = np.array(self.letters.encode_batch_fast([words], is_pretokenized=True,
                                                      add_special_tokens=False)[0].ids, "<u4")
        ends, packed = (4 * np.nonzero(self.last[ids])[0] + 4).tolist(), ids.tobytes()
        return [packed[begin:end] for begin, end in zip([0, *ends], ends)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of any words.  A zero byte stands between them, and its id shows
        where each one ends."""
        tokenizer = self.tokenizer
        mark = tokenizer.encode_batch_fast([["\0"]], is_pretokenized=True, add_special_tokens=False)[0].ids
        if len(mark) != 1 or any("\0" in w for w in words):
            found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(f.ids, "<u4").tobytes() for f in found]
        row = ["\0"] * (2 * len(words))
        row[::2] = words
        ids = np.array(tokenizer.encode_batch_fast([row], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        ends, packed = (4 * np.nonzero(ids == mark[0])[0]).tolist(), ids.tobytes()
        return [packed[begin:end] for begin, end in zip([0, *(e + 4 for e in ends)], ends)]

    def _learn(self, words: list[str]) -> None:
        known, split, plain, rest = self.known, [], {}, {}
        for word in words:
            stem = word.rstrip(_PUNCTUATION) if self.letters else ""
            if not stem.isascii():
                stem = stem.lower()
            if stem.isalpha() and (stem.isascii() or max(stem) < _NORMAL_BELOW):
                tail = word[len(stem):]
                split.append((word, stem, tail))
                plain[stem] = rest[tail] = None
            else:
                rest[word] = None
        for encode, parts in ((self._encode_letters, plain), (self._encode_words, rest)):
            new = [p for p in parts if p not in known]
            if new:
                known.update(zip(new, encode(new)))
        for word, stem, tail in split:
            known[word] = known[stem] + known[tail]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text; NULL and blank texts have none."""
        if len(self.known) > _CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        # A fresh array: lower-casing misreads the offsets of a slice.
        texts = pa.array(texts.to_pylist(), pa.large_string()).fill_null("")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.folds_case else texts)
        coded = words.flatten().dictionary_encode()
        distinct, known, earlier = coded.dictionary.to_pylist(), self.known, self.earlier
        new = [w for w in distinct if w not in known]
        known.update((w, earlier[w]) for w in new if w in earlier)
        self._learn([w for w in new if w not in earlier])
        ids = pa.array([known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        if not len(ids):
            return [b""] * len(texts)
        _, ends, packed = ids.buffers()
        places = np.frombuffer(ends, np.int64)[np.asarray(words.offsets)].tolist()
        packed = memoryview(packed)
        return [bytes(packed[a:b]) for a, b in zip(places, places[1:])]


# The worker's encoder, by the tokenizer it was made from.
_ENCODERS: dict[str, WordEncoder] = {}


def pieces(text_col: Column, tokenizer: str, most_tokens: int = 4096, end_id: int = 1) -> Column:
    """Tokens of every text, closed by ``end_id`` and cut into pieces.

    Only texts longer than ``most_tokens`` are cut.  Each piece has its number,
    its start in the text's ids, its length and the CRC-32 of its ids as
    little-endian 32-bit numbers.  NULL and blank texts are one piece that holds
    only ``end_id``.  ``tokenizer`` is the content of a tokenizer file.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"

    def cut(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[tokenizer] = WordEncoder(tokenizer)
        encoder, found = _ENCODERS[tokenizer], []
        for k in range(0, len(texts), _TEXTS_AT_ONCE):
            for ids in encoder.encode(texts[k:k + _TEXTS_AT_ONCE]):
                ids, step = ids + end, 4 * most_tokens
                found.append([{"piece": at // step, "start": at // 4, "length": min(len(ids) - at, step) // 4,
                               "ids_crc32": zlib.crc32(ids[at:at + step])} for at in range(0, len(ids), step)])
        return pa.array(found, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                   ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return F.arrow_udf(cut, kind).asNondeterministic()(text_col)


def numbered(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``number`` from 0 among the rows of equal ``length``.  ``row`` is a unique
    number.  A length that very many rows share is numbered in several groups."""
    spark = rows.sparkSession
    groups = spark.createDataFrame([(n, count // _ROWS_PER_GROUP + 1) for n, count in counts.items()],
                                   "length long, groups long")
    dealt = rows.join(F.broadcast(groups), "length") \
        .withColumn("part", F.pmod(F.xxhash64("row"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "part").count() \
        .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row"))
    return dealt.withColumn("inside", inside).join(starts, ["length", "part"]) \
        .withColumn("number", F.col("base") + F.col("inside") - 1).drop("inside", "base", "part")


def pack(rows: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row by its ``length``.

    ``rows`` has a unique ``row`` number and must be stored, as it is read more
    than once.  Offsets in a sequence leave no gap.  Rows without tokens cannot
    be packed and raise an error.
    """
    spark: SparkSession = rows.sparkSession
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    if any(n is None or n < 1 for n in counts):
        raise ValueError("every piece needs at least one token")
    planned = spark.sparkContext.broadcast(plan(counts, capacity, rule))

    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        sequence, offset = planned.value.place(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place = F.arrow_udf(placed, "struct<sequence_id:long,offset:long>")
    return numbered(rows, counts).withColumn("place", place("length", "number")) \
        .select(*rows.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: Capacity = Capacity(), rule: str = "norm", end_id: int = 1) -> DataFrame:
    """Every document's pieces with their sequence and place in it.

    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows and rows without an id are
    packed like any other.
    """
    root = scratch_root(documents.sparkSession, "packing")
    cut = pieces(F.col(text_col), tokenizer, capacity.tokens, end_id)
    documents.select(F.col(id_col).alias("id"), F.explode(cut).alias("piece")) \
        .select("id", "piece.*", F.monotonically_increasing_id().alias("row")).write.parquet(f"{root}/pieces")
    stored = documents.sparkSession.read.parquet(f"{root}/pieces")
    return pack(stored, capacity, rule).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
