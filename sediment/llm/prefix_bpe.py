"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that the BPE
encoding of that prefix can end with.  A table of these last tokens is built
left to right: the last token of a prefix is the one token that is a suffix of
it and may stand next to the last token of what precedes.  Reading the table
backwards gives the encoding.  Appending bytes only extends the table, and an
edit only recomputes entries near it.

Results equal the usual merge loop: split by pattern, then repeatedly merge the
adjacent pair with the lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Splits text into pieces that are encoded on their own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_FOREVER = 1 << 62
# Bounds on what one worker remembers, to keep its memory within about 200 MB.
_CACHED_PIECES = 250_000
_CACHED_BORDERS = 500_000
_CACHED_STEMS = 50_000
_STEM_BYTES = 6


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a vocabulary file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def load_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Ranks of the vocabulary at ``path``, by default the multilingual one in
    the folder that TOKENIZER_DIR names.  Read once, on the driver."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
        with open(path.removeprefix("file://"), "rb") as vocabulary:
            return parse_ranks(vocabulary.read())
    return parse_ranks(bytes(spark.read.format("binaryFile").load(path).head()["content"]))


class Vocabulary:
    """Tokens, their ranks, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.mergeable = {t for t in ranks if len(t) == 1 or self.halves(t)}
        self.followers: dict[bytes, dict[bytes, bool]] = defaultdict(dict)
        self._compared = 0

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``, or None if merging its
        bytes in rank order never arrives at it."""
        if token not in self._halves:
            parts = [token[k:k + 1] for k in range(len(token))]
            while len(parts) > 2:
                merges = [(self.ranks.get(a + b, _FOREVER), k)
                          for k, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, k = min(merges)
                if rank >= self.ranks[token]:
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self._halves[token] = tuple(parts) if len(parts) == 2 else None
        return self._halves[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the border between two adjacent tokens survives all merges.
        Any token may follow nothing.

        Merges happen in rank order.  Going back in time, the younger of the
        two tokens is split again and the parts at the border are looked at:
        the border is lost if they merge before they are used up.
        """
        self._compared += 1
        if self._compared % _CACHED_BORDERS == 0:
            self.followers.clear()
        a, b, a_used, b_used = left, right, _FOREVER, _FOREVER
        survives = True
        while a:
            merge = self.ranks.get(a + b, _FOREVER)
            if merge < a_used and merge <= b_used and merge != _FOREVER:
                survives = False
                break
            a_made = self.ranks[a] if len(a) > 1 else -1
            b_made = self.ranks[b] if len(b) > 1 else -1
            if a_made < 0 and b_made < 0:
                break
            if a_made > b_made:
                a, a_used = self.halves(a)[1], a_made
            else:
                b, b_used = self.halves(b)[0], b_made
        self.followers[left][right] = survives
        return survives


class PrefixTable:
    """The last token of every prefix of one piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[bytes] = [b""]
        if data:
            self.append(data)

    def copy(self) -> PrefixTable:
        other = PrefixTable(self.vocabulary)
        other.data, other.last = self.data, self.last.copy()
        return other

    def _fill(self, upto: int) -> None:
        """Add the last tokens of all prefixes up to a length."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        mergeable, followers = vocabulary.mergeable, vocabulary.followers
        for end in range(len(last), upto + 1):
            for begin in range(end - 1, max(0, end - vocabulary.longest) - 1, -1):
                token = data[begin:end]
                fits = followers[last[begin]].get(token)
                if fits or fits is None and token in mergeable \
                        and vocabulary.may_follow(last[begin], token):
                    break
            else:
                raise ValueError(f"the vocabulary lacks the byte {data[end - 1:end]!r}")
            last.append(token)

    def append(self, more: bytes) -> None:
        """Extend the piece; entries of earlier prefixes stay as they are."""
        self.data += more
        self._fill(len(self.data))

    def replace(self, begin: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``begin`` to ``end``.

        An entry depends on the bytes and entries within the longest token
        before it.  Recomputing stops once that many entries in a row are
        unchanged.  Returns the number of entries computed.
        """
        old_tail = self.last[end + 1:]
        self.data = self.data[:begin] + new + self.data[end:]
        del self.last[begin + 1:]
        computed = same = 0
        tail_from = begin + len(new) + 1
        for stop in range(begin + 1, len(self.data) + 1):
            self._fill(stop)
            token = self.last[stop]
            computed += 1
            same = same + 1 if stop >= tail_from and token == old_tail[stop - tail_from] else 0
            if same >= self.vocabulary.longest:
                self.last += old_tail[stop - tail_from + 1:]
                break
        return computed

    def encode(self) -> list[int]:
        """Token ids of the whole piece.  A piece that is itself a token is
        that token, even if no merges lead to it."""
        if self.data in self.vocabulary.ranks:
            return [self.vocabulary.ranks[self.data]]
        ids, end = [], len(self.data)
        while end:
            token = self.last[end]
            ids.append(self.vocabulary.ranks[token])
            end -= len(token)
        return ids[::-1]


class Encoder:
    """Encodes whole texts; frequent pieces are remembered.

    Ids are kept as packed 32-bit numbers, so a text is one join of its pieces.
    When the memory is full, pieces that are not met again are forgotten.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.pieces = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.stems: dict[bytes, PrefixTable] = {}

    def _encode_new(self, piece: str) -> list[int]:
        """Encode a piece met for the first time, from the table of its stem:
        words that begin alike share those entries."""
        data = piece.encode("utf-8", "replace")
        rank = self.vocabulary.ranks.get(data)
        if rank is not None:
            return [rank]
        stem = self.stems.get(data[:_STEM_BYTES])
        if stem is None:
            if len(self.stems) >= _CACHED_STEMS:
                self.stems.clear()
            stem = self.stems[data[:_STEM_BYTES]] = PrefixTable(self.vocabulary, data[:_STEM_BYTES])
        table = stem.copy()
        table.append(data[_STEM_BYTES:])
        return table.encode()

    def _packed(self, piece: str) -> bytes:
        found = self.earlier.get(piece)
        if found is None:
            found = np.array(self._encode_new(piece), np.int32).tobytes()
        if len(piece) < 100:
            self.known[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if len(self.known) >= _CACHED_PIECES:
            self.known, self.earlier = {}, self.known
        known, packed = self.known.get, self._packed
        return np.frombuffer(b"".join([known(piece) or packed(piece)
                                       for piece in self.pieces.findall(text or "")]), np.int32)


# What a worker process keeps between batches and jobs, by vocabulary content.
_ENCODERS: dict[tuple[str, str], Encoder] = {}
_TOKENS: dict[str, dict[int, bytes]] = {}


def _digest(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(ranks).encode()).hexdigest()


def _encoder(ranks, digest: str, pattern: str) -> Encoder:
    """The worker's encoder for a broadcast vocabulary, made on first use."""
    if (digest, pattern) not in _ENCODERS:
        _ENCODERS[digest, pattern] = Encoder(ranks.value, pattern)
    return _ENCODERS[digest, pattern]


def _tokens(ranks, digest: str) -> dict[int, bytes]:
    """The worker's table of tokens by id, made on first use."""
    if digest not in _TOKENS:
        _TOKENS[digest] = {rank: token for token, rank in ranks.value.items()}
    return _TOKENS[digest]


def encode(spark: SparkSession, text_col: Column, ranks: dict[bytes, int],
           pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of every whole text; a NULL or empty text has none.

    The column is marked as not deterministic so that Spark encodes once even
    where several expressions use the ids.
    """
    shared, digest = spark.sparkContext.broadcast(ranks), _digest(ranks)

    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared, digest, pattern)
        rows = [encoder.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return F.arrow_udf(encoded, "array<int>").asNondeterministic()(text_col)


def decode(spark: SparkSession, ids_col: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for (NULL ids: no bytes)."""
    shared, digest = spark.sparkContext.broadcast(ranks), _digest(ranks)

    def decoded(rows: pa.Array) -> pa.Array:
        tokens = _tokens(shared, digest)
        ids = ((row.values.to_numpy() if row.is_valid else np.zeros(0)).tolist() for row in rows)
        return pa.array([b"".join(map(tokens.__getitem__, row)) for row in ids], pa.binary())

    return F.arrow_udf(decoded, "binary")(ids_col)
