"""Benchmark passages in documents, up to small edits.

Edit distance is hard to index, Hamming distance is not.  The CGK embedding
turns one into the other: a walk goes through a word sequence and writes down
the current word at every step, and a shared random function of step and word
decides whether it moves on.  Two sequences a few edits apart soon walk in step
again, so their outputs agree at most steps.  Each repetition samples a few
steps as its key, and windows as long as the benchmark items are looked up by
these keys.  The number of repetitions follows from the recall wanted.  Every
hit is then verified by its exact edit distance.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Chinese and Japanese put no spaces between words.
_UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
             "\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_UNSPACED_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = re.compile(rf"(?=\w)[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_STEPPED = 8  # words from which items of similar length share a window size
_SAMPLED = 2  # steps of a walk that make up its key
_GROUP_WORDS = 1_000_000  # looked up at a time, to bound memory
_FOUND = "array<struct<item_id:long,first_word:int,last_word:int,edits:int>>"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores.  In scripts without
    spaces every character counts as a word."""
    lowered = (text or "").lower()
    return (_WORD_OR_CHARACTER if _UNSPACED_CHARACTER.search(lowered) else _WORD).findall(lowered)


def best_match(pattern: list, text: list, begin: int, stop: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into some stretch of ``text`` between
    ``begin`` and ``stop``, and the position after its last word.

    The search ends early once a stretch with at most ``most`` edits is found and
    no better one can overlap it.  Columns of the edit-distance table are kept as
    bit sets of their rises and falls, so one number stands for a whole column.
    """
    places: dict = defaultdict(int)
    for k, word in enumerate(pattern):
        places[word] |= 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rise, fall, edits = full, 0, len(pattern)
    best, end = edits, begin
    for k in range(begin, stop):
        if best <= most and (not best or k >= end + len(pattern) + most):
            break
        same = places.get(text[k], 0)
        flat = (((same & rise) + rise) ^ rise) | same | fall
        up, down = fall | (full & ~(flat | rise)), rise & flat
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rise, fall = down | (full & ~((same | fall) | up)), up & (same | fall)
        if edits < best:
            best, end = edits, k + 1
    return best, end


@dataclass(frozen=True)
class Walks:
    """The shared randomness of all repetitions for windows of one size."""

    size: int
    seeds: np.ndarray
    steps: np.ndarray  # sampled steps of each repetition, ascending

    @staticmethod
    def draw(size: int, repetitions: int, seed: int) -> "Walks":
        random = np.random.default_rng((seed, size))
        steps = np.sort(random.integers(0, 2 * size, (repetitions, _SAMPLED)), axis=1)
        return Walks(size, random.integers(1, 1 << 62, repetitions, np.uint64), steps)

    def keys(self, words: np.ndarray, starts: np.ndarray, repetition: int) -> np.ndarray:
        """Key of the window of word numbers at each start."""
        seed, at = int(self.seeds[repetition]), np.zeros(len(starts), np.int64)
        key = np.full(len(starts), repetition + 1, np.uint64)
        padded = np.append(words, np.zeros(self.size + 1, words.dtype))
        sampled = self.steps[repetition].tolist()
        for step in range(sampled[-1] + 1):
            word = np.where(at < self.size, padded[starts + at], 0).astype(np.uint64)
            for _ in range(sampled.count(step)):
                key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            coin = (word + np.uint64(seed * (step + 1) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            at = np.minimum(at + (coin >> np.uint64(40) & np.uint64(1)).astype(np.int64), self.size)
        return key


def _joined(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows laid end to end, and where each begins."""
    lengths = [len(r) for r in rows]
    words = np.fromiter(itertools.chain.from_iterable(rows), np.int32, sum(lengths))
    return words, np.cumsum([0, *lengths[:-1]])


@dataclass(frozen=True)
class ItemClass:
    """Items that share a window size, with their keys by repetition."""

    walks: Walks
    members: dict[int, list[int]]
    keys: np.ndarray
    run: int  # words in a row that every member keeps, however it is edited
    runs: np.ndarray
    edits: int
    reach: int


def _run_keys(words: np.ndarray, starts: np.ndarray, run: int) -> np.ndarray:
    """One number for the ``run`` consecutive word numbers from each start."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(run):
        key = (key ^ words[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key


def _within(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the values that the ordered array holds."""
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.flatnonzero(ordered[place] == values)


class Items:
    """An index of benchmark items, held by every worker."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, recall: float,
                 seed: int = 11):
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        for item_id, text in items:
            words = words_of(text)
            if words:
                self.items.append((item_id, [self.numbers.setdefault(w, len(self.numbers) + 1)
                                             for w in words]))
        self.edits = [int((1 - similarity) * len(words) + 1e-9) for _, words in self.items]
        sizes = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            size = min(len(words), _STEPPED)
            while size >= _STEPPED and size * 5 // 4 <= len(words):
                size = size * 5 // 4
            sizes[size].append(k)
        self.classes = [self._index(size, members, recall, seed)
                        for size, members in sorted(sizes.items())]

    def _index(self, size: int, members: list[int], recall: float, seed: int) -> ItemClass:
        walks = Walks.draw(size, self._repetitions(size, members, recall, seed), seed)
        words, starts = _joined([self.items[k][1] for k in members])
        held: dict[int, list[int]] = defaultdict(list)
        for repetition in range(len(walks.seeds)):
            for k, key in zip(members, walks.keys(words, starts, repetition).tolist()):
                held[key].append(k)
        lengths = [(len(self.items[k][1]), self.edits[k]) for k in members]
        run = min(-(-(n - edits) // (edits + 1)) for n, edits in lengths)
        runs = np.concatenate([_run_keys(np.array(self.items[k][1]), np.arange(n - run + 1), run)
                               for k, (n, _) in zip(members, lengths)])
        return ItemClass(walks, dict(held), np.array(sorted(held), np.uint64), run, np.unique(runs),
                         max(edits for _, edits in lengths), max(map(sum, lengths)))

    def _repetitions(self, size: int, members: list[int], recall: float, seed: int) -> int:
        """Repetitions that find an item with all its allowed edits at the
        wanted recall, from the share of single walks that find random ones."""
        trial, random = Walks.draw(size, 32, seed + 1), np.random.default_rng(seed)
        edited = []
        for k in members[:200]:
            words = list(self.items[k][1])
            for place in sorted(random.choice(len(words), self.edits[k], replace=False))[::-1]:
                words[place:place + 1] = [[], [0], [0, words[place]]][random.integers(3)]
            edited.append(words + [0] * size)
        plain, changed = _joined([self.items[k][1] for k in members[:200]]), _joined(edited)
        met = np.mean([trial.keys(*plain, r) == trial.keys(*changed, r) for r in range(32)])
        return int(np.ceil(np.log(1 - recall) / np.log(1 - np.clip(met, 0.02, 0.95))))

    def find(self, texts: list[str | None]) -> list[list[dict]]:
        """For every whole text, the items that occur in it, at all their places."""
        number = self.numbers.get
        found, group, held = [], [], 0
        for text in texts:
            group.append([number(w, 0) for w in words_of(text)])
            held += len(group[-1])
            if held > _GROUP_WORDS:
                found += self._find_group(group)
                group, held = [], 0
        return found + self._find_group(group)

    def _find_group(self, texts: list[list[int]]) -> list[list[dict]]:
        """Texts are laid end to end; what a window finds across a border does
        not survive verification, which stays inside one text."""
        if not any(texts) or not self.items:
            return [[] for _ in texts]
        words, begins = _joined(texts)
        unknown = np.append(0, np.cumsum(words == 0))
        spots: dict[tuple[int, int], list[int]] = defaultdict(list)
        known = {}
        for run in {own.run for own in self.classes}:
            places = np.flatnonzero(unknown[run:] == unknown[:-run])
            known[run] = places, _run_keys(words, places, run)
        for own in self.classes:
            size, n = own.walks.size, len(words)
            # An item within its edits keeps a run of its words, and the window
            # has no more unknown words than edits.  Other windows need no walk.
            edge = np.zeros(n + 1, np.int64)
            places, runs = known[own.run]
            kept = places[_within(own.runs, runs)]
            np.add.at(edge, np.maximum(kept - own.reach, 0), 1)
            np.add.at(edge, kept + 1, -1)
            starts = np.flatnonzero(np.cumsum(edge[:-1]))
            strange = unknown[np.minimum(starts + size, n)] - unknown[starts]
            starts = starts[strange <= own.edits]
            if not len(starts):
                continue
            for repetition in range(len(own.walks.seeds)):
                keys = own.walks.keys(words, starts, repetition)
                for hit in _within(own.keys, keys).tolist():
                    text = int(np.searchsorted(begins, starts[hit], "right")) - 1
                    for k in own.members[int(keys[hit])]:
                        spots[text, k].append(int(starts[hit] - begins[text]))
        matches: list[list[dict]] = [[] for _ in texts]
        for (text, k), starts in spots.items():
            matches[text] += self._verify(k, texts[text], sorted(set(starts)))
        return [sorted(m, key=lambda x: (x["first_word"], x["item_id"] or 0)) for m in matches]

    def _verify(self, k: int, text: list[int], starts: list[int]) -> list[dict]:
        """Places of one item that do not overlap.  Where places overlap, the one
        with the fewest edits counts."""
        item_id, item = self.items[k]
        most, found = self.edits[k], []
        waiting = list(self._stretches(starts, len(item) + most))
        while waiting:
            begin, end = waiting.pop()
            end = min(end, len(text))
            if end - begin < len(item) - most:
                continue
            edits, stop = best_match(item, text, begin, end, most)
            if edits > most:
                continue
            own = text[max(begin, stop - len(item) - most):stop][::-1]
            _, length = best_match(item[::-1], own, 0, len(own), edits)
            found.append({"item_id": item_id, "first_word": stop - length, "last_word": stop - 1,
                          "edits": edits})
            waiting += [(begin, stop - length), (stop, end)]
        return found

    @staticmethod
    def _stretches(starts: list[int], reach: int):
        """Join overlapping windows into stretches to verify once."""
        begin, end = max(0, starts[0] - reach), starts[0] + reach
        for start in starts[1:]:
            if start - reach > end:
                yield begin, end
                begin = start - reach
            end = start + reach
        yield begin, end


def passages(text_col: Column, benchmark: DataFrame, id_col: str = "item_id",
             item_col: str = "text", similarity: float = 0.8, recall: float = 0.95,
             slice_chars: int = 4_000_000) -> Column:
    """Array of the benchmark items found in every whole text, once for each place.

    An item is found where a stretch of the text turns into it with edits to at
    most a fifth of its words (at ``similarity`` 0.8).  Each entry has item_id,
    first_word and last_word (word positions in the text) and edits.  Items of
    fewer than five words are thus found as exact copies only.  Items without
    words, NULL items and NULL texts match nothing.  Items are shipped to the
    workers in slices of about ``slice_chars`` characters, so a large benchmark
    takes more passes, not more memory.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(item_col).alias("text")) \
        .where(F.col("text").isNotNull()).distinct()
    total = items.agg(F.sum(F.length("text"))).head()[0] or 0
    slices = max(1, -(-total // slice_chars))
    found = []
    for part in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == part).collect()
        index = Items(sorted(((r.id, r.text) for r in rows), key=repr), similarity, recall)
        found.append(_finder(index)(text_col))
    return found[0] if slices == 1 else F.concat(*found)


def _finder(index: Items):
    def finds(texts: pa.Array) -> pa.Array:
        return pa.array(index.find(texts.to_pylist()), pa.list_(pa.struct([
            ("item_id", pa.int64()), ("first_word", pa.int32()), ("last_word", pa.int32()),
            ("edits", pa.int32())])))

    return F.arrow_udf(finds, _FOUND)
