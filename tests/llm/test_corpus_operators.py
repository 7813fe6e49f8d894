"""Filter audit, packing and collocations against brute force, on small rows
with NULLs, blanks, repeats and clashing columns.  All texts are made up for the
tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sediment.llm import collocations, filter_audit, packing

DOC = "doc_id long, text string, lang string"


def odd_documents(draw: random.Random) -> list[tuple]:
    """Texts from few words, so that phrases and texts recur."""
    words = ["an", "An", "bob", "cat,", "dog.", "\té", "x;y", "NO", "$5", "a'b", "\x1f", "f\x0bg"]
    rows = [(k, " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 40, 300]))), draw.choice(["aa", "bb", None]))
            for k in range(250)]
    copies = [(1000 + k, rows[k][1], rows[k][2]) for k in range(0, 60, 2)]
    long_text = " ".join(draw.choices(words, k=30_000))
    return rows + copies + [(2000, None, "aa"), (2001, "", None), (None, rows[3][1], "aa"), (2002, long_text, "bb"),
                            rows[5], rows[5]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = odd_documents(random.Random(11))
    return rows, spark.createDataFrame(rows, DOC).withColumns(
        {"part": F.lit("mine"), "count": F.lit(1), "row": F.lit(2), "length": F.lit(3), "A": F.lit("a")})


def expected_audit(rows, labels) -> list[tuple]:
    first: dict[str, int] = {}
    for key, text, _ in rows:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    parts = defaultdict(list)
    for key, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": key is not None and key > first[text]}.items() if failed}
        parts[part or ""].append((fails, labels.get(key, (0, 0))))
    found, summed = [], Counter()
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                summed[part, name] += len(gone)
                found.append((part, "".join(order), step, len(left), len(gone),
                              sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                              sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone)))
    return sorted((*row, summed[row[0], row[1][row[2] - 1]]) for row in found)


def test_audit_of_all_filter_orders(spark, documents):
    rows, table = documents
    labels = {k: (k % 2, int(k % 7 == 0)) for k in range(0, 250, 3)}
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (7, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit(table, marks)
    assert sorted(map(tuple, found.collect())) == expected_audit(rows, labels)
    assert filter_audit.audit(table.limit(0), marks.limit(0)).count() == 0


def test_galloping_unions_and_differences(monkeypatch):
    draw = random.Random(2)
    for _ in range(200):
        monkeypatch.setattr(filter_audit, "_STRETCH", draw.choice([1, 2, 7, 1024]))
        a, b = (np.array(sorted(draw.sample(range(300), draw.randint(0, 120))), np.int64) for _ in range(2))
        assert filter_audit.difference(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
        assert filter_audit.union([a, b]).tolist() == sorted(set(a.tolist()) | set(b.tolist()))


def one_by_one(counts: dict[int, int], capacity: packing.Capacity, rule: str) -> int:
    """Number of sequences when pieces are placed singly."""
    limits, scale, left = capacity.limits(), capacity.scale(), []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length ** 2])
        for _ in range(counts[length]):
            room = [k for k, free in enumerate(left) if (free >= need).all()]
            if not room:
                left.append(limits - need)
                continue
            if rule == "norm":
                score = [-((((left[k] - need) / limits) ** 2) @ scale) for k in room]
            else:
                score = [((left[k] / limits) * (need / limits)) @ scale for k in room]
            left[room[int(np.argmax(score))]] -= need
    return len(left)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plan_keeps_every_capacity(rule):
    for seed in range(60):
        draw = random.Random(seed)
        capacity = packing.Capacity(draw.choice([20, 50, 100]), draw.choice([None, 3, 8]), draw.choice([None, 900]))
        longest = min(capacity.tokens, int(capacity.limits()[2] ** 0.5))
        counts = {draw.randint(1, longest): draw.randint(1, 12) for _ in range(draw.randint(1, 15))}
        made = packing.plan(counts, capacity, rule)
        lengths = np.repeat(list(counts), list(counts.values()))
        numbers = np.concatenate([np.arange(n) for n in counts.values()])
        sequence, offset = made.place(lengths, numbers)
        assert made.sequences == one_by_one(counts, capacity, rule)
        for k in range(made.sequences):
            inside = np.argsort(offset[sequence == k])
            held = lengths[sequence == k][inside]
            assert (np.cumsum(held) - held == offset[sequence == k][inside]).all()
            assert ([held.sum(), len(held), (held ** 2).sum()] <= capacity.limits()).all()


def test_packed_documents(spark, documents):
    rows, table = documents
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as definition:
        found = packing.pack_documents(table, definition.read()).collect()
    tokenizer, wanted = Tokenizer.from_file(path), []
    for key, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(key, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes()))
                   for k in range(0, len(ids), 4096)]
    assert Counter(tuple(r)[:5] for r in found) == Counter(wanted)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = itertools.accumulate(length for _, length in sorted(held))
        assert [0, *ends][:-1] == [offset for offset, _ in sorted(held)]
        assert sum(length for _, length in held) <= 4096
    assert len(sequences) == -(-sum(w[3] for w in wanted) // 4096)


def test_slices_of_odd_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        encoder = packing.WordEncoder(definition.read())
    texts = ["é à", "It's don't É, ÀÇ. ŉa İ ΑΣ. ß, a.b ?!.", "x́.  z y ", None, "", "\0a b\0", "a1 2.5 ½² ª.",
             "<|endoftext|>. '''s 's. ll'll", "ſſ ĳ. ǆ ŒUVRE; 漢字。 \x1c\x1d"]
    wanted = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for begin, end in ((0, 9), (1, 5), (4, 9)):
        found = encoder.encode(pa.array(texts)[begin:end])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted[begin:end]


def test_numbers_of_a_length_many_rows_share(spark, monkeypatch):
    monkeypatch.setattr(packing, "_ROWS_PER_GROUP", 50)
    rows = spark.range(1000).select(F.col("id").alias("row"), F.when(F.col("id") < 900, 5).otherwise(6).cast("long")
                                    .alias("length"))
    found = packing.numbered(rows, {5: 900, 6: 100}).groupBy("length").agg(F.sort_array(F.collect_list("number")))
    assert {r[0]: r[1] for r in found.collect()} == {5: list(range(900)), 6: list(range(100))}


def expected_phrases(rows, least: int) -> list[tuple]:
    counts, totals, found = defaultdict(Counter), Counter(), []
    for _, text, part in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[part or "und"] += len(words)
            for n in (1, 2, 3):
                counts[part or "und"].update(" ".join(words[k:k + n]) for k in range(len(words) - n + 1))
    for part, count in counts.items():
        candidates = {p: a for p, a in count.items() if a >= least and " " in p}
        longer = Counter()
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            for inner in [words[:-1], words[1:]] if len(words) == 3 else []:
                longer[" ".join(inner)] = max(longer[" ".join(inner)], a)
        scored = []
        for phrase, a in candidates.items():
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = count[" ".join(words[:k])], count[" ".join(words[k:])]
                cuts.append((10 ** 6 * a * a // (left * right), k, left, right))
            if not longer[phrase] or 100 * longer[phrase] < 50 * a:
                score, _, left, right = min(cuts)
                scored.append((-score, -a, phrase.encode(), phrase, a, left, right, totals[part], score))
        found += [(part, k, *row[3:]) for k, row in enumerate(sorted(scored), 1)]
    return sorted(found)


def test_collocations(spark, documents):
    rows, table = documents
    found = collocations.collocations(table, "lang")
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 10)
    assert collocations.collocations(table.limit(0), "lang").count() == 0


def test_recurring_passages_share_chunks():
    draw = random.Random(4)
    passage = " ".join("".join(draw.choices("abcdef", k=5)) for _ in range(400))
    first, second = (collocations.parse([f"{start} {passage}"]) for start in ("one two", "three"))
    assert len(set(first) & set(second)) >= len(first) - 2 > 10


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 2 * 10 ** 12 + 1, 3 * 10 ** 12 + 7, 5 * 10 ** 12 + 11
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._cut_score("a", "l", "r")).head()[0] == 10 ** 6 * a * a // (left * right)
