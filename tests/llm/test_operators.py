"""Operators against brute force, exact round trips and held-out accuracy, on
small rows that include NULLs, blanks, ties and repeats.  All texts are made up
for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from sediment.llm import (
    contamination, language, licenses, main_text, maxscore, page_layouts, prefix_bpe, quality,
    simhash, url_filter, warc,
)
from sediment.llm.folds import mean_model
from sediment.operators.components import connected_components

DOC = "doc_id long, text string"


@pytest.fixture(scope="module")
def ranks(spark):
    return prefix_bpe.load_ranks(spark)


def sentence(draw: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def test_main_text_of_varied_pages():
    model = main_text.train()
    page = """<html><body><nav><ul><li><a href=/a>Home</a></ul></nav><div class=sidebar><p>See also</p></div>
        <article><h1>A &amp; B</h1><p>One\n two<br>three <b>bold<p>Four</article>
        <div class="comments"><p>Nice post</p></div><script>var t="</p>";</script><footer>end</footer>"""
    assert main_text.extract([page, None, "", "<p>"], model) == ["A & B\nOne two three bold\nFour", "", "", ""]
    draw, right = random.Random(5), 0
    for _ in range(150):
        page = page_layouts.labelled_page(draw)
        wanted = "\n".join(" ".join("".join(b.text).split()) for b in main_text.blocks_of(page)
                           if b.main and b.text)
        right += main_text.extract([page], model) == [wanted]
    assert right > 120


def test_head_without_end_tag():
    model = main_text.train()
    head = "<html><head><meta charset=utf-8><title>Title</title><style>p {}</style><noscript>None</noscript>"
    body = "<article><h1>Heading</h1><p>One two three four</p><p>Five six seven</p></article>"
    wanted = ["Heading\nOne two three four\nFive six seven"]
    for between in ("</head><body>", "<body>", ""):
        assert main_text.extract([head + between + body], model) == wanted


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(k, "one two three", "en") for k in range(30)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([("½ ² 12_",), ("é",)], "text string")
    assert [r[0] for r in odd.select(language.fit(docs).predict(F.col("text"))["lang"]).collect()] == ["und", "en"]


def test_dropped_block_drops_everything_inside():
    blocks = main_text.blocks_of("<body><div>out<p>in</p></div><p>kept</p></body>")
    odds = np.array([5.0 if b.tag != "div" else -30.0 for b in blocks])
    assert main_text.decode(blocks, odds) == ["kept"]


def test_quality_ranks_held_out_documents(spark):
    draw = random.Random(1)
    good = [(k, sentence(draw, draw.randint(3, 80)), 1) for k in range(0, 300, 2)]
    bad = [(k, "BUY NOW!!! " * draw.randint(2, 30), 0) for k in range(1, 300, 2)]
    rows = spark.createDataFrame(good + bad, DOC + ", quality int")
    train, rest = rows.where("doc_id < 200"), rows.where("doc_id >= 200")
    model = quality.fit(train.drop("quality"), train.select("doc_id", "quality"))
    scored = rest.select("quality", model.score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (3, "x" * 300_000)], DOC)
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(F.col("text"))).collect())
    empty = quality.fit(train.limit(0).drop("quality"), train.select("doc_id", "quality").limit(0))
    assert odd.select(empty.score(F.col("text"))).distinct().collect()[0][0] == 0.5


def test_quality_cut_counts_every_labelled_document(spark):
    draw = random.Random(4)
    # Texts made up for the test: bad ones hold more capitals, but not always.
    rows = [(k, " ".join(draw.choice(["word", "Word", "WORD", "other"][mark:]) for _ in range(draw.randint(2, 40))),
             1 - mark) for k in range(15_000) for mark in [int(k % 3 == 0)]]
    docs = spark.createDataFrame(rows, DOC + ", quality int")
    model = quality.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    refused = docs.where(model.score(F.col("text")) < 0.5).agg(F.count("*"), F.avg("quality")).head()
    assert abs(refused[0] - 5_000) <= 25  # equal texts share a strength
    assert refused[1] < 0.5


def test_quality_cut_is_the_exact_quantile(spark):
    draw = np.random.default_rng(6)
    values = np.concatenate([draw.normal(size=3000), 1e-9 * draw.normal(size=3000)])
    table = spark.createDataFrame([(float(v), 1, 0) for v in values], "strength double, bad long, good long")
    ordered = np.sort(values)
    for rank in (1, 2500, 4000, 5999):
        cut = quality.quantile_cut(table, (1 / 6000, 0.0), rank / 6000)
        assert ordered[rank - 1] < cut < ordered[rank]


def test_language_accuracy_and_rejection(spark):
    draw = random.Random(2)
    alphabets = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "äöüßpqrs"}
    rows = [(k, sentence(draw, draw.randint(2, 60), alphabets[lang]), lang)
            for k, lang in enumerate(list(alphabets) * 100)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "words", None)],
                                  DOC + ", lang string")
    model = language.fit(table.where("doc_id < 200 or doc_id >= 900"))
    found = table.where("doc_id between 200 and 299") \
        .select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in found]) > 0.97
    for text in (None, "", "12 345 !?"):
        assert model.predict_one(text) == ("und", 0.0)
    assert language.fit(table.limit(0)).predict_one("abc") == ("und", 0.0)


def test_language_learns_from_every_document_however_long(spark):
    # Texts made up for the test; one language has long documents only.
    rows = [(k, "hijk lmno " * 3000, "long") for k in range(60)] + [(k, "abcd efgh", "short") for k in range(60, 9000)]
    table = spark.createDataFrame(rows, DOC + ", lang string")
    assert language.fit(table).predict_one("lmno hijk")[0] == "long"

    def seen(group, labels):
        return np.bincount([int(t) for t in group["text"].to_pylist()], minlength=9000).astype(float)

    numbers = spark.range(9000).selectExpr("id doc_id", "string(id) text", "if(id < 9, 'rare', 'common') lang")
    labels, mean = mean_model(numbers, "doc_id", ["text"], "lang", seen)
    assert labels == ["common", "rare"]
    assert np.allclose(mean[:9], 1) and np.allclose(mean[9:], 1 / 3)


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (700, 6))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, [1]),
                                                                (800, None), (801, []), (802, [3])]
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    found = maxscore.top_k(table.where("vec_id % 50 = 0"), table, k=5, block_size=100, query_block=4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    held = [(i, np.array(w + [0] * (6 - len(w)))) for i, w in rows if i is not None and w is not None]
    for query, own in [(q, w) for q, w in held if q % 50 == 0]:
        best = sorted((-int(own @ w), i) for i, w in held if i != query)[:5]
        assert [got[query, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert maxscore.top_k(table.limit(0), table).isEmpty()


def test_bpe_equals_the_merge_loop(spark, ranks):
    usual = tiktoken.Encoding("usual", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    encoder, draw = prefix_bpe.Encoder(ranks), random.Random(4)
    texts = ["".join(draw.choices("the inóñ日本 \n\t1'!&", k=draw.randint(0, 60))) for _ in range(2000)]
    for text in [*texts, "a" * 5000, "<|endoftext|>", ""]:
        assert encoder.encode(text).tolist() == usual.encode_ordinary(text)
    rows = spark.createDataFrame([(1, texts[5]), (2, None), (3, "")], DOC)
    ids = rows.withColumn("ids", prefix_bpe.encode(spark, F.col("text"), ranks))
    back = ids.select("text", prefix_bpe.decode(spark, F.col("ids"), ranks).alias("data")).collect()
    assert all((r.text or "").encode() == bytes(r.data) for r in back)


def test_prefix_table_appends_and_edits(ranks):
    vocabulary = prefix_bpe.Vocabulary(ranks)
    table = prefix_bpe.PrefixTable(vocabulary, b"international")
    table.append(b"isation" * 40)
    assert table.last == prefix_bpe.PrefixTable(vocabulary, table.data).last
    computed = table.replace(20, 23, b"xy")
    assert table.last == prefix_bpe.PrefixTable(vocabulary, table.data).last
    assert computed < 80


def test_url_rules_and_learned_verdict(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "net/": "block"}
    urls = [(1, "https://A.Example.ORG/es/1?q"), (2, "http://example.org/en"), (3, "x.net/a"), (4, None),
            (5, "ftp://x.net"), (6, "http://myexample.org/es/"), (7, "http://x.com/a#b/c"), (7, "")]
    found = url_filter.judge(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()
    by_id = {r.page_id: r for r in found}
    assert [by_id[k].rule for k in range(1, 8)] == ["example.org/es/", "org/", None, None, None, "org/", None]
    assert (by_id[1].host, by_id[1].path) == ("a.example.org", "/es/1") and by_id[3].host == ""
    assert len(found) == 8 and {r.verdict for r in found} <= {"allow", "block"}
    names = [(f"{word}{k}.example", f"/{k}", int(word == "casino"))
             for word in ("casino", "garden") for k in range(200)]
    model = url_filter.train([n for n in names if n[1][-1] != "7"])
    totals = [model.weights[url_filter.ngram_slots(h, p)].sum() for h, p, _ in names if p[-1] == "7"]
    assert all((t > 0) == y for t, (*_, y) in zip(totals, [n for n in names if n[1][-1] == "7"]))


def test_licence_notices(spark):
    draw = random.Random(6)
    rows = [(k, sentence(draw, 30) + "\n" + sentence(draw, 5)) for k in range(200)]
    notices = {1000: ("mit", "Released under the MIT License."),
               1001: ("apache-2.0", "text\nLicensed under the Apache License, Version 2.0."),
               1002: ("cc-by-nc", "Licensed under CC BY-NC 4.0.")}
    rows += [(k, text) for k, (_, text) in notices.items()]
    rows += [(1003, None), (1004, ""), (1005, "He has a fishing license and a driving license.")]
    found = licenses.scan(spark.createDataFrame(rows, DOC)).collect()
    assert {r.doc_id: r.family for r in found} == {k: family for k, (family, _) in notices.items()}


def test_wrapped_licence_notices(spark):
    draw = random.Random(14)
    bsd = """BSD 3-Clause License

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
    gpl = """# it under the terms of the GNU
# General Public License as
# published by the Free Software
# Foundation, either version 3"""
    rows = [(k, sentence(draw, 30) + "\n" + sentence(draw, 5)) for k in range(200)]
    rows += [(1000, bsd), (1001, f"{sentence(draw, 30)}\n{gpl}\n{sentence(draw, 30)}"),
             (1002, "Released under the MIT License.\nReleased under the MIT License.")]
    found = licenses.scan(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == \
        [(1000, 2, "bsd"), (1001, 1, "gpl"), (1002, 0, "mit"), (1002, 1, "mit")]
    assert {r.notice for r in found if r.doc_id == 1001} == {gpl.rsplit(",")[0] + ", either version 3"}


@pytest.fixture(scope="module")
def license_model(spark):
    return licenses.fit(spark)


def test_licence_families_are_told_apart(spark, license_model):
    """Made-up files with the usual notices, and sentences that grant nothing."""
    lesser = """This library is free software; you can redistribute it and/or modify it
under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1"""
    mit = "MIT License\n\nCopyright (c) 2020 X\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy"
    texts = {
        lesser: [(1, "lgpl")], mit: [(4, "mit")], "MIT License": [(0, "mit")],
        "under the terms of the GNU Affero General Public License": [(0, "agpl")],
        "This work is licensed under CC BY-NC-SA 4.0.": [(0, "cc-by-nc-sa")],
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": [(0, "cc-by-nc-nd")],
        "Licensed under a Creative Commons Attribution-Non-Commercial 4.0 License": [(0, "cc-by-nc")],
        "Licensed under the Mozilla Public License 2.0": [(0, "mpl")],
        "// SPDX-License-Identifier: EPL-2.0": [(0, "epl")], "# SPDX-License-Identifier: MIT": [(0, "mit")],
        "# SPDX-License-Identifier: GPL-3.0-or-later": [(0, "gpl")],
        "Offered under the ISC licence.": [(0, "isc")],
        "Licensed under the MIT License or the Apache License, Version 2.0": [(0, "apache-2.0"), (0, "mit")],
        "word " * 5000 + "released under the BSD 3-Clause License" + " word" * 5000: [(0, "bsd")],
        "She held a seminar about the MIT License.": [], "The commit licensed nobody.": [],
        "You should have received a copy of the GNU General Public License.": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), DOC)
    found = licenses.scan(rows, license_model).collect()
    for k, wanted in enumerate(texts.values()):
        assert sorted((r.paragraph, r.family) for r in found if r.doc_id == k) == wanted, list(texts)[k][:80]


def test_document_with_very_many_notices(spark, license_model):
    line = "Released under the MIT License."
    rows = spark.createDataFrame([(1, "\n".join([line, "plain"] * 20_000))], DOC)
    found = licenses.scan(rows, license_model).agg(F.count("*"), F.count_distinct("paragraph"), F.max("paragraph")).head()
    assert tuple(found) == (20_000, 20_000, 39_998)


def test_archive_round_trip(spark, tmp_dir):
    page = "<p>Zoë said hello</p>" * 20
    rows = [(5, "http://a/ü b", page), (3, "http://b", page), (4, None, page), (1, "http://c", "short"),
            (2, "http://d\r\nX: y", "short"), (6, "http://e", None), (None, "http://f", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write(pages.repartition(3), tmp_dir + "/all", archive_bytes=500)
    found = {r.page_id: r for r in warc.read(index, tmp_dir + "/all").collect()}
    assert len(found) == 7
    for page_id, url, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.url, r.payload_bytes) == (url, len(payload))
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.refers_to == (3 if page_id in (4, 5) else None)
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload
    some = warc.read(index.where("page_id in (1, 5)"), tmp_dir + "/all")
    assert {r.page_id for r in some.collect()} == {1, 5}
    assert warc.archive(pages.limit(0)).isEmpty()


def test_benchmark_items_with_edits(spark):
    draw = random.Random(7)
    items = [(k, sentence(draw, draw.randint(12, 50))) for k in range(40)]
    rows, wanted = [(0, None), (1, ""), (2, sentence(draw, 500))], {}
    for k, (item, text) in enumerate(items):
        words = text.split()
        for place in sorted(draw.sample(range(len(words)), len(words) // 10), reverse=True):
            words[place:place + 1] = draw.choice(([], ["zzz"], ["zzz", words[place]]))
        rows.append((10 + k, f"{sentence(draw, 70)}\n{' '.join(words).upper()}, {sentence(draw, 9)}"))
        wanted[10 + k] = item
    bench = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    found = spark.createDataFrame(rows, DOC).select(
        "doc_id", F.explode(contamination.passages(F.col("text"), bench)).alias("m")).collect()
    got = {r.doc_id: r.m.item_id for r in found}
    assert set(got.items()) <= set(wanted.items()) and len(got) >= 38
    assert all(70 <= r.m.first_word + r.m.edits for r in found)
    sliced = contamination.passages(F.col("text"), bench, slice_chars=1500)
    assert spark.createDataFrame(rows, DOC).select(F.explode(sliced)).count() == len(found)


def test_short_benchmark_items():
    items = ["Who wrote Hamlet?", "Paris", "What is the capital of Peru?", "日本の首都はどこですか。", "水は何度で沸騰しますか", "?!"]
    index = contamination.Items(list(enumerate(items)), similarity=0.8, recall=0.95)
    draw = random.Random(12)
    texts = [f"{sentence(draw, 20)} {item} {sentence(draw, 20)}" for item in items]
    found = index.find([*texts, "who really wrote Hamlet", "問い：日本の首部はどこですか？", None])
    assert [[(m["item_id"], m["edits"]) for m in ms] for ms in found] == \
        [[(0, 0)], [(1, 0)], [(2, 0)], [(3, 0)], [(4, 0)], [], [], [(3, 1)], []]
    assert (found[0][0]["first_word"], found[0][0]["last_word"]) == (20, 22)


def test_repeated_benchmark_items():
    draw = random.Random(13)
    item = sentence(draw, 12)
    edited = item.replace(item.split()[5], "zzz")
    index = contamination.Items([(1, item), (2, "Paris")], similarity=0.8, recall=0.95)
    text = " ".join([sentence(draw, 30), edited, item, item, sentence(draw, 50), edited, "paris paris"])
    found = [(m["item_id"], m["first_word"], m["last_word"], m["edits"]) for m in index.find([text])[0]]
    assert found == [(1, 30, 41, 1), (1, 42, 53, 0), (1, 54, 65, 0), (1, 116, 127, 1),
                     (2, 128, 128, 0), (2, 129, 129, 0)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_equal_the_definition():
    draw = random.Random(8)
    for text in [None, "", " \n", "One", "a b", "É b c d", *(sentence(draw, n) for n in (3, 90, 900))]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_keys_find_every_pair_two_bits_apart(spark):
    draw = random.Random(9)
    values = {draw.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for bits in ((draw.randrange(64),), draw.sample(range(64), 2), draw.sample(range(64), 3)):
            values.add(value ^ sum(1 << b for b in bits))
    signed = [int(np.uint64(v).astype(np.int64)) for v in sorted(values)]
    table = spark.createDataFrame(list(enumerate(signed)), "first long, fingerprint long")
    found = {tuple(sorted(r)) for r in simhash.links(table).collect()}
    wanted = {(i, j) for j, y in enumerate(signed) for i, x in enumerate(signed[:j])
              if ((x ^ y) & (1 << 64) - 1).bit_count() <= 2}
    assert found == wanted and len(wanted) > 120


def test_near_duplicate_groups(spark):
    draw = random.Random(10)
    text = sentence(draw, 200)
    rows = [(5, text), (3, text.upper()), (9, text.replace(" ", "\n")), (1, None), (2, ""), (8, sentence(draw, 50)),
            (None, text)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == \
        {(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (8, 8), (None, 3)}
    assert simhash.near_duplicates(spark.createDataFrame([], DOC)).isEmpty()


def test_large_link_tables_are_merged_to_the_same_components(spark):
    # A chain, a star, a pair and a link to itself.
    links = [(k, k + 1) for k in range(100, 160)] + [(9, k) for k in range(10, 40)] + [(80, 70), (5, 5)]
    wanted = {**{k: 100 for k in range(100, 161)}, **{k: 9 for k in range(9, 40)}, 80: 70, 70: 70}
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in connected_components(table, large=20).collect()} == wanted


def test_components_of_chains(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 99), (99, 98), (7, 7), (98, 100)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(1, 41), 1),
                                                    **dict.fromkeys((98, 99, 100), 98)}
