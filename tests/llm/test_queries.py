"""The named jobs on small tables that the tests write, against plain Python.
All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from sediment.llm import prefix_bpe, queries


def write(rows: list[tuple], schema: str, spark, folder: str, name: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_neighbours_of_scaled_vectors(spark, tmp_dir):
    draw = random.Random(3)
    vectors = {k: [draw.uniform(-1, 1) for _ in range(6)] for k in range(120)}
    vectors[7] = vectors[8] = vectors[9]
    spoiled = {200: [math.nan] * 6, 250: [math.inf] + [0.0] * 5, 300: None, 350: [None] + [0.5] * 5}
    write(list({**vectors, **spoiled}.items()), "vec_id long, embedding array<float>", spark, tmp_dir, "embeddings")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_dir}/embeddings.parquet").collect()}
    whole = {k: [math.floor(256 * x) for x in stored[k]] for k in vectors}
    wanted = set()
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[k])), k) for k in whole if k != query)
        wanted |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores[:5], 1)}
    found = queries.embedding_neighbours(spark, tmp_dir).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == wanted and len(found) == 15


def test_url_rules(spark, tmp_dir):
    urls = {"http://A.org/x": ("a.org", "/x", "org/", "allow"),
            "http://example.org/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
            "https://www.Example.org/en/12#a": ("www.example.org", "/en/12", "example.org/en/1", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", "allow"),
            "http://shop.com/de/a": ("shop.com", "/de/a", "com/de/", "block"),
            "http://shop.com/en": ("shop.com", "/en", None, None),
            "no address": ("", "", None, None), None: ("", "", None, None)}
    write([(k, url, "") for k, url in enumerate(urls)], "page_id long, url string, html string", spark, tmp_dir, "pages")
    found = {r.page_id: r for r in queries.page_url_verdicts(spark, tmp_dir).collect()}
    assert len(found) == len(urls)
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        r = found[k]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_token_digests(spark, tmp_dir):
    texts = ["It's 12 o'clock", None, "", "naïve ½ 日本\n\n  x"]
    write(list(enumerate(texts)), "doc_id long, text string", spark, tmp_dir, "documents")
    encoder = prefix_bpe.Encoder(prefix_bpe.load_ranks(spark))
    for r in queries.document_tokens(spark, tmp_dir).collect():
        ids = encoder.encode(texts[r.doc_id]).tolist()
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_one_encoder_for_equal_vocabularies():
    class Shared:
        def __init__(self):
            self.value = {bytes([k]): k for k in range(256)}

    made = {id(prefix_bpe._encoder(s, prefix_bpe._digest(s.value), ".")) for s in (Shared(), Shared())}
    assert len(made) == 1
