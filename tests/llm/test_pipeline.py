"""The corpus pipeline on a table with NULLs, blanks and clashing columns."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_must(spark, sf001, tmp_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").where("item_id = 3").head().text
    host = docs.where("doc_id = 949").head().text
    # Rows made up for the test.
    extra = spark.createDataFrame(
        [(10_001, None, None), (10_002, "", "en"), (10_003, f"{host}\n{leak}", "en"), (10_004, host, "en")],
        "doc_id long, text string, lang string")
    table = docs.unionByName(extra, allowMissingColumns=True).withColumn("fingerprint", F.lit("mine"))
    table.write.parquet(f"{tmp_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf001}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{name}")
        after = spark.read.parquet(f"{tmp_dir}/{name}")
        if name != "tokens":
            assert after.columns == docs.columns
        docs, kept[name] = after, {r.doc_id for r in after.select("doc_id").collect()}
    assert not kept["language"] & {10_001, 10_002}
    assert len(kept["quality"]) > 0.7 * len(kept["language"])
    assert 10_004 not in kept["near_duplicates"] and 949 in kept["near_duplicates"]
    assert 10_003 not in kept["benchmark"] and 949 in kept["tokens"]
    assert docs.where("not intact").isEmpty()


def test_wrong_language_labels_keep_clean_documents(spark):
    draw, alphabets = random.Random(3), {"aa": "abcdefgh", "bb": "hijklmno", "cc": "äöüßpqrs"}
    # Texts made up for the test; about one in 25 has a wrong label.
    rows = []
    for k in range(900):
        lang = draw.choice(list(alphabets))
        text = " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(40))
        rows.append((k, text, lang if draw.randrange(25) else draw.choice(sorted(alphabets.keys() - {lang}))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() > 0.98 * len(rows)


def test_no_task_needs_two_python_workers_for_tokens(spark):
    docs = spark.createDataFrame([(1, "Some words, and some more."), (2, None)], "doc_id long, text string")
    tokens = corpus_pipeline.tokenized(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.intact for r in tokens.collect()] == [True, True]
