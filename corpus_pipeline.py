"""Cleaning of a document corpus for training, stage by stage.

Every stage takes the session, the documents its predecessor kept and the
folder of the shared tables, and returns the documents it keeps.  The last
stage returns their tokens.  ``run`` writes each stage's result to the shared
checkpoint folder and hands the stored table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm import contamination, language, prefix_bpe, quality, simhash
from sediment.session import scratch_root
from sediment.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    return docs.where(language.fit(docs).predict(F.col("text"))["accepted"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the quality cut."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows without an id stay, and so do repeated rows of a kept id.
    """
    repeats = simhash.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id"))
    return docs.join(repeats.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, up to small edits."""
    found = contamination.passages(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text.

    The ids are stored before they are decoded.  In one job, every task would
    hold two Python workers at a time, one for each direction.
    """
    ranks, root = prefix_bpe.load_ranks(spark), scratch_root(spark, "tokens")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("digest"),
                prefix_bpe.encode(spark, F.col("text"), ranks).alias("token_ids")).write.parquet(root)
    encoded = spark.read.parquet(root)
    decoded = prefix_bpe.decode(spark, F.col("token_ids"), ranks)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.sha2(decoded, 256) == F.col("digest")).alias("intact"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    root, docs = scratch_root(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
