"""Named jobs over the document, page and embedding tables.

Each job takes ``(spark, data_dir)`` and applies one operator to the whole of
its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm import (
    collocations, contamination, filter_audit, language, licenses, main_text, maxscore, packing,
    prefix_bpe, quality, simhash, url_filter, warc,
)
from sediment.llm.folds import id_remainder
from sediment.sources.tables import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without what surrounds it."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.fit(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       model.predict(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                "found.accepted")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best vectors by inner product for every fiftieth vector.

    Components are taken as whole numbers, floor(256 * x).
    """
    vectors = read_table(spark, data_dir, "embeddings")
    spoiled = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = vectors.where(~spoiled).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("weights"))
    return maxscore.top_k(scaled.where(F.col("vec_id") % 50 == 0), scaled, k=5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    decoded from them."""
    ranks = prefix_bpe.load_ranks(spark)
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", prefix_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(prefix_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page URL, by rule or by the learned filter."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    return warc.archive(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their places and edits."""
    found = contamination.passages(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", F.explode(found).alias("found")) \
        .select("doc_id", "found.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from all documents, in every order."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        return packing.pack_documents(read_table(spark, data_dir, "documents"), definition.read())


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), "lang") \
        .withColumnRenamed("part", "lang")
