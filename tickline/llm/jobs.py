"""The text operators applied to the tables of a data folder.

Every job is a function of the session and the folder that holds the tables
``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and
``embeddings`` as ``<name>.parquet``. Each covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import byte_bpe, decontamination, html_extraction, lexical_search, packing, paragraph_dedup, quality, secret_scan, simhash, toxicity, vector_search

#: One document in so many is held out of training.
FOLDS = 5


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(key: str = "doc_id"):
    return (F.crc32(F.col(key).cast("string")) % FOLDS == 0).alias("held_out")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, base_dir, "documents")
    scored = toxicity.score_toxicity(docs, docs.filter(~held_out()), read(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(), "score", "predicted")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, base_dir, "documents")
    scored = quality.score_quality(docs, docs.filter(~held_out()), read(spark, base_dir, "labels"))
    return scored.select("doc_id", held_out(), "score", "predicted")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(read(spark, base_dir, "documents"), ranks)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each known shape every document holds, and all spans."""
    found = secret_scan.scan_secrets(read(spark, base_dir, "documents"))
    known = [kind for kind, *_ in secret_scan.KNOWN_SHAPES]

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in known]
    base = F.filter("secrets", lambda s: s["kind"].isin(known))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and in which."""
    found = decontamination.contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    items = F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", *items, "contaminated")


def whole_steps(vector: Column | str) -> Column:
    """The components of a vector in steps of 1/256, as whole numbers."""
    return F.transform(vector, lambda x: F.floor(256 * x.cast("double")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, over components in steps of 1/256."""
    rows = read(spark, base_dir, "embeddings").filter(vector_search.usable(F.col("embedding")))
    vectors = rows.select("vec_id", whole_steps("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(read(spark, base_dir, "pages"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long paragraphs that documents share, and which of each group to keep."""
    return paragraph_dedup.repeated_paragraphs(read(spark, base_dir, "documents"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(read(spark, base_dir, "documents"), vocabulary)
