"""Clean a document table and prepare it for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and
the folder of the other tables. All stages but the last return documents with
the same columns; the last one returns their token counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm import byte_bpe, decontamination, secret_scan, simhash, toxicity
from tickline.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the clause grammar scores as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents in which a twentieth of the words or more come from benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts and count the characters anew."""
    masked = secret_scan.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, with their digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
