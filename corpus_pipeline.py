"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept, reads what it
needs besides from ``folder``, and its result is written before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import contamination, packing, quality, secrets, similar
from eventlake.llm.queries import tokenizer_path
from eventlake.session import new_work_dir


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.without_junk(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return similar.without_copies(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return contamination.without_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.without_secrets(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(spark, docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_junk),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
