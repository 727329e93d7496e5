"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (contamination, hmm, language, lines, packing, quality, secrets,
                           similar, source_audit, toxicity, warc, whitening)

#: Probability from which a document counts as toxic; missing one costs more than a second look.
TOXIC_FROM = 0.3


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, placed in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, secrets.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known pattern, their digest, and all spans."""
    found = secrets.secret_spans(spark, _table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of(i).alias(f"n_{secrets.KINDS[i]}") for i in range(3)),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), of(3).alias("n_random"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the document's language, and verdict of every document."""
    return quality.quality_report(spark, _table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar.similar_documents(spark, _table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", "text_id", "n_linked_texts")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of every page after they were written and read back."""
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as bigint)")
    return warc.archive_pages(spark, _table(spark, folder, "pages")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the place in both."""
    return contamination.benchmark_leaks(
        spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return language.identify_languages(
        spark, _table(spark, folder, "pages"), _table(spark, folder, "documents"))


def sequence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a hidden Markov model and a unigram model."""
    return hmm.score_documents(spark, _table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for every document."""
    labels = _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    found = toxicity.toxicity(_table(spark, folder, "documents"), labels, ["low_quality", "toxic"])
    return found.select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"),
                        (F.col("toxic") >= TOXIC_FROM).alias("toxic"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each one."""
    return source_audit.audit_sources(spark, _table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because many documents repeat them, and a digest of the rest."""
    return lines.without_repeated_lines(spark, _table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(spark, _table(spark, folder, "embeddings"))
