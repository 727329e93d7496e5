"""Near-duplicate join: texts whose sets of word n-grams overlap strongly.

MinHash values of a text are cut into bands; texts that agree on a whole band
meet in a bucket, where their full n-gram sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.operators.components import connected_components
from eventlake.session import new_work_dir

#: Texts of one bucket that are compared at once; larger buckets are cut into
#: blocks and every pair of blocks is compared in a task of its own.
BLOCK = 1000


def banding(similarity: float, recall: float, most_hashes: int = 96) -> tuple[int, int]:
    """Numbers of bands and rows: the most rows a band can have while a pair of
    this similarity still shares a band with probability ``recall``."""
    for rows in range(most_hashes, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def _signatures(size: int, bands: int, rows: int):
    seeds = np.random.default_rng(6).integers(0, 2**63, bands * rows).astype(np.uint64) | np.uint64(1)
    weights = np.random.default_rng(7).integers(0, 2**63, rows).astype(np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            text, offsets = words.buffers(batch["text"])
            keys, sets = [], []
            for a, b in words.slices(offsets):
                part, at = text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                starts, ends, first = words.spans(part, at)
                grams, at = words.shingles(words.hashes(part, starts, ends), first, size)
                full = np.flatnonzero(np.diff(at))
                low = np.zeros((b - a, bands * rows), np.uint64)
                for i, seed in enumerate(seeds if len(full) else ()):
                    low[full, i] = np.minimum.reduceat(grams * seed, at[full])
                band = (words.mix(low).reshape(b - a, bands, rows) * weights).sum(2, dtype=np.uint64)
                filled = set(full.tolist())
                short = (grams >> np.uint64(32)).astype(np.uint32)
                keys += [band[i].tobytes() if i in filled else None for i in range(b - a)]
                sets += [np.unique(short[at[i]:at[i + 1]]).tobytes() for i in range(b - a)]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(range(row, row + len(batch)), pa.int64()),
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "bands": pa.array(keys, pa.binary()), "grams": pa.array(sets, pa.binary())})
            row += len(batch)

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two of these sets of distinct values."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((n, n), np.float32)
    if n == 2:
        both = np.sort(np.concatenate(sets))
        out[0, 1] = out[1, 0] = np.count_nonzero(both[1:] == both[:-1])
    elif n:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(n), sizes)
        shared = np.flatnonzero(np.bincount(column, minlength=len(values)) > 1)
        place = np.full(len(values), -1)
        place[shared] = np.arange(len(shared))
        column = place[column]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for low in range(0, len(shared), 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            has = np.zeros((n, min(4096, len(shared) - low)), np.float32)
            has[owner[a:b], column[a:b] - low] = 1
            out += has @ has.T
    out[np.arange(n), np.arange(n)] = sizes
    return out


def _links_in_group(group: pd.DataFrame, similarity: float) -> dict[str, np.ndarray] | None:
    """Linked texts of a bucket, or of two blocks of it.

    A pair that shares several bands counts only in the first of them.
    """
    sets = [np.frombuffer(g, np.uint32) for g in group["grams"]]
    size = np.array([len(s) for s in sets], np.float32)
    both = overlaps(sets)
    linked = both >= np.float32(similarity) * (size[:, None] + size[None, :] - both) - 1e-3
    np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    peer = np.arange(len(sets))
    while True:
        lower = np.minimum(peer, np.where(linked, peer[None, :], len(sets)).min(1))
        lower = lower[lower]
        if (lower == peer).all():
            break
        peer = lower
    band = int(group["band"].iloc[0])
    keys = np.stack([np.frombuffer(b, np.uint64) for b in group["bands"]])
    for earlier in range(band):
        linked &= keys[:, None, earlier] != keys[None, :, earlier]
    if group["left"].iloc[0] != group["right"].iloc[0]:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    rows, copies = group["row"].to_numpy(), group["copies"].to_numpy()
    return {"row": rows, "peer": rows[peer], "texts": linked.sum(1), "docs": linked @ copies}


_GROUP = ["band", "key", "left", "right"]


def _links(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, found = None, []

        def emit():
            table = {k: np.concatenate([f[k] for f in found]).astype(np.int64) for k in found[0]}
            found.clear()
            return pa.RecordBatch.from_pydict(table)

        def all_batches():
            yield from (b.to_pandas() for b in batches)
            yield None

        for frame in all_batches():
            last = frame is None
            frame = rest if last else frame if rest is None else pd.concat([rest, frame])
            if frame is None or not len(frame):
                continue
            key = frame[_GROUP].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            ends = [*cuts.tolist(), *([len(frame)] if last else [])]
            start = 0
            for end in ends:
                if (links := _links_in_group(frame.iloc[start:end], similarity)) is not None:
                    found.append(links)
                start = end
            rest = frame.iloc[start:]
            if found:
                yield emit()

    return run


def similar_documents(spark: SparkSession, docs: DataFrame, size: int = 5,
                      similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document with its class of near copies and its links.

    ``docs`` has doc_id and text; other columns are ignored.  Two documents
    are linked when their texts are equal, or when the Jaccard similarity of
    their sets of ``size``-word runs is at least ``similarity``.  Classes are
    the connected components of the links.  Returns

    * doc_id,
    * class_id: the smallest doc_id of the class (null if it has none),
    * text_id: the smallest doc_id with the same text,
    * n_links: the number of other documents linked with this one,
    * n_linked_texts: the number of different texts among them.
    * text_hash: the MD5 digest of the text,
    * is_first: true for exactly one row of each class.

    Equal texts are collapsed before anything is compared, so a group of
    copies costs as much as one text.  Texts without a word, null included,
    are linked only with equal texts (null counts as empty).  A bucket is
    never expanded into pairs of rows: its texts are compared as matrices,
    large buckets in blocks.  Sets hold 32-bit hashes of the runs; in texts
    of 20,000 words the expected number of false matches is below 0.1.
    """
    bands, rows = banding(similarity, recall)
    work = new_work_dir(spark, "similar")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    (texts.withColumn("text_hash", F.md5("text"))
     .mapInArrow(_signatures(size, bands, rows),
                 "row long, doc_id long, text_hash string, bands binary, grams binary")
     .write.parquet(f"{work}/signatures"))
    signed = spark.read.parquet(f"{work}/signatures")

    (signed.groupBy("text_hash").agg(F.min("row").alias("row"), F.count("row").alias("copies"),
                                     F.min("doc_id").alias("text_id"))
     .write.parquet(f"{work}/texts"))
    distinct = spark.read.parquet(f"{work}/texts")
    keyed = (signed.where("bands is not null").select("row", "bands")
             .join(distinct.select("row", "copies"), "row")
             .select("row", "copies", F.posexplode(F.transform(
                 F.sequence(F.lit(0), F.lit(bands - 1)),
                 lambda i: F.substring("bands", i * 8 + 1, F.lit(8)))).alias("band", "key"))
             .withColumn("key", F.conv(F.hex("key"), 16, -10).cast("long")))

    # Near copies share many bands: of buckets with the same texts the first is enough.
    buckets = (keyed.groupBy("band", "key")
               .agg(F.count("row").alias("n"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("sum"),
                    F.bit_xor(F.xxhash64("row", F.lit(1))).alias("xor"))
               .where("n > 1").groupBy("n", "sum", "xor")
               .agg(F.min(F.struct("band", "key")).alias("first")).select("first.*", "n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (keyed.join(buckets, ["band", "key"])
               .withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
               .select("row", "copies", "band", "key", "block",
                       F.least("block", "other").alias("left"),
                       F.greatest("block", "other").alias("right")))
    (members.join(signed.select("row", "bands", "grams"), "row")
     .repartition(*_GROUP).sortWithinPartitions(*_GROUP)
     .mapInArrow(_links(similarity), "row long, peer long, texts long, docs long")
     .write.parquet(f"{work}/links"))
    links = spark.read.parquet(f"{work}/links")

    classes = connected_components(links.select(F.col("row").alias("u"), F.col("peer").alias("v")))
    counts = links.groupBy("row").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    placed = (distinct.join(classes.withColumnRenamed("u", "row"), "row", "left")
              .join(counts, "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    heads = placed.groupBy("component").agg(F.min("text_id").alias("class_id"))
    by_text = (placed.join(heads, "component")
               .select("text_hash", "class_id", "text_id", "component",
                       (F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("texts", F.lit(0)).alias("n_linked_texts")))
    return (signed.select("row", "doc_id", "text_hash").join(by_text, "text_hash")
            .select("doc_id", "class_id", "text_id", "n_links", "n_linked_texts", "text_hash",
                    (F.col("row") == F.col("component")).alias("is_first")))


def without_copies(spark: SparkSession, docs: DataFrame, size: int = 5, similarity: float = 0.8,
                   recall: float = 0.999) -> DataFrame:
    """``docs`` with one row of each class of :func:`similar_documents`, all columns unchanged."""
    first = (similar_documents(spark, docs, size, similarity, recall).where("is_first")
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("doc_id").cast("long").alias("_own_id"),
                       F.md5(F.coalesce("text", F.lit(""))).alias("_own_hash"))
    return (rows.join(first, (F.col("_hash") == F.col("_own_hash")) & F.col("_id").eqNullSafe(F.col("_own_id")))
            .dropDuplicates(["_own_hash", "_own_id"]).select("_doc.*"))
