"""Removal of lines that many documents repeat, built from DataFrame functions only."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_work_dir, stored

#: Shorter lines (in characters) may be repeated freely.
LEAST_LENGTH = 40
#: Documents that must hold a line before it is removed.
LEAST_DOCUMENTS = 5
#: Parts in which a table of documents passes through the runs.
BATCHES = 4
#: Most lines that are sent to every task because they are too frequent to be joined by hash.
MOST_FREQUENT = 10_000
_SPACE = " \t\n\x0b\f\r"


class LineRuns:
    """Hashes of the lines seen so far, in levelled sorted runs.

    A run is a table that is bucketed and sorted by ``line``, a 64-bit hash; it
    tells how many documents hold the line and the largest ``doc`` among them.
    Each batch adds a run of level 0, and two runs of one level are merged into
    one of the next.  So there are few runs, and all joins between them and
    merges of them work bucket by bucket without a shuffle.
    """

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.least = spark, least_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, str] = {}
        self._tables: list[str] = []

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: ``lines`` has one row per document (``doc``) and different ``line``.

        Where a single run already shows a line in enough documents and in a
        larger one than this batch does, the batch cannot change its fate, so
        the line is left out of the new run.
        """
        own = lines.groupBy("line").agg(F.count("line").alias("n"), F.max("doc").alias("last"))
        for run in self.levels.values():
            settled = (self.spark.table(run).where(F.col("n") >= self.least)
                       .select(F.col("line").alias("known"), F.col("last").alias("known_last")))
            own = own.join(settled.hint("merge"), (F.col("line") == F.col("known")) & (F.col("last") <= F.col("known_last")), "left_anti")
        level, run = 0, self._write(own)
        while level in self.levels:
            run = self._write(self._merged(self.levels.pop(level), run))
            level += 1
        self.levels[level] = run

    def _merged(self, one: str, other: str) -> DataFrame:
        a, b = self.spark.table(one), self.spark.table(other).toDF("line", "m", "later")
        return a.join(b.hint("merge"), "line", "full_outer").select(
            "line", (F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))).alias("n"), F.greatest("last", "later").alias("last"))

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (run.write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", new_work_dir(self.spark, "line-run")).saveAsTable(name))
        self._tables.append(name)
        return name

    def repeated(self) -> DataFrame:
        """Lines that enough documents hold: ``line``, ``n`` (at least that many) and ``last``."""
        runs = [self.levels[level] for level in sorted(self.levels)]
        while len(runs) > 1:
            runs[:2] = [self._write(self._merged(*runs[:2]))]
        return self.spark.table(runs[0]).where(F.col("n") >= self.least)

    def close(self) -> None:
        """Take the runs out of the catalog."""
        for name in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._tables.clear()


def line_hashes(text: Column) -> Column:
    """A hash per line, ignoring outer white space and the case of A-Z; null for short lines."""
    bare = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)))
    return F.transform(bare, lambda line: F.when(
        F.length(line) >= LEAST_LENGTH, F.xxhash64(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))))


def _surplus(places: DataFrame, repeated: DataFrame) -> DataFrame:
    """Places of repeated lines outside the last document that holds them.

    The most frequent lines would each fill one task of a join by hash.  No
    more than MOST_FREQUENT lines can reach their share of all rows, so these
    are sent to every task, and the join by hash has no large groups left.
    """
    total = repeated.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * MOST_FREQUENT >= total
    often = F.broadcast(repeated.where(frequent).select("line", "last"))
    found = places.join(often, "line").unionByName(
        places.join(often, "line", "left_anti").join(repeated.where(~frequent).select("line", "last").hint("merge"), "line"))
    return found.where("doc < last").groupBy("doc", "mark").agg(F.collect_set("place").alias("surplus"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with n_lines, n_dropped and the remaining text ``kept_text``.

    Texts are split at line feeds.  Lines of 40 characters or more that occur
    in five documents or more, whatever their outer white space and the case of
    A-Z, are dropped from all of them but the one with the largest doc_id.  A
    null or empty text is one empty line.  Each row counts as a document; rows
    that share the largest doc_id all keep the line, and a null doc_id is
    smaller than any other.  Lines are told apart by 64-bit hashes.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("mark"))
    path = new_work_dir(spark, "line-hashes")
    (rows.select("doc", "mark", line_hashes(F.col("text")).alias("lines"), F.pmod("mark", F.lit(BATCHES)).cast("int").alias("batch"))
     .write.partitionBy("batch").parquet(path))
    hashed = spark.read.schema("doc long, mark long, lines array<long>, batch int").parquet(path)

    runs = LineRuns(spark)
    try:
        for batch in range(BATCHES):
            runs.add(hashed.where(F.col("batch") == batch).select("doc", F.explode(F.array_distinct("lines")).alias("line"))
                     .where("line is not null"))
        repeated = stored(runs.repeated(), "repeated-lines")
    finally:
        runs.close()

    places = hashed.select("doc", "mark", F.posexplode("lines").alias("place", "line")).where("line is not null")
    surplus = _surplus(places, repeated)
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "surplus")
    kept = F.when(F.col("surplus").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return (rows.join(surplus.hint("shuffle_hash"), ["doc", "mark"], "left").withColumn("lines", lines)
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("surplus"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept_text")))
