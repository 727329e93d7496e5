"""How the sources of each language differ in their use of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.session import stored

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000
#: Terms listed per source.
LISTED_TERMS = 200
#: Pairs of sources that a task evaluates at once.
PAIRS_AT_ONCE = 1_000_000
#: Parts in which the sources of a language are compared with all others.
SALTS = 16
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERMS = "lang string, source string, term string, n long, docs long"


def find_terms(text: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters and non-ASCII characters, A-Z in lower case, and the text of each."""
    letters = _LETTER[text]
    starts = letters.copy()
    starts[1:] &= ~letters[:-1]
    full = offsets[:-1][np.diff(offsets) > 0]
    starts[full] = letters[full]
    at = np.flatnonzero(starts)
    place = np.cumsum(letters)
    bounds = np.append(place[at] - 1, place[-1] if len(place) else 0).astype(np.int32)
    data = _LOWER[text[letters]]
    terms = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return terms, np.searchsorted(offsets, at, "right") - 1


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different keys in order, and for each the sums of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per source, from texts with their copies per source."""
    for batch in batches:
        text, offsets = words.buffers(batch["text"])
        copies = batch["copies"]
        held = np.diff(copies.offsets.to_numpy())
        first = np.cumsum(held) - held
        source, many = copies.flatten().flatten()
        source, many = source.dictionary_encode(), many.to_numpy()
        sources = len(source.dictionary)
        lang = batch["lang"].dictionary_encode()
        langs, source_at = lang.indices.to_numpy(), source.indices.to_numpy()
        for a, b in words.slices(offsets, 4 << 20):
            terms, owner = find_terms(text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            if not len(terms):
                continue
            terms = terms.dictionary_encode()
            size = len(terms.dictionary)
            found, n = np.unique((owner + a) * size + terms.indices.to_numpy(), return_counts=True)
            owner, term = found // size, found % size
            # One row per source of the text instead of one per copy.
            each = np.repeat(np.arange(len(found)), held[owner])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(held[owner]) - held[owner], held[owner])
            copy = first[owner[each]] + nth
            group = langs[owner[each]].astype(np.int64) * sources + source_at[copy]
            keys, n, docs = _sums(group * size + term[each], n[each] * many[copy], many[copy])
            group = keys // size
            yield pa.RecordBatch.from_pydict({
                "lang": lang.dictionary.take(pa.array(group // sources)), "source": source.dictionary.take(pa.array(group % sources)),
                "term": terms.dictionary.take(pa.array(keys % size)), "n": n, "docs": docs})


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term per lang and source.

    Equal texts of a language are brought together first, with the number of
    copies in each source, so that each is read for terms only once.  Copies
    are removed before the shuffle too; texts are equal if two 64-bit hashes are.
    """
    rows = docs.select("lang", "source", "text", F.xxhash64("text").alias("mark"), F.xxhash64(F.lit("again"), "text").alias("mark2"))
    key = ["lang", "mark", "mark2"]
    texts = rows.groupBy(*key).agg(F.any_value("text").alias("text"))
    copies = (rows.groupBy(*key, "source").agg(F.count("*").alias("n"))
              .groupBy(*key).agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    once = texts.join(copies.hint("merge"), key).select("lang", "text", "copies")
    return (once.mapInArrow(_count_terms, _TERMS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column | str, total: str) -> Column:
    """One plus the billionths that (count + 1) makes of ``total`` + ``size``."""
    whole = F.greatest(F.col(total) + F.col("size"), F.lit(1)).cast("decimal(20,0)")
    part = F.lit(PARTS).cast("decimal(10,0)") * ((F.col(count) if isinstance(count, str) else count) + 1).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to their gap, beyond what each adds alone."""
    for batch in batches:
        lists = batch["held"]
        held = np.diff(lists.offsets.to_numpy())
        group, p, none = (c.to_numpy() for c in lists.flatten().flatten())
        partners = np.repeat(held, held)
        first = np.repeat(np.cumsum(held) - held, held)
        at, ends = 0, np.cumsum(partners)
        while at < len(group):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            many = partners[at:to]
            a = np.repeat(np.arange(at, to), many)
            b = first[a] + np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many)
            a, b = a[group[a] != group[b]], b[group[a] != group[b]]
            value = _gaps(p[a], p[b]) - _gaps(p[a], none[b]) - _gaps(none[a], p[b]) + _gaps(none[a], none[b])
            sums = pa.table({"a": group[a], "b": group[b], "value": value}).group_by(["a", "b"]).aggregate([("value", "sum")])
            yield from sums.rename_columns(["a", "b", "value"]).to_batches()
            at = to


def _pairs(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Gap between any two sources of a language, summed over all its kept terms.

    Most terms are missing from most sources.  A term that only one of two
    sources uses adds the same for all terms with that count, so those are
    taken from each source's list of counts; only shared terms are paired.
    """
    shared = (entries.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "none")).alias("held"))
              .select("held").mapInArrow(_shared_terms, "a long, b long, value long")
              .groupBy("a", "b").agg(F.sum("value").alias("shared")))
    counts = (entries.groupBy("id", "p").agg(F.count("*").alias("terms"))
              .groupBy("id").agg(F.collect_list(F.struct("p", "terms")).alias("counts")))
    sides = stored(groups.join(counts, "id", "left").select(
        "lang", "source", "id", "size", "none", F.coalesce("counts", F.array().cast("array<struct<p:long,terms:long>>")).alias("counts")), "sides")
    one = sides.select(*(F.col(c).alias(f"{c}_a") for c in sides.columns), F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
    other = sides.select(*(F.col(c).alias(f"{c}_b") for c in sides.columns), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    both = one.join(other.hint("merge"), (F.col("lang_a") == F.col("lang_b")) & (one["salt"] == other["salt"]) & (F.col("id_a") != F.col("id_b")))
    neither = _gap(F.col("none_a"), F.col("none_b"))
    alone = lambda counts, gap: F.aggregate(counts, F.lit(0).cast("long"), lambda s, c: s + c["terms"] * (gap(c["p"]) - neither))
    value = (F.col("size_a") * neither + alone("counts_a", lambda p: _gap(p, F.col("none_b")))
             + alone("counts_b", lambda p: _gap(F.col("none_a"), p)))
    return (both.select("lang_a", "source_a", "source_b", F.col("id_a").alias("a"), F.col("id_b").alias("b"), value.alias("value"))
            .join(shared, ["a", "b"], "left")
            .select(F.col("lang_a").alias("lang"), F.col("source_a").alias("source"), F.lit("pair").alias("part"),
                    F.col("source_b").alias("item"), (F.col("value") + F.coalesce("shared", F.lit(0))).alias("value")))


def audit_sources(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each one.

    ``docs`` has lang, source and text; null counts as ''.  A term is a run of
    letters or non-ASCII characters; a language keeps those in at least three
    of its documents.  With p = 1 + floor(10^9 * (count + 1) / (all + terms))
    for a source and q likewise for what it is compared with, a term adds
    floor((p - q)^2 / q).  Part ``pair`` sums this over all kept terms for
    every other source of the language (0 without kept terms).  Part ``term``
    lists up to 200 terms that the source uses more than its language.  Equal
    values rank by item; an empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(rows), "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    entries = stored(counts.drop("docs").join(kept.hint("merge"), ["lang", "term"]), "kept-terms")

    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (entries.groupBy("lang", "term").agg(F.max("lang_n").alias("n"))
             .groupBy("lang").agg(F.count("n").alias("size"), F.sum("n").alias("lang_total")))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "size", "lang_total"]).withColumn("none", _share(F.lit(0), "total")))
    groups = stored(groups.withColumn("id", F.monotonically_increasing_id()), "sources")
    entries = stored(entries.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "id", "none", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")), "shares")

    marks = (entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                            _gap(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(marks).where(F.col("rank") <= LISTED_TERMS).unionByName(ranked(_pairs(entries, groups)))
