"""Benchmark passages in training texts, found through spaced seeds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words

#: Word positions that count in a seed; the others may differ.
MASKS = ("11011000111", "10110100111", "11100101011")
#: Items of fewer words are held against texts as a whole, and these masks find
#: every place where at least four fifths of their words agree.
SHORT_ITEM = 20
SHORT_MASKS = ("111", "11011")
#: Words that are compared at once.
WORDS_TOGETHER = 1 << 20
#: Benchmark text that a task holds at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
LEAKS = "doc_id long, item_id long, doc_word long, item_word long, n_matched long, n_aligned long"


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose window lies within one text, their seeds, and the seed one
    position earlier in the same text (0 if there is none)."""
    n = max(0, len(hashes) - len(mask) + 1)
    seed = np.full(n, int(mask, 2), np.uint64)
    for i in (i for i, c in enumerate(mask) if c == "1"):
        seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    within = owner[:n] == owner[len(mask) - 1:]
    seed = np.where(within, words.mix(seed) | np.uint64(1), np.uint64(0))
    at = np.flatnonzero(within)
    return at, seed[at], np.concatenate([np.zeros(1, np.uint64), seed])[at]


class MaskIndex:
    """Seeds of benchmark items under one mask."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, mask: str, wanted: np.ndarray):
        self.mask = mask
        at, seeds, before = _seeds(hashes, first, mask)
        keep = wanted[np.searchsorted(first, at, "right") - 1]
        at, seeds, before = at[keep], seeds[keep], before[keep]
        order = np.lexsort((before == seeds, seeds))  # those that repeat the one before them come last
        self.at, self.seeds, self.before = at[order], seeds[order], before[order]
        self.changes = self.seeds[self.before != self.seeds]
        self.may = np.zeros(1 << 22, bool)
        self.may[self.seeds >> np.uint64(42)] = True

    def pairs(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in texts and items that share a seed, the first of each row of neighbours.

        Where both sides repeat the seed before them, the pair before shares
        it too; so long repetitions are joined at their beginnings only.
        """
        at, seeds, before = _seeds(hashes, first, self.mask)
        some = self.may[seeds >> np.uint64(42)]
        at, seeds, before = at[some], seeds[some], before[some]
        low = np.searchsorted(self.seeds, seeds, "left")
        count = np.where(before == seeds,
                         np.searchsorted(self.changes, seeds, "right") - np.searchsorted(self.changes, seeds, "left"),
                         np.searchsorted(self.seeds, seeds, "right") - low)
        for a, b in words.slices(np.concatenate([[0], np.cumsum(count)]), WORDS_TOGETHER):
            n = count[a:b]
            theirs = np.repeat(low[a:b] + n - np.cumsum(n), n) + np.arange(n.sum())
            ours = np.repeat(np.arange(a, b), n)
            new = (before[ours] != self.before[theirs]) | (before[ours] == 0)
            yield at[ours[new]], self.at[theirs[new]]


class SeedIndex:
    """Seeds and words of a block of benchmark items."""

    def __init__(self, item_ids: list, texts: list[str]):
        text, offsets = words.buffers(pa.array(texts, pa.string()))
        starts, ends, self.first = words.spans(text, offsets)
        self.item_ids = item_ids
        self.words = words.hashes(text, starts, ends, ignore_case=True)
        self.sizes = np.diff(self.first)
        short = self.sizes < SHORT_ITEM
        self.masks = [MaskIndex(self.words, self.first, m, np.ones(len(short), bool)) for m in MASKS]
        if short.any():
            self.masks += [MaskIndex(self.words, self.first, m, short) for m in SHORT_MASKS]

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (document, item, shift) of texts that share a seed, sorted."""
        found = [np.zeros((0, 3), np.int64)]
        for mask in self.masks:
            for ours, theirs in mask.pairs(hashes, first):
                found.append(np.stack([np.searchsorted(first, ours, "right") - 1,
                                       np.searchsorted(self.first, theirs, "right") - 1, ours - theirs], 1))
        hits = np.concatenate(found)
        hits = hits[np.lexsort(hits.T[::-1])]
        new = np.ones(len(hits), bool)
        new[1:] = (hits[1:] != hits[:-1]).any(1)
        return hits[new]

    def overlaps(self, hashes: np.ndarray, first: np.ndarray, hits: np.ndarray, least_words: int) -> np.ndarray:
        """For each hit that counts: document, item, the words at which the best
        stretch begins in both, and its equal and aligned words.

        A substituted word costs as much as two equal ones gain, so a stretch
        bridges substitutions only where most words agree.  A short item also
        counts when four fifths of all its words agree.
        """
        doc, item, shift = hits.T
        low = np.maximum(self.first[item], first[doc] - shift)
        size = np.minimum(self.first[item + 1], first[doc + 1] - shift) - low
        # All comparisons in a row, each with a zero in front of its running total.
        begin = np.cumsum(size + 1) - size - 1
        owner = np.repeat(np.arange(len(hits)), size + 1)
        place = np.arange(len(owner)) - begin[owner]
        theirs = low[owner] + place - 1
        equal = (place > 0) & (hashes[theirs + shift[owner]] == self.words[theirs])
        matches = np.cumsum(equal)
        total = np.cumsum(np.where(equal, 1, np.where(place > 0, -2, 0)))
        total -= total[begin][owner]
        # Each comparison lies far below the one before it, so running minima do not cross.
        fall = owner * (4 * (int(size.max(initial=0)) + 1))
        gain = total - fall - np.minimum.accumulate(total - fall)
        top = np.maximum.reduceat(gain, begin)

        def first_where(condition: np.ndarray) -> np.ndarray:
            places = np.flatnonzero(condition)
            return places[np.searchsorted(places, begin)]

        end = first_where(gain == top[owner])
        start = first_where(total == (total[end] - top)[owner])
        matched = matches[end] - matches[start]
        whole = matches[begin + size] - matches[begin]
        four_fifths = -(-4 * self.sizes[item] // 5)
        good = (matched >= np.minimum(least_words, four_fifths)) | ((self.sizes[item] < SHORT_ITEM) & (whole >= four_fifths))
        start_in_item = low + start - begin
        return np.stack([doc, item, start_in_item + shift - first[doc], start_in_item - self.first[item],
                         matched, end - start], 1)[good]


def _found(index: SeedIndex, column: pa.Array, least_words: int) -> Iterator[tuple]:
    """(row of the column, item, place in both, matched and aligned words), the best per pair."""
    text, offsets = words.buffers(column)
    for a, b in words.slices(offsets):
        part, at = text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, first = words.spans(part, at)
        hashes = words.hashes(part, starts, ends, ignore_case=True)
        hits = index.hits(hashes, first)
        if not len(hits):
            continue
        found = np.concatenate([
            index.overlaps(hashes, first, hits[i:j], least_words)
            for i, j in words.slices(np.concatenate([[0], np.cumsum(index.sizes[hits[:, 1]])]), WORDS_TOGETHER)])
        found = found[np.lexsort((-found[:, 4], found[:, 1], found[:, 0]))]
        best = np.ones(len(found), bool)
        best[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found[:, 0] += a
        yield from map(tuple, found[best].tolist())


def _blocks(spark: SparkSession, benchmark: DataFrame) -> Iterator:
    """The benchmark's seed index, in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).collect()
        if rows:
            yield spark.sparkContext.broadcast(SeedIndex([r[0] for r in rows], [r[1] for r in rows]))


def _pairs(index, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(_found(index.value, batch["text"], least_words)):
                row, item, *rest = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)),
                     pa.array([index.value.item_ids[i] for i in item], pa.int64()),
                     *(pa.array(c, pa.int64()) for c in rest)], [c.split()[0] for c in LEAKS.split(", ")])

    return run


def _clean(index, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(len(batch), bool)
            keep[[f[0] for f in _found(index.value, batch["text"], least_words)]] = False
            yield batch.filter(pa.array(keep))

    return run


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                    least_words: int = 13) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of a benchmark item (item_id, text).

    A fixed mask picks six or seven of eleven neighbouring words; equal picks
    in a document and an item are a hit, whatever stands at the other places.
    Around each hit the two texts are compared word by word at that shift.  A
    pair is returned when its best stretch has at least ``least_words`` equal
    words (of a shorter item: four fifths of its words).  An item under 20 words
    is also found by any three neighbouring words, and counts when four fifths
    of all its words stand at their places.  Case is ignored.
    Returns the best stretch per pair: doc_id, item_id, the word at which it
    begins in both, and its equal and aligned words.  Null and empty texts on
    either side match nothing, nor do items of one or two words, which any
    text may hold; repeated rows give repeated results.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    out = spark.createDataFrame([], LEAKS)
    for index in _blocks(spark, benchmark):
        out = out.union(rows.mapInArrow(_pairs(index, least_words), LEAKS))
    return out


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                  least_words: int = 13) -> DataFrame:
    """``docs`` without the rows in which :func:`benchmark_leaks` finds a passage."""
    for index in _blocks(spark, benchmark):
        docs = docs.mapInArrow(_clean(index, least_words), docs.schema)
    return docs
