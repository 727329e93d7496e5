"""Toxicity categories from a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import words

#: Labelled rows that training reads at most; all rows if there are fewer.
MOST_TRAINING_ROWS = 20_000
#: Words that the models weigh.
VOCABULARY = 200
FOLDS = 4


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps; the last one is the constant."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = _probability(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _presence(text: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Which of the sorted word hashes each document holds."""
    out = np.zeros((len(offsets) - 1, len(vocabulary)), np.float64)
    if not len(vocabulary):
        return out
    for a, b in words.slices(offsets):
        part, at = text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, first = words.spans(part, at)
        found = words.hashes(part, starts, _bare_ends(part, starts, ends), ignore_case=True)
        place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[place] == found)
        out[a + np.searchsorted(first, hit, "right") - 1, place[hit]] = 1
    return out


def _bare_ends(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word ends without a closing mark such as a comma or full stop."""
    marked = np.isin(text[ends - 1], np.frombuffer(b".,;:!?)\"'", np.uint8)) & (ends - starts > 1)
    return ends - marked


@dataclass
class Chain:
    """Models for the categories in order; each sees the probabilities before it."""

    categories: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def __call__(self, presence: np.ndarray) -> np.ndarray:
        seen = presence
        for w in self.weights:
            seen = np.hstack([seen, _probability(seen @ w[:-1] + w[-1])[:, None]])
        return seen[:, presence.shape[1]:]


def _telling_words(sample: DataFrame, categories: list[str]) -> np.ndarray:
    """Hashes of the words whose presence says most about any category."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = words.buffers(batch["text"])
            for a, b in words.slices(offsets):
                part, at = text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                starts, ends, first = words.spans(part, at)
                hashes = words.hashes(part, starts, _bare_ends(part, starts, ends), ignore_case=True)
                owner = np.repeat(np.arange(a, b), np.diff(first))
                pairs = np.unique(np.stack([hashes, owner.astype(np.uint64)], 1), axis=0)
                word, at = np.unique(pairs[:, 0], return_inverse=True)
                rows = pairs[:, 1].astype(np.int64)
                counts = {c: np.bincount(at, np.asarray(batch[c].fill_null(0))[rows]).astype(np.int64) for c in categories}
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": np.bincount(at), **counts})

    schema = "word long, n long, " + ", ".join(f"`{c}` long" for c in categories)
    total = sample.agg(F.count("text").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    seen = sample.mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in categories))
    best = set()
    for c in categories:
        share = (total[c] or 0) / max(total["n"], 1)
        excess = (F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * F.lit(share * (1 - share) + 1e-9))
        best |= {r[0] for r in seen.where("n >= 3").orderBy(F.abs(excess).desc(), "word")
                 .limit(VOCABULARY // len(categories)).select("word").collect()}
    return np.sort(np.array(sorted(best), np.int64).view(np.uint64))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit a chain on the texts of ``docs`` that ``labels`` (doc_id, 0/1 per category) covers.

    A later model learns from out-of-fold probabilities of the earlier
    categories, so in training it sees them as uncertain as they will be.  Of
    more than about MOST_TRAINING_ROWS labels a random sample is used.  A null
    label counts as 0.
    """
    share = min(1.0, MOST_TRAINING_ROWS / max(1, labels.count()))
    marks = labels.select("doc_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in categories))
    sample = (docs.select("doc_id", "text").where("text is not null")
              .join(marks.sample(share, seed=9), "doc_id").drop("doc_id").checkpoint())
    vocabulary = _telling_words(sample, categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.packbits(_presence(*words.buffers(batch["text"]), vocabulary).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bits], pa.binary()),
                                              *(batch[c] for c in categories)], ["words", *categories])

    rows = sample.mapInArrow(run, "words binary, " + ", ".join(f"`{c}` long" for c in categories)).toArrow()
    if not rows.num_rows:
        return Chain(categories, vocabulary, [np.append(np.zeros(len(vocabulary) + i), -30.0) for i in range(len(categories))])
    packed = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    x = np.unpackbits(packed, axis=1, count=len(vocabulary)).astype(np.float64)
    fold = np.random.default_rng(9).permutation(len(x)) % FOLDS
    weights = []
    for category in categories:
        y = np.asarray(rows[category], np.float64)
        weights.append(_fit(x, y))
        held = np.zeros(len(x))
        for f in range(FOLDS):
            w = _fit(x[fold != f], y[fold != f])
            held[fold == f] = _probability(x[fold == f] @ w[:-1] + w[-1])
        x = np.hstack([x, held[:, None]])
    return Chain(categories, vocabulary, weights)


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Probability of each category for every row of ``docs`` (doc_id, text).

    Returns doc_id and a column per category.  Null and empty texts are scored
    by the models' constants; without labels every probability is 0.
    """
    chain = train_chain(docs, labels, categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = words.buffers(batch["text"])
            p = np.concatenate([chain(_presence(text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], chain.vocabulary))
                                for a, b in words.slices(offsets)] or [np.zeros((0, len(categories)))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in p.T)], ["doc_id", *categories])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"`{c}` double" for c in categories))
