"""Hidden Markov language model with word classes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.llm.blocks import attach, encode_blocks, items_in_order
from eventlake.session import new_work_dir

STATES = 8
#: Word classes.  A word with more than this share of all tokens has a class by
#: its own hash, the others one by the hash of their last letters.
CLASSES = 2048
BLOCK_TOKENS = 1_000_000
#: Tokens of several blocks that a task learns from at once.
TOKENS_TOGETHER = 4_000_000
#: Learning ends when a round adds less than this to the log likelihood per token.
SETTLED = 0.001
_END = np.uint64(1)


def _tokens(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and an end mark per document, each with a hash of its last three bytes."""
    starts, ends, first = words.spans(text, offsets)
    at = first + np.arange(len(first))
    word = np.ones(at[-1], bool)
    word[at[1:] - 1] = False
    keys, tails = np.full(at[-1], _END), np.zeros(at[-1], np.int64)
    keys[word] = words.hashes(text, starts, ends, ignore_case=True)
    tails[word] = (words.hashes(text, np.maximum(starts, ends - 3), ends, ignore_case=True) % np.uint64(CLASSES)).astype(np.int64)
    return keys, tails, at


@dataclass
class Vocabulary:
    """What the training tokens say about all words together.

    Each known word gives up ``discount`` of its count; that share is the
    probability of a word not seen in training.
    """

    tokens: int
    types: int
    discount: float
    class_tokens: np.ndarray
    class_types: np.ndarray


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # by state and class

    def word_classes(self, vocabulary: Vocabulary) -> np.ndarray:
        """Emissions by class, then that of an unknown word."""
        kept = 1 - vocabulary.discount * vocabulary.class_types / np.maximum(vocabulary.class_tokens, 1)
        unknown = self.emit @ np.where(vocabulary.class_tokens > 0, 1 - kept, 0)
        return np.vstack([self.emit.T, unknown])


def forward(model_emit: np.ndarray, start: np.ndarray, move: np.ndarray, slots: np.ndarray,
            lengths: np.ndarray, counts: tuple | None = None) -> np.ndarray:
    """Natural-log likelihood of each sequence of classes, by scaled forward sums.

    Sequences run side by side, the longest first, so step t is one matrix
    product over those that still have a token t.  With ``counts`` (start,
    move and emission sums) a backward pass adds the expected counts.
    Emissions are divided by the largest of their class, which keeps single
    precision far from its limits.
    """
    out = np.zeros(len(lengths))
    if not len(slots):
        return out
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    first = np.concatenate([[0], np.cumsum(lengths)])[:-1][order]
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    at = np.concatenate([[0], np.cumsum(live)])
    steps = list(zip(at[:-1].tolist(), live.tolist()))
    # Step by step, the tokens of all sequences that are still running.
    sequence = np.arange(at[-1]) - np.repeat(at[:-1], live)
    own = slots[first[sequence] + np.repeat(np.arange(len(live)), live)]
    top = np.maximum(model_emit.max(1), 1e-300)
    emit = np.ascontiguousarray((model_emit / top[:, None]).T, np.float32)[:, own]
    onward, back = np.ascontiguousarray(move.T, np.float32), move.astype(np.float32)
    alpha, scale = np.empty_like(emit), np.empty(at[-1], np.float32)
    for t, (i, n) in enumerate(steps):
        now = emit[:, i:i + n] * (onward @ alpha[:, before:before + n] if t else start.astype(np.float32)[:, None])
        now.sum(0, out=scale[i:i + n])
        np.divide(now, scale[i:i + n], out=alpha[:, i:i + n])
        before = i
    out[order] = np.bincount(sequence, np.log(scale.astype(float)) + np.log(top)[own], minlength=len(lengths))
    if counts is not None:
        starts, moves, emits = counts
        emit /= scale
        beta = np.ones_like(emit)
        for (i, _), (j, m) in zip(steps[-2::-1], steps[:0:-1]):
            emit[:, j:j + m] *= beta[:, j:j + m]
            np.matmul(back, emit[:, j:j + m], out=beta[:, i:i + m])
        previous = np.arange(live[0], at[-1]) - np.repeat(live[:-1], live[1:])
        moves += (alpha[:, previous] @ emit[:, live[0]:].T) * move
        alpha *= beta
        starts += alpha[:, :live[0]].sum(1)
        for state, shares in enumerate(alpha):
            emits[state] += np.bincount(own, shares, minlength=emits.shape[1])
    return out


def _run(model: Model, emit: np.ndarray, slots: np.ndarray, lengths: np.ndarray, counts=None, most: int = 500_000) -> np.ndarray:
    """Likelihood of each document; documents of like length, which are neighbours, run side by side."""
    at = np.concatenate([[0], np.cumsum(lengths)])
    cuts = np.flatnonzero(np.diff(at[1:] // most)) + 1
    return np.concatenate([np.zeros(0), *(
        forward(emit, model.start, model.move, slots[at[i]:at[j]], lengths[i:j], counts)
        for i, j in zip([0, *cuts], [*cuts, len(lengths)]))])


def _renewed(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, class_tokens: np.ndarray) -> Model:
    """Parameters from expected counts, smoothed towards all text."""
    share = class_tokens / class_tokens.sum()
    emits = emits + 10.0 * share
    return Model((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
                 emits / emits.sum(1, keepdims=True))


def _zeros() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))


def _trained_slots(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Classes and lengths of the training documents, which a block lists first."""
    lengths = np.frombuffer(row["lengths"], np.int64)[:sum(row["trained"])]
    return np.frombuffer(row["slots"], np.int16, lengths.sum()).astype(np.int64), lengths


def _together(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Several blocks as one, longest documents first.

    A run takes as many steps as its longest document has tokens, so long
    documents of different blocks had better share them.
    """
    held, size = [], 0
    for slots, lengths in itertools.chain(blocks, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]):
        held.append((slots, lengths))
        size += len(slots)
        if size >= TOKENS_TOGETHER or not len(slots):
            lengths = np.concatenate([h[1] for h in held])
            order = np.argsort(-lengths, kind="stable")
            yield np.concatenate([h[0] for h in held])[items_in_order(lengths, order)], lengths[order]
            held, size = [], 0


def _first_model(class_tokens: np.ndarray) -> Model:
    """Sticky states that differ at random around the classes of all training text."""
    share = class_tokens / class_tokens.sum()
    emit = share * np.random.default_rng(3).gamma(1.0, 1.0, (STATES, CLASSES)) + 1e-3 * share
    return Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1)),
                 emit / emit.sum(1, keepdims=True))


def _expected(model: Model):
    """Expected counts of all training documents, then their log likelihood."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = _zeros(), np.zeros(1)
        emit = np.vstack([model.emit.T, np.zeros(STATES)])
        rows = (row for batch in batches for row in batch.to_pylist())
        for slots, lengths in _together(map(_trained_slots, rows)):
            total += _run(model, emit, slots, lengths, counts).sum()
        flat = np.concatenate([*(c.ravel() for c in counts), total])
        yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(flat), "value": flat[flat != 0]})

    return run


def _place_classes(vocabulary: Vocabulary):
    """Blocks with the class of every token, and what lies outside the states."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch[n][i] for n in batch.schema.names}
                places = np.frombuffer(row["places"].as_py(), np.int32)
                size = int(places.max()) + 1 if len(places) else 0
                count, slot = np.zeros(size), np.full(size, CLASSES, np.int64)
                if row["found_places"].is_valid and len(row["found_places"]):
                    at = row["found_places"].values.to_numpy()
                    value = row["found_values"].values.to_numpy()
                    count[at], slot[at] = value // CLASSES, value % CLASSES
                known = count > 0
                classes = np.append(vocabulary.class_tokens, 1)
                within = np.where(known, np.log(np.maximum(count - vocabulary.discount, 1e-300) / classes[slot]), 0.0)
                base = np.log10((count + 1) / (vocabulary.tokens + vocabulary.types + 1))
                lengths = np.frombuffer(row["lengths"].as_py(), np.int64)
                owner = np.repeat(np.arange(len(lengths)), lengths)
                total = lambda x: np.bincount(owner, x[places], minlength=len(lengths)).tolist()
                yield pa.RecordBatch.from_pylist([{
                    "doc_ids": row["doc_ids"].as_py(), "trained": row["trained"].as_py(),
                    "lengths": row["lengths"].as_py(), "slots": slot[places].astype(np.int16).tobytes(),
                    "n_known": total(known.astype(float)), "base": total(base), "within": total(within)}], _PLACED)

    return run


_PLACED = pa.schema([("doc_ids", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())), ("lengths", pa.binary()),
                     ("slots", pa.binary()), *((c, pa.list_(pa.float64())) for c in ("n_known", "base", "within"))])
_PLACED_SQL = ("doc_ids array<long>, trained array<boolean>, lengths binary, slots binary, "
               "n_known array<double>, base array<double>, within array<double>")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _score(model: Model, vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emit = model.word_classes(vocabulary)
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                slots = np.frombuffer(row["slots"], np.int16).astype(np.int64)
                log = _run(model, emit, slots, lengths) + np.array(row["within"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": ~np.array(row["trained"], bool),
                    "n_tokens": lengths, "n_known": np.array(row["n_known"]).astype(np.int64),
                    "train_tokens": np.full(len(lengths), vocabulary.tokens), "base_score": np.array(row["base"]),
                    "score": log / np.log(10)})

    return run


def _vocabulary(blocks: DataFrame, path: str) -> tuple[DataFrame, Vocabulary]:
    """Counts of all training words (key, class and count in one number), and their totals."""
    spark = blocks.sparkSession
    (blocks.select(F.explode(F.arrays_zip("keys", "counts", "notes")).alias("w"))
     .where("w.counts > 0").groupBy(F.col("w.keys").alias("key"))
     .agg(F.sum("w.counts").alias("n"), F.max("w.notes").alias("tail")).write.parquet(path))
    counts = spark.read.parquet(path)
    tokens, types, once, twice = (x or 0 for x in counts.agg(
        F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())

    own = F.pmod(F.xxhash64("key"), F.lit(CLASSES))
    placed = counts.withColumn("slot", F.when(F.col("n") * CLASSES >= tokens, own).otherwise(F.col("tail")))
    class_tokens, class_types = np.zeros(CLASSES), np.zeros(CLASSES)
    for at, n, k in placed.groupBy("slot").agg(F.sum("n"), F.count("n")).collect():
        class_tokens[at], class_types[at] = n, k
    discount = min(0.95, once / (once + 2 * twice)) if once and twice else 0.5
    return (placed.select("key", (F.col("n") * CLASSES + F.col("slot")).alias("value")),
            Vocabulary(tokens, types, discount, class_tokens, class_types))


def _learned(placed: DataFrame, vocabulary: Vocabulary) -> Model:
    """Parameters from rounds over all training documents, until their likelihood settles."""
    if not vocabulary.tokens:
        # Every word is unknown and as likely as not.
        vocabulary.class_tokens[0] = vocabulary.class_types[0] = 1
        return _renewed(*_zeros(), vocabulary.class_tokens)
    model, reached, gain = _first_model(vocabulary.class_tokens), -np.inf, np.inf
    while gain > SETTLED * vocabulary.tokens:
        flat = np.zeros(STATES * (1 + STATES + CLASSES) + 1)
        for at, value in placed.mapInArrow(_expected(model), "place long, value double").groupBy("place").agg(F.sum("value")).collect():
            flat[at] = value
        starts, moves, emits = np.split(flat[:-1], [STATES, STATES * (1 + STATES)])
        model = _renewed(starts, moves.reshape(STATES, STATES), emits.reshape(STATES, CLASSES), vocabulary.class_tokens)
        gain, reached = flat[-1] - reached, flat[-1]
    return model


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text) under a hidden Markov model.

    The model learns from all documents but those whose crc32(doc_id) leaves 2
    when divided by 7.  Tokens are words, A-Z in lower case, and one end per
    document.  A state emits a word class and the class a word, in proportion
    to its discounted count; what the discounts free is the probability of an
    unknown word, so all probabilities add up to 1.  Each round adds expected
    counts over all training documents, until their likelihood settles.  ``base_score`` is a unigram model
    with one added to every count.  Null texts are a lone end, a null doc_id
    counts as empty text; repeated rows are scored, and learned from, each.
    """
    work = new_work_dir(spark, "hmm")
    learns = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 7 != 2
    rows = docs.select(F.col("doc_id").cast("long"), "text", learns.alias("trained"))
    encode_blocks(rows, _tokens, BLOCK_TOKENS).write.option("compression", "zstd").parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    values, vocabulary = _vocabulary(blocks, f"{work}/counts")
    (attach(blocks.select("block", "doc_ids", "trained", "lengths", "places", "keys"), values, "value")
     .mapInArrow(_place_classes(vocabulary), _PLACED_SQL).write.option("compression", "zstd").parquet(f"{work}/placed"))
    placed = spark.read.parquet(f"{work}/placed")
    return placed.mapInArrow(_score(_learned(placed, vocabulary), vocabulary), SCORES)
