"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words

#: Windows that may stay partly filled in one task before they are poured together.
MOST_OPEN = 1024
#: Words whose ids a task remembers.
MOST_WORDS = 1_000_000
#: Bytes of text that are encoded together, in whole documents.
TEXT_BYTES = 1 << 23
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


#: A word as letters that have one form in Unicode, and what follows them from an ASCII mark or digit on.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)((?:[!-@\[-`{-~].*)?)", re.DOTALL)


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit values.

    It suits byte-level tokenizers that ignore case and whose tokens never
    reach over white space or from a letter to a mark: each word is then
    encoded once and remembered, whatever its case and the marks behind it.
    Plain letters need no normalising and go to the merge model directly.
    """

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.end = np.uint32(end_id).tobytes()
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, its end included; null counts as empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        found = split.flatten().dictionary_encode()
        codes = self._codes(found.dictionary.to_pylist())
        length = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        start = np.cumsum(length) - length
        ids = np.frombuffer(b"".join(codes), "<u4")
        word = found.indices.to_numpy()
        length, start = length[word], start[word]
        until = np.concatenate([[0], np.cumsum(length)])
        ids = ids[np.repeat(start - until[:-1], length) + np.arange(until[-1])]
        bounds = until[np.asarray(split.offsets) - split.offsets[0].as_py()].tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b].tobytes() + self.end

    def _codes(self, found: list[str]) -> list[bytes]:
        """The ids of each of these distinct words."""
        known = self.known
        if len(known) + len(found) > MOST_WORDS:
            known.clear()
            known[""] = b""
        fresh = [w for w in found if w not in known]
        letters, rests = [], []  # lists of text: tuples would keep the garbage collector busy
        for word in fresh:
            match = _WORD.fullmatch(word)
            letters.append(match[1].lower() if match else "")
            rests.append(match[2] if match else word)
        for tokenizer, parts in ((self.letters, letters), (self.tokenizer, rests)):
            new = [w for w in set(parts) if w not in known]
            for word, code in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[word] = array("I", code.ids).tobytes()
        for word, first, rest in zip(fresh, letters, rests):
            known[word] = known[first] + known[rest]
        return [known[w] for w in found]


_encoders: dict[tuple[int, int], WordEncoder] = {}


def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, which outlives a task with the words it knows."""
    key = (hash(tokenizer), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer, end_id)
    return _encoders[key]


class Windows:
    """Sum-of-squares packing of pieces into windows of ``size`` tokens.

    ``level[h]`` counts the open windows that hold h tokens.  A piece goes
    where the sum of the squared counts becomes smallest, which keeps windows
    of every fill at hand and so closes them without padding.
    """

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.level = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, total, ids[4 * start:4 * (start + self.size)])])
        if total > whole:
            self._place((doc_id, whole, total, ids[4 * whole:]))

    def _place(self, piece: tuple) -> None:
        length = len(piece[3]) // 4
        fits = self.level[:self.size - length + 1]
        after = self.level[length:]
        growth = 2 * (after - fits) + 2
        growth[-1] = 1 - 2 * fits[-1]  # the window is full and leaves the count
        growth[fits == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * after[0] + 1  # a new window
        at = len(growth) - 1 - int(growth[::-1].argmin())
        window = []
        if at:
            window = self.open[at].pop()
            self.level[at] -= 1
        window.append(piece)
        if at + length == self.size:
            self._close(window)
            return
        self.open.setdefault(at + length, []).append(window)
        self.level[at + length] += 1
        if self.level.sum() > MOST_OPEN:
            self._pour()

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in window:
            self.done.append((doc_id, start, len(ids) // 4, total, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def _pour(self) -> list[tuple]:
        """Cut the pieces of all open windows so that they fill whole ones.

        What remains is kept as one open window.
        """
        pieces = [p for level in sorted(self.open, reverse=True) for w in self.open[level] for p in w]
        self.open.clear()
        self.level[:] = 0
        window, room = [], self.size
        for doc_id, start, total, ids in pieces:
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                window.append((doc_id, start, total, part))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(window)
                    window, room = [], self.size
        if window:
            self.open[self.size - room] = [window]
            self.level[self.size - room] = 1
        return window

    def finish(self) -> None:
        """Close everything; the last tokens form sequences of powers of two."""
        rest = self._pour()
        self.open.clear()
        left = sum(len(p[3]) for p in rest) // 4
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, total, ids = rest.pop(0)
                if len(ids) > 4 * room:
                    rest.insert(0, (doc_id, start + room, total, ids[4 * room:]))
                    ids = ids[:4 * room]
                window.append((doc_id, start, total, ids))
                room -= len(ids) // 4
            self._close(window)


def _pieces(tokenizer, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer.value, end_id)
        windows = Windows(size, TaskContext.get().partitionId() << 33)

        def take():
            columns = list(zip(*windows.done))
            windows.done = []
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            _, offsets = words.buffers(batch["text"])
            for a, b in words.slices(offsets, TEXT_BYTES):
                part = batch.slice(a, b - a)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"])):
                    windows.add(doc_id, ids)
                if windows.done:
                    yield take()
        windows.finish()
        if windows.done:
            yield take()

    return run


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every token of ``docs`` (doc_id, text) into sequences of ``size``.

    One row per piece of a document: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset in the sequence and
    the ids themselves as little-endian unsigned 32-bit values.  A document is
    its token ids and ``end_id``; null and empty texts are ``end_id`` alone.
    Each partition packs its own rows: a document longer than a sequence first
    fills whole ones, its rest is placed by the sum-of-squares rule.  No
    sequence needs padding: at the end of a partition the open windows are
    poured into full ones, and the last tokens into sequences whose lengths
    are powers of two.  Repeated rows and doc_ids are packed like any other;
    a null doc_id stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_pieces(tokenizer, size, end_id), PIECES))
