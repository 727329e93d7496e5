"""Secrets in texts: known patterns, and strings that look randomly drawn."""

from __future__ import annotations

import itertools
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.session import stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+")
#: Alphabets of encoded keys, tried in this order.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")
#: Strings are held against others of like length: under 32, under 64, and longer ones.
LENGTHS = (32, 64)
#: Steps of the logarithm in which p-values are counted, and their number.
STEP, STEPS = 0.25, 400


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str) -> float:
    """p-value of the hypothesis that each character is drawn evenly from the
    smallest alphabet that holds them all.

    The smallest of three p-values, times three: chi-squared for even use of
    the alphabet, runs above and below its middle, and the correlation of
    neighbours.
    """
    alphabet = next((a for a in ENCODINGS if set(string) <= set(a)), ENCODINGS[-1])
    codes = np.array([alphabet.find(c) for c in string])
    n, k = len(codes), len(alphabet)
    chi = k / n * float((np.bincount(codes, minlength=k) ** 2).sum()) - n
    even = _upper_tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (1 - 1 / n)))
    high = codes >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * a * b / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs_p = 2 * _upper_tail(abs(runs - expected) / spread)
    centred = codes - codes.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())
    return min(1.0, 3 * min(even, runs_p, 2 * _upper_tail(abs(serial) * math.sqrt(n))))


class TextModel:
    """How likely ordinary text is to hold a string, from its characters alone."""

    def __init__(self, counts: np.ndarray):
        seen = np.array([counts[ord(c)] + 1.0 for c in ENCODINGS[-1]])
        share = seen / seen.sum()
        self.gain = dict(zip(ENCODINGS[-1], (-np.log(len(share) * share)).tolist()))
        gains = np.array(list(self.gain.values()))
        self.mean = float((share * gains).sum())
        # Without any difference between characters no string stands out.
        self.spread = max(math.sqrt(float((share * (gains - self.mean) ** 2).sum())), 1e-6)

    def step(self, string: str) -> int:
        """-log10 of the p-value of "this is ordinary text", in steps, rounded down."""
        string = string.rstrip("=")
        total = sum(map(self.gain.__getitem__, string))
        z = (total - len(string) * self.mean) / (self.spread * math.sqrt(len(string)))
        # beyond double range the tail's leading term is exact enough
        log = -math.log10(_upper_tail(z)) if z < 30 else z * z / math.log(100) + math.log10(z * 2.5)
        return min(STEPS - 1, int(log / STEP))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the patterns, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]], model: TextModel) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length class, p-value step) of random-looking strings outside known spans."""
    starts = [s for s, _, _ in known]
    reached = list(itertools.accumulate((e for _, _, e in known), max))
    for m in _CANDIDATE.finditer(text):
        string = m[0]
        before = bisect_left(starts, m.end())  # known spans that begin before this one ends
        if _WORD.fullmatch(string) or (before and reached[before - 1] > m.start()):
            continue
        if randomness(string.rstrip("=")) >= 0.001:
            yield m.start(), m.end(), int(np.searchsorted(LENGTHS, len(string), "right")), model.step(string)


_FOUND = ("doc_id long, known array<struct<start:long,kind:int,end:long>>, "
          "likely array<struct<start:long,end:long,length:int,step:int>>")
_KNOWN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_LIKELY_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                   ("length", pa.int32()), ("step", pa.int32())]))


def _scan(model: TextModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, likely = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = known_spans(text)
                known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
                likely.append([dict(zip(("start", "end", "length", "step"), c))
                               for c in candidates(text, spans, model)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(known, _KNOWN_TYPE), pa.array(likely, _LIKELY_TYPE)],
                ["doc_id", "known", "likely"])

    return run


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for batch in batches:
        text, offsets = words.buffers(batch["text"])
        for a, b in words.slices(offsets):
            counts += np.bincount(text[offsets[a]:offsets[b]], minlength=256)
    yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": counts})


def text_model(docs: DataFrame) -> TextModel:
    """Character frequencies over all of ``docs``."""
    counts = np.zeros(256)
    for byte, n in (docs.select("text").mapInArrow(_count_bytes, "byte long, n long")
                    .groupBy("byte").agg(F.sum("n")).collect()):
        counts[byte] = n
    return TextModel(counts)


def discovery_steps(found: DataFrame, false_share: float) -> list[int]:
    """For each length class the p-value step from which strings count as secrets.

    Benjamini-Hochberg over all candidates of the class, on counted p-values:
    the least strict step at which no more than ``false_share`` of the strings
    reported would be ordinary text.
    """
    counts = np.zeros((len(LENGTHS) + 1, STEPS))
    for length, step, n in (found.select(F.explode("likely").alias("c")).groupBy("c.length", "c.step")
                            .count().collect()):
        counts[length, step] = n
    reported = counts[:, ::-1].cumsum(1)[:, ::-1]
    expected = counts.sum(1, keepdims=True) * 10.0 ** (-STEP * np.arange(STEPS))
    good = (reported > 0) & (expected <= false_share * reported)
    return [int(g.argmax()) if g.any() else STEPS for g in good]


def _found(docs: DataFrame) -> tuple[DataFrame, TextModel]:
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    model = text_model(rows)
    return stored(rows.mapInArrow(_scan(model), _FOUND), "secrets"), model


def secret_spans(spark: SparkSession, docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """One row per document with its secrets: doc_id and ``spans``, an array of
    (start, kind, end), sorted; places count characters and ``end`` is exclusive.

    Kinds 0 to 2 are assignments such as ``password = ...`` with a value of
    eight characters or more, access keys, and runs of 32 or more hexadecimal
    digits.  Kind 3 are other strings of 20 or more key characters that pass
    a battery of randomness tests for their encoding and that ordinary text
    would hardly hold; at most ``false_share`` of those are expected to be
    text.  Null texts have no spans, and repeated rows repeat their result.
    """
    found, _ = _found(docs)
    steps = F.array(*map(F.lit, discovery_steps(found, false_share)))
    random = F.transform(F.filter("likely", lambda c: c["step"] >= F.get(steps, c["length"])),
                         lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def _mask(model: TextModel, steps: list[int], place: int):
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        known = known_spans(text)
        spans = [(s, e) for s, _, e in known]
        spans += [(s, e) for s, e, length, step in candidates(text, known, model) if step >= steps[length]]
        out, at = [], 0
        for start, end in sorted(spans):
            if end > at:
                out += [text[at:start], "[secret]"] if start >= at else []
                at = end
        return "".join(out) + text[at:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return run


def without_secrets(spark: SparkSession, docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``docs`` with every span of :func:`secret_spans` replaced by ``[secret]``."""
    found, model = _found(docs)
    steps = discovery_steps(found, false_share)
    return docs.mapInArrow(_mask(model, steps, docs.columns.index("text")), docs.schema)
