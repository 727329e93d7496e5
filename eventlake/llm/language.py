"""Language of web pages from text, markup, address and host together."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import words
from eventlake.session import stored

#: Symbols that bytes are mapped to, so that runs of them are small numbers.
SYMBOLS = 48
ORDER = 3
#: Neighbouring runs overlap and depend on each other: a text weighs no more than so many.
MOST_RUNS = 60
#: Pages that the level above a host, or a domain, counts for in its prior.
PRIOR_PAGES = 5.0
_RAW_TAG = re.compile(r"<(script|style)\b", re.IGNORECASE)
_RAW_END = {n: re.compile(rf"</{n}\s*>", re.IGNORECASE) for n in ("script", "style")}
_ROOT_TAG = re.compile(r"<html\b", re.IGNORECASE)
_LANG = re.compile(r"""\blang\s*=\s*["']?([A-Za-z]{2,3})\b""", re.IGNORECASE)


def _symbols() -> np.ndarray:
    """Letters by themselves, capitals together, marks and other bytes in groups."""
    out = np.full(256, 34, np.int64)
    out[97:123] = np.arange(26)
    out[65:91] = 26
    out[48:58] = 27
    out[[9, 32]] = 28
    out[[10, 13]] = 29
    for i, marks in enumerate((b".", b",", b"!?", b"'\"()-:;")):
        out[list(marks)] = 30 + i
    out[128:192] = 36 + np.arange(64) % 8
    out[192:] = 45
    out[0xC3] = 44
    return out


_SYMBOL = _symbols()


def symbol_runs(text: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``order`` symbols that lie within one document, and their documents."""
    symbols = _SYMBOL[text]
    n = max(0, len(text) - order + 1)
    code = np.zeros(n, np.int64)
    for i in range(order):
        code = code * SYMBOLS + symbols[i:i + n]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    within = owner[:n] == owner[order - 1:]
    return code[within], owner[:n][within]


def visible_text(page: str) -> str:
    """``page`` with a space for each tag, comment, script and style sheet.

    One pass from left to right: an end that is missing once is not looked
    for again, so broken markup takes no longer than other text.
    """
    out, at, missing = [], 0, set()

    def end_of(name: str, start: int) -> int:
        if name in missing:
            return -1
        if name == "comment":
            end = page.find("-->", start) + 3
            found = end > 2
        else:
            m = _RAW_END[name].search(page, start)
            end, found = (m.end(), True) if m else (-1, False)
        if not found:
            missing.add(name)
        return end if found else -1

    while (tag := page.find("<", at)) >= 0:
        end = -1
        if raw := _RAW_TAG.match(page, tag):
            end = end_of(raw[1].lower(), raw.end())
        elif page.startswith("<!--", tag):
            end = end_of("comment", tag + 4)
        if end < 0:
            end = page.find(">", tag) + 1
            if not end:
                break
        out += [page[at:tag], " "]
        at = end
    return "".join(out) + page[at:]


def declared_language(page: str) -> str:
    """Language that the page's ``html`` tag declares, or an empty string."""
    at = 0
    while tag := _ROOT_TAG.search(page, at):
        at = page.find(">", tag.end())
        at = len(page) if at < 0 else at
        if lang := _LANG.search(page, tag.end(), at):
            return lang[1].lower()
    return ""


def page_clues(url: str | None, page: str | None) -> tuple[str, str, str, str, str]:
    """Host, domain, address suffix, declared language and visible text; empty if absent."""
    try:
        host = (urlsplit(url or "").hostname or "").strip(".")
    except ValueError:
        host = ""
    parts = host.split(".")
    return (host, ".".join(parts[-2:]), parts[-1], declared_language(page or ""),
            html.unescape(visible_text(page or "")))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs.tolist()):
            text, offsets = words.buffers(batch["text"].filter(pa.array(langs == lang)))
            counts = np.zeros(SYMBOLS**ORDER, np.int64)
            for a, b in words.slices(offsets):
                runs, _ = symbol_runs(text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ORDER)
                counts += np.bincount(runs, minlength=len(counts))
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "run": found, "n": counts[found]})


def text_model(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``samples`` (text, lang) and log probabilities of symbol runs in each."""
    counts = (samples.where("lang is not null").select("text", "lang")
              .mapInArrow(_count, "lang string, run long, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    langs = sorted(counts["lang"].unique())
    seen = np.full((len(langs), SYMBOLS**ORDER), 0.5)
    seen[np.searchsorted(langs, counts["lang"]), counts["run"]] += counts["n"]
    return langs, np.log(seen / seen.sum(1, keepdims=True))


def _evidence(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clues = [page_clues(u.as_py(), p.as_py()) for u, p in zip(batch["url"], batch["html"])]
            *columns, texts = zip(*clues) if clues else [[]] * 5
            text, offsets = words.buffers(pa.array(texts, pa.string()))
            scores = np.zeros((len(clues), len(model.value)))
            for a, b in words.slices(offsets):
                runs, owner = symbol_runs(text[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ORDER)
                n = np.maximum(np.bincount(owner, minlength=b - a), 1)
                for i, log in enumerate(model.value):
                    scores[a:b, i] = np.bincount(owner, log[runs], minlength=b - a) * np.minimum(1, MOST_RUNS / n)
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(c, pa.string()) for c in columns), pa.array(list(scores), pa.list_(pa.float64()))],
                ["page_id", "host", "domain", "suffix", "declared", "text"])

    return run


def _normal(logs: list[Column]) -> Column:
    """Probabilities from logarithms."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    return F.array(*(p / sum(parts[1:], parts[0]) for p in parts))


def identify_languages(spark: SparkSession, pages: DataFrame, samples: DataFrame) -> DataFrame:
    """Most likely language of every page (page_id, url, html) and its probability.

    ``samples`` (text, lang) trains the text likelihoods.  The other evidence
    is learned from the pages themselves, by grouped sums of what their texts
    suggest: how often each declared language and address suffix goes with
    each language, and the prior of a host.  A host with few pages takes its
    prior from its domain, and that from all pages; a page never counts
    towards its own prior.  Missing url, html or declaration are values like
    others.  Repeated rows are judged one by one.  Without samples the
    language is null.
    """
    langs, model = text_model(samples)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    if not langs:
        return rows.select("page_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"), ("host", "string"))))
    clues = stored(rows.mapInArrow(_evidence(spark.sparkContext.broadcast(model)), "page_id long, host string, domain string, suffix string, "
                     "declared string, text array<double>")
     .withColumn("seen", _normal([F.col("text")[i] for i in range(len(langs))])), "clues")

    k = range(len(langs))
    sums = lambda *by: clues.groupBy(*by).agg(F.array(*(F.sum(F.col("seen")[i]) for i in k)).alias(f"by_{by[0] if by else 'all'}"))
    total = clues.agg(*(F.sum(F.col("seen")[i]) for i in k)).first()
    total = [1.0 + (x or 0) for x in total]
    joined = clues
    for clue in ("host", "domain", "declared", "suffix"):
        joined = joined.join(stored(sums(clue), clue), clue)

    def without_own(name: str, i: int) -> Column:
        return F.greatest(F.col(f"by_{name}")[i] - F.col("seen")[i], F.lit(0.0))

    def prior(name: str, i: int, above: Column) -> Column:
        pages_there = sum((without_own(name, j) for j in k), F.lit(0.0))
        return (without_own(name, i) + PRIOR_PAGES * above) / (pages_there + PRIOR_PAGES)

    def logs(i: int) -> Column:
        host = prior("host", i, prior("domain", i, F.lit(total[i] / sum(total))))
        fits = [F.log((without_own(c, i) + 0.5) / (total[i] + 1)) for c in ("declared", "suffix")]
        return F.col("text")[i] + F.log(host) + fits[0] + fits[1]

    names = F.array(*map(F.lit, langs))
    best = lambda p: F.get(names, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return (joined.withColumn("share", _normal([logs(i) for i in k]))
            .select("page_id", best(F.col("share")).alias("language"), F.array_max("share").alias("probability"),
                    best(F.col("seen")).alias("text_language"), "declared", "host"))
