"""The source audit against plain Python; all texts are made up for the test."""

import random
import re

from eventlake.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, listed=200):
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = lambda text: [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text)]
    out = []
    for lang in {r[0] for r in rows}:
        own = [(source, terms(text)) for l, source, text in rows if l == lang]
        kept = {t for _, found in own for t in found}
        kept = {t for t in kept if sum(t in found for _, found in own) >= 3}
        count = lambda source: {t: sum(found.count(t) for s, found in own if source in (s, None)) for t in kept}
        share = lambda n: {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        counts = {s: count(s) for s in {s for s, _ in own} | {None}}
        p = {s: share(n) for s, n in counts.items()}
        gap = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // p[b][t]
        for a in {s for s, _ in own}:
            pairs = [(b, sum(gap(a, b, t) for t in kept)) for b in counts if b not in (a, None)]
            marks = [(t, gap(a, None, t)) for t in kept if counts[a][t] and p[a][t] > p[None][t]]
            for part, items in (("pair", pairs), ("term", marks)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, a, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= listed]
    return sorted(out)


def test_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(source_audit, "LISTED_TERMS", 9)
    pick = random.Random(2)
    vocabulary = [f"w{c}" for c in "abcdefghijklmnop"] + ["Été", "naïve", "STRAẞE", "don't", "x1y", "\U0001F600"]
    text = lambda: pick.choice([" ", "\n", "-", "2"]).join(pick.choices(vocabulary, range(len(vocabulary), 0, -1), k=pick.randint(0, 30)))
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", None]), text()) for _ in range(80)]
    rows += [("en", "a", rows[0][2])] * 5 + [("en", "b", rows[0][2])] * 3 + [("en", "quiet", None), ("fr", "a", "seul"), ("fr", "b", "")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n long, term string")
    found = source_audit.audit_sources(spark, table.repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 9)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark, spark.createDataFrame([], "lang string, source string, text string")).collect() == []
