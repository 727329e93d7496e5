"""Repeated lines against plain Python; all texts are made up for the test."""

import random
import re

import pytest

from eventlake.llm import lines

LONG = [f"{name} Ä terms apply to this page and to all others of it" for name in ("These", "those", "SOME", "Other", "Few", "x" * 40)]


def key(line):
    bare = line.strip(" \t\n\x0b\f\r")
    return re.sub("[A-Z]+", lambda m: m.group().lower(), bare)


def plain(rows):
    holders = {}
    for doc, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(doc)
    out = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        out.append((doc, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_documents(seed, n=60):
    pick = random.Random(seed)
    line = lambda: pick.choice([*LONG, "short", "", " " + LONG[0].upper().replace("Ä", "Ä") + "\t", f"{pick.random()} is a line that no other document has",
                                "\r" + LONG[1] + "\r"])
    return [(i, "\n".join(line() for _ in range(pick.randint(0, 9)))) for i in range(n)]


def test_lines_kept_and_dropped(spark):
    rows = [*made_up_documents(1), (70, None), (71, ""), (72, "\n\n"), (73, LONG[5]), *((80 + i, LONG[3] + "\n" + LONG[3]) for i in range(5))]
    table = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, line string, n int").repartition(5)
    found = lines.without_repeated_lines(spark, table)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(i, LONG[0]) for i in (None, 1, 2, 3, 4, 4)] + [(4, "another text")]
    found = lines.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in found) == [
        (0, 1, ""), (1, 1, ""), (2, 1, ""), (3, 1, ""), (4, 0, LONG[0]), (4, 0, LONG[0]), (4, 0, "another text")]
    assert lines.without_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 0, 3, 1)])
def test_runs_do_not_depend_on_the_order_of_batches(spark, order):
    batches = [[(doc, line) for doc in range(b * 10, b * 10 + 10) for line in range(12) if doc % (line + 1) == 0] for b in range(5)]
    runs = lines.LineRuns(spark, least_documents=6)
    for b in order:
        runs.add(spark.createDataFrame(batches[b], "doc long, line long"))
    assert len(runs.levels) == 2
    found = {(r.line, r.last) for r in runs.repeated().collect()}
    runs.close()
    holders = {line: [d for b in batches for d, x in b if x == line] for line in range(12)}
    assert found == {(line, max(docs)) for line, docs in holders.items() if len(docs) >= 6}
