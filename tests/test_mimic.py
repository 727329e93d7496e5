"""The invented log keeps the shares of the real one and none of its people."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.operators import mimic, validate
from eventlake.plans import generation
from eventlake.plans.inputs import Inputs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shares_and_identities(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    inp = Inputs(spark, path)
    real = [r.asDict() for r in inp.clean_table().collect()]
    made = [r.asDict() for r in generation.mimic_event_log(spark, path).collect()]
    day = lambda r: (r["event_timestamp"].date(), r["event_name"], r["event_category"])
    assert Counter(map(day, made)) == Counter(map(day, real))
    invented = spark.createDataFrame(made, inp.event_log().schema)
    assert validate.quarantine_invalid_events(invented, inp.registry()).count() == 0

    for rows in (real, made):
        for r in rows:
            r["payload"] = json.loads(r["event_value"])
    people = lambda rows: {str(x).strip().lower() for r in rows for x in (r["entity_id"], r["payload"].get("order_id"), r["payload"].get("email")) if x}
    assert not people(real) & people(made)

    def close(values, n, whole=0.01):
        a, b = (Counter(values(r) for r in rows) for rows in (real, made))
        return all(abs(a[v] - b[v]) / n <= whole + 2 / n**0.5 for v in a.keys() | b.keys())

    for name, fields in inp.registry().fields.items():
        n = sum(r["event_name"] == name for r in real)
        assert n == 0 or close(lambda r: r["event_name"] == name and r["event_timestamp"].hour, n)
        for f in fields:
            if f.domain.startswith("enum:") and n:
                assert close(lambda r: r["event_name"] == name and str(r["payload"][f.name]), n), (name, f.name)
    busiest = [max(Counter(r["entity_id"] for r in rows).values()) / len(rows) for rows in (real, made)]
    assert abs(busiest[0] - busiest[1]) <= 0.01 + 2 / len(real) ** 0.5

    orders = {}
    for r in made:
        if r["event_category"] == "order":
            orders.setdefault(r["payload"]["order_id"], set()).add((r["entity_id"], r["event_value"]))
    assert all(len(seen) == 1 for seen in orders.values())


def test_same_rows_whatever_the_layout(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    clean, vocab = inp.clean_table(), inp.table("text_vocab")
    logs = [sorted(map(tuple, mimic.invent_events(mimic.learn_profile(rows, inp.registry()), inp.registry(), vocab, 7).collect()))
            for rows in (clean.coalesce(1), clean.repartition(9))]
    assert logs[0] == logs[1]
    nothing = mimic.learn_profile(clean.limit(0), inp.registry())
    assert mimic.invent_events(nothing, inp.registry(), vocab, 7).collect() == []


def test_no_task_draws_the_whole_log(spark, data_root, monkeypatch):
    inp = Inputs(spark, os.path.join(data_root, "sf0.001"))
    clean = inp.clean_table()
    monkeypatch.setattr(mimic, "TASK_ROWS", 100)
    made = mimic.invent_events(mimic.learn_profile(clean, inp.registry()), inp.registry(), inp.table("text_vocab"), 7)
    drawn = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(drawn) == clean.count() > 1000 and max(drawn) < 300
