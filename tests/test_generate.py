"""Keyed draws and generated logs: fixed values, invariants, independence of
partitioning."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from eventlake.functions import draws as D
from eventlake.functions.ids import entity_id_hash
from eventlake.operators import generate as G
from eventlake.operators import validate as V
from eventlake.plans import generation
from eventlake.plans.inputs import Inputs

START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31)


def test_keyed_draw_values(spark):
    k = F.col("id")
    rows = spark.range(3).select(
        D.keyed_hash(42, "t", k).alias("h"), D.draw_int(42, "t", k, 1, 500).alias("i"),
        D.draw_amount(42, "t", k, 5, 300).alias("a"),
        D.draw_timestamp(42, "t", k, START, END).alias("ts"),
        D.entity_id_uuid(42, "t", k).alias("u")).collect()
    assert [r.h for r in rows] == [593728077913133187, 31621256352338748, 523607704421376996]
    assert [r.i for r in rows] == [188, 249, 497]
    assert [r.a for r in rows] == [216.0, 263.53, 94.43]
    assert rows[0].ts == dt.datetime(2024, 1, 23, 18, 5, 13, 133187)
    assert rows[0].u == "83d588a8-9301-483f-aa6f-d89406f4eabd"


def test_entity_hash_values(spark):
    df = spark.createDataFrame([("user_1",), ("product_100",), ("0",), (None,)], "v string")
    got = [r.h for r in df.select(entity_id_hash("v").alias("h")).collect()]
    assert got == ["3f49044c1469c6990a665f46ec6c0a41", "f42cef8ac881e06a814692599ef96ec8",
                   "cfcd208495d565ef66e7dff9f98764da", None]


def test_generated_log_invariants(spark, data_root):
    reg = Inputs(spark, os.path.join(data_root, "sf0.01")).registry()
    vocab = Inputs(spark, os.path.join(data_root, "sf0.01")).table("text_vocab")
    counts = {"product": 500, "order": 300, "account": 300}
    log = G.gen_event_log(spark, counts, START, END, 42, vocab)
    rows = log.collect()
    assert {c: sum(r.event_category == c for r in rows) for c in counts} == counts
    assert all(START <= r.event_timestamp < END for r in rows)
    assert all(v is not None for r in rows for v in r)
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    account_ids = [r.entity_id for r in rows if r.event_category == "account"]
    assert all(uuid.match(e) for e in account_ids) and len(set(account_ids)) == len(account_ids)
    for r in rows:
        body = json.loads(r.event_value)
        if r.event_category == "order":
            cents = [round(i["price"] * 100) * i["quantity"] for i in body["items"]]
            assert [round(i["item_total"] * 100) for i in body["items"]] == cents
            assert round(body["total_amount"] * 100) == sum(cents)
            assert 1 <= len(body["items"]) <= 5
        if r.event_name == "login_failed":
            assert "reason" in body
    checked = V.with_reason(log, reg).where("reason in ('unknown_name', 'category_mismatch', "
                                            "'null_timestamp', 'null_entity', 'bad_json')")
    assert checked.count() == 0


def test_output_ignores_partitioning(spark):
    a = G.gen_orders(spark, 400, START, END, 7)
    b = G.gen_orders(spark, 400, START, END, 7).repartition(7)
    c = G.gen_orders(spark, 400, START, END, 8)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())


def test_generation_plans_have_no_python(spark):
    for df in (G.gen_product_views(spark, 10, START, END, 1), G.gen_orders(spark, 10, START, END, 1),
               G.gen_accounts(spark, 10, START, END, 1)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_settings_runs(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    out = generation.generate_event_log(spark, path)
    settings = Inputs(spark, path).table("gen_settings").collect()
    for run in {s.run_name for s in settings}:
        want = sum(s.num_events for s in settings if s.run_name == run)
        assert out.where(F.col("run_name") == run).count() == want
    ids = generation.range_source(spark, path).collect()
    first = [s for s in settings if s.request_id == 1][0]
    assert [r.id for r in ids] == list(range(first.num_events, first.num_events
                                             + [s for s in settings if s.request_id == 2][0].num_events))
