"""Identity links, mergeable tables and order analytics against plain Python."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from eventlake.operators import accounts as A
from eventlake.operators import orders as O
from eventlake.operators import parse as P
from eventlake.plans.inputs import Inputs


def _inputs(spark, data_root, folder="sf0.01"):
    return Inputs(spark, os.path.join(data_root, folder))


def test_linked_accounts_match_union_find(spark, data_root):
    accounts = _inputs(spark, data_root).accounts()
    edges = [tuple(r) for r in A.email_edges(accounts).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, m in edges:
        a, b = find(("e", e)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for e, _ in edges:
        groups[find(("e", e))].add(e)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for e in members:
                want[e] = (min(members), len(members))
    got = {r.entity_id: (r.group_id, r.group_size)
           for r in A.linked_accounts(accounts).collect()}
    assert got == want


def test_linked_accounts_chain(spark):
    # Made-up accounts: a-b share x, b-c share y, d alone, e-f share z (case differs).
    rows = [("a", "account_created", "X@m.test", None, None, None),
            ("b", "account_created", "x@m.test", None, None, None),
            ("b", "account_updated", None, "email", "x@m.test", " y@m.test"),
            ("c", "account_created", "y@m.test", None, None, None),
            ("d", "account_created", "d@m.test", None, None, None),
            ("e", "account_created", "z@m.test", None, None, None),
            ("f", "account_updated", None, "email", "Z@M.TEST ", "q@m.test")]
    df = spark.createDataFrame(rows, "entity_id string, event_name string, email string, "
                                     "field_updated string, previous_value string, "
                                     "new_value string") \
        .withColumn("email", F.lower(F.trim("email")))
    got = {r.entity_id: (r.group_id, r.group_size) for r in A.linked_accounts(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}


def test_profile_merge_ignores_batch_order(spark, data_root):
    settings = A.profile_settings(_inputs(spark, data_root).accounts())
    cut = F.col("event_timestamp") < F.lit("2026-11-15").cast("timestamp")
    once = A.profile_view(A.merge_profiles(None, A.profile_batch(settings)))
    late_first = A.merge_profiles(A.profile_batch(settings.where(~cut)),
                                  A.profile_batch(settings.where(cut)))
    replayed = A.merge_profiles(late_first, A.profile_batch(settings.where(~cut)))
    assert sorted(once.collect()) == sorted(A.profile_view(replayed).collect())


def test_order_status_merge_is_split_and_replay_safe(spark, data_root):
    clean = _inputs(spark, data_root).clean()
    cut = F.col("event_timestamp") < F.lit("2026-11-15").cast("timestamp")
    once = O.order_status_view(O.merge_order_status(None, O.status_candidates(clean)))
    second = O.merge_order_status(O.status_candidates(clean.where(~cut)),
                                  O.status_candidates(clean.where(cut)))
    replay = O.merge_order_status(second, O.status_candidates(clean.where(cut)))
    assert sorted(once.collect()) == sorted(O.order_status_view(replay).collect())
    rows = once.collect()
    assert all(r.status in ("order_placed", "order_confirmed", "order_shipped",
                            "order_delivered") for r in rows)


def test_lifecycle_matches_plain_python(spark, data_root):
    clean = _inputs(spark, data_root).clean()
    orders = P.parse_orders(clean).where(F.col("order_id").isNotNull()) \
        .select("order_id", "event_name", "event_timestamp", "entity_id").collect()
    stages = ["order_placed", "order_confirmed", "order_shipped", "order_delivered"]
    per = defaultdict(list)
    for r in orders:
        per[r.order_id].append(r)
    want = {}
    for oid, rs in per.items():
        at = {s: min((r.event_timestamp for r in rs if r.event_name == s), default=None)
              for s in stages}
        final = max((stages.index(r.event_name) for r in rs), default=None)
        want[oid] = (min(r.entity_id for r in rs), at["order_placed"], at["order_delivered"],
                     stages[final])
    got = {r.order_id: (r.entity_id, r.placed_at, r.delivered_at, r.final_stage)
           for r in O.order_lifecycle(clean).collect()}
    assert got == want


def test_item_cents_and_totals(spark, data_root):
    clean = _inputs(spark, data_root, "odd").clean()
    for r in P.explode_order_items(clean).collect():
        if r.price is not None and r.quantity is not None:
            assert r.item_cents == int(round(r.price * 100 + (1e-9 if r.price >= 0 else -1e-9))) * r.quantity
    for r in P.order_total(clean).collect():
        assert r.total_amount == r.total_cents / 100
        if r.stored_total is not None:
            assert r.matches == (round(r.stored_total * 100) == r.total_cents)
