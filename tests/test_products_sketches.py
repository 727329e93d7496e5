"""Product analytics and sketches against exact plain-Python answers."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations

from eventlake.operators import orders as O
from eventlake.operators import parse as P
from eventlake.operators import products
from eventlake.plans.inputs import Inputs


def _views(spark, data_root, folder="sf0.01"):
    return Inputs(spark, os.path.join(data_root, folder)).views()


def test_top_products_per_day(spark, data_root):
    views = _views(spark, data_root)
    per_day = defaultdict(Counter)
    for r in views.collect():
        per_day[r.event_timestamp.date()][r.product_id] += 1
    want = set()
    for d, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(d, i + 1, p, n) for i, (p, n) in enumerate(ranked)}
    got = {tuple(r) for r in products.top_products_by_views(views).collect()}
    assert got == want


def test_coviewed_pairs(spark, data_root):
    views = _views(spark, data_root)
    days = defaultdict(set)
    for r in views.collect():
        days[(r.entity_id, r.event_timestamp.date())].add(r.product_id)
    c = Counter()
    for ps in days.values():
        c.update(combinations(sorted(ps), 2))
    want = {(a, b, n) for (a, b), n in c.items() if n >= 3}
    got = {tuple(r) for r in products.coviewed_product_pairs(views).collect()}
    assert got == want


def test_coviewed_pairs_read_the_views_once(spark, tmp_dir):
    start = dt.datetime(2026, 11, 2)
    # Products a and b meet on three days, c with them on two; incomplete and repeated views add nothing.
    views = [("e", start + dt.timedelta(days=i), p) for i in range(3) for p in ("a", "b", "b", None)]
    views += [("e", start + dt.timedelta(days=i), "c") for i in range(2)]
    views += [(None, start + dt.timedelta(days=i), p) for i in range(4) for p in ("a", "c")] + [("e", None, "a"), ("e", None, "c")]
    spark.createDataFrame(views, "entity_id string, event_timestamp timestamp, product_id string").write.parquet(f"{tmp_dir}/views")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = products.coviewed_product_pairs(spark.read.parquet(f"{tmp_dir}/views"))
        assert [tuple(r) for r in out.collect()] == [("a", "b", 3)]
        plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_view_stats_lower_median(spark, data_root):
    views = _views(spark, data_root)
    per = defaultdict(list)
    for r in views.collect():
        per[r.product_id].append(r.view_duration_seconds)
    got = {r.product_id: (r.n_views, r.median_duration)
           for r in products.product_view_stats(views).collect()}
    for p, ds in per.items():
        ds = sorted(ds)
        assert got[p] == (len(ds), ds[math.ceil(len(ds) / 2) - 1])


def test_attribution_matches_plain_python(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()
    views = P.parse_product_views(clean)
    life = O.order_lifecycle(clean)
    items = P.explode_order_items(clean)
    got = {r.order_id: (r.source_page, r.viewed_at, r.n_touches)
           for r in products.order_source_attribution(views, life, items).collect()}
    by_ep = defaultdict(list)
    for r in views.collect():
        by_ep[(r.entity_id, r.product_id)].append((r.event_timestamp, r.source_page))
    prods = defaultdict(set)
    for r in items.collect():
        prods[r.order_id].add(r.product_id)
    for r in life.where("placed_at is not null").collect():
        touches = [(t, s) for p in prods[r.order_id] for t, s in by_ep[(r.entity_id, p)]
                   if r.placed_at - dt.timedelta(hours=24) <= t <= r.placed_at]
        if touches:
            t, s = sorted(touches, key=lambda x: (-x[0].timestamp(), x[1]))[0]
            assert got[r.order_id] == (s, t, len(touches))
        else:
            assert got[r.order_id] == (None, None, 0)


def _most_rows(node) -> int:
    """The most rows that any operator of an executed plan puts out."""
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    return max([metric.get().value() if metric.isDefined() else 0]
               + [_most_rows(children.apply(i)) for i in range(children.size())])


def test_attribution_of_a_busy_entity(spark):
    """Hundreds of views and orders of one product in two days: no order meets every view."""
    start, day = dt.datetime(2026, 11, 2), dt.timedelta(days=1)
    # Views at midnight, at the instant of an order and a day before it, and two pages at equal times.
    views = [("e", start + i // 2 * dt.timedelta(minutes=6), "p", f"page{i * 7 % 5}") for i in range(900)]
    views += [("e", start - i * day, "p", "early") for i in (1, 2)] + [("other", start, "p", "x"), (None, start, "p", "x"), ("e", start, None, "x")]
    placed = [start + i * dt.timedelta(minutes=9) for i in range(400)]
    life = spark.createDataFrame([(str(i), "e", t) for i, t in enumerate(placed)] + [("none", None, start), ("never", "e", None)],
                                 "order_id string, entity_id string, placed_at timestamp")
    items = spark.createDataFrame([(i, p) for i in [*map(str, range(400)), "none"] for p in ("p", "p", "q", None)],
                                  "order_id string, product_id string")
    rows = spark.createDataFrame(views, "entity_id string, event_timestamp timestamp, product_id string, source_page string")
    want = {("none", None, None, 0)}
    for i, t in enumerate(placed):
        touches = [(v, page) for e, v, p, page in views if e == "e" and p == "p" and t - day <= v <= t]
        last = max(v for v, _ in touches)
        want.add((str(i), min(page for v, page in touches if v == last), last, len(touches)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = products.order_source_attribution(rows, life, items)
        assert {tuple(r) for r in out.collect()} == want
        assert _most_rows(out._jdf.queryExecution().executedPlan()) < 5000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
