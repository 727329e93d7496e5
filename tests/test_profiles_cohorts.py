"""Payload profiles, retention, anomalies, conversion and sampling against
plain-Python statements of their rules."""

import datetime as dt
import hashlib
import os
import statistics
from collections import Counter, defaultdict

import pytest

from eventlake.operators import activity, products
from eventlake.operators import orders as O
from eventlake.operators import parse as P
from eventlake.operators import validate as V
from eventlake.operators.sample import entity_sample
from eventlake.plans.inputs import Inputs
from tests import brute


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_key_drift(spark, data_root, folder):
    inp = Inputs(spark, os.path.join(data_root, folder))
    reg = brute.registry_dict(inp.registry())
    want = Counter()
    for r in inp.event_log().collect():
        n = brute.norm_name(r.event_name)
        obj = brute.strict_object(r.event_value)
        if n not in reg or obj is None:
            continue
        names = [f for f, _ in reg[n][1]]
        for k in set(obj) - set(names):
            want[(n, k, "extra")] += 1
        for k in names:
            if k not in obj:
                want[(n, k, "missing")] += 1
    got = {(r.event_name, r.key, r.kind): r.n_rows
           for r in V.payload_key_drift(inp.event_log(), inp.registry()).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_field_profile(spark, data_root, folder):
    inp = Inputs(spark, os.path.join(data_root, folder))
    reg = brute.registry_dict(inp.registry())
    rows = defaultdict(int)
    present = defaultdict(int)
    values = defaultdict(set)
    for r in inp.event_log().collect():
        n = brute.norm_name(r.event_name)
        obj = brute.strict_object(r.event_value)
        if n not in reg or obj is None:
            continue
        for f, t in reg[n][1]:
            rows[(n, f)] += 1
            v = obj.get(f)
            if v is None:
                continue
            present[(n, f)] += 1
            if brute.fits(v, t) and not t.startswith("array"):
                values[(n, f)].add(float(v) if t in ("double", "int") else v)
    got = {(r.event_name, r.field_name): r for r in
           V.payload_field_profile(inp.event_log(), inp.registry()).collect()}
    for key, n_rows in rows.items():
        r = got[key]
        assert (r.n_rows, r.n_present) == (n_rows, present[key])
        t = dict(reg[key[0]][1])[key[1]]
        if t.startswith("array"):
            assert r.n_distinct is None and r.min_value is None
            continue
        vals = values[key]
        assert r.n_distinct == len(vals)
        if vals and t in ("double", "int"):
            assert float(r.min_value) == min(vals) and float(r.max_value) == max(vals)
        elif vals and t == "string":
            assert (r.min_value, r.max_value) == (min(vals), max(vals))


def test_retention_cohorts(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()
    weeks = defaultdict(set)
    for r in clean.select("entity_id", "event_timestamp").collect():
        d = r.event_timestamp.date()
        weeks[r.entity_id].add(d - dt.timedelta(days=d.weekday()))
    size = Counter(min(w) for w in weeks.values())
    active = Counter()
    for w in weeks.values():
        first = min(w)
        for x in w:
            active[(first, (x - first).days // 7)] += 1
    want = {(c, k, size[c], n) for (c, k), n in active.items()}
    got = {tuple(r) for r in activity.retention_cohorts(clean).collect()}
    assert got == want


def test_volume_anomalies(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()
    daily = Counter((r.event_timestamp.date(), r.event_category)
                    for r in clean.select("event_timestamp", "event_category").collect())
    first = {}
    for d, c in daily:
        first[c] = min(first.get(c, d), d)
    got = {(r.event_date, r.event_category): r for r in
           activity.daily_volume_anomalies(clean).collect()}
    assert set(got) == set(daily)
    for (d, c), n in daily.items():
        r = got[(d, c)]
        assert r.n == n
        if d - dt.timedelta(days=7) < first[c]:
            assert r.baseline_mean is None and r.z is None and r.flagged is False
            continue
        base = [daily.get((d - dt.timedelta(days=i), c), 0) for i in range(1, 8)]
        mean, std = statistics.fmean(base), statistics.pstdev(base)
        assert abs(r.baseline_mean - mean) < 1e-9 and abs(r.baseline_std - std) < 1e-9
        if std == 0:
            assert r.z is None and r.flagged is False
        else:
            assert abs(r.z - (n - mean) / std) < 1e-9
            assert r.flagged == (abs((n - mean) / std) > 3)


def test_view_to_order_conversion(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()
    views, life, items = P.parse_product_views(clean), O.order_lifecycle(clean), \
        P.explode_order_items(clean)
    first = {}
    for r in views.collect():
        k = (r.entity_id, r.product_id)
        first[k] = min(first.get(k, r.event_timestamp), r.event_timestamp)
    prods = defaultdict(set)
    for r in items.collect():
        prods[r.order_id].add(r.product_id)
    placed = defaultdict(list)
    for r in life.where("placed_at is not null").collect():
        for p in prods[r.order_id]:
            placed[(r.entity_id, p)].append(r.placed_at)
    viewers, conv = Counter(), Counter()
    for (e, p), t in first.items():
        viewers[p] += 1
        if any(t <= x <= t + dt.timedelta(days=7) for x in placed[(e, p)]):
            conv[p] += 1
    got = {r.product_id: (r.n_viewers, r.n_converted)
           for r in products.view_to_order_conversion(views, life, items).collect()}
    assert got == {p: (viewers[p], conv[p]) for p in viewers}


def test_entity_sample(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()

    def sampled(e):
        h = int(hashlib.md5(f"42:sample:{e}".encode()).hexdigest()[:15], 16)
        return h % 100 == 0

    want = sorted(tuple(r) for r in clean.collect() if sampled(r.entity_id))
    assert sorted(tuple(r) for r in entity_sample(clean).collect()) == want
