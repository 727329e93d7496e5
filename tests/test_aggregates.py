"""Grouped counts and sums against plain Python over the same clean rows."""

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict

import pytest

from eventlake.operators import accounts as A
from eventlake.operators import activity
from eventlake.operators import orders as O
from eventlake.operators import parse as P
from eventlake.plans.inputs import Inputs


@pytest.fixture(scope="module")
def data(spark, data_root):
    inp = Inputs(spark, os.path.join(data_root, "sf0.01"))
    clean = inp.clean()
    return {"clean": clean, "rows": clean.collect(), "accounts": inp.accounts(),
            "acc_rows": inp.accounts().collect()}


def test_daily_and_hourly_counts(data):
    rows = data["rows"]
    days = defaultdict(list)
    hours = defaultdict(list)
    for r in rows:
        days[(r.event_timestamp.date(), r.event_category, r.event_name)].append(r.entity_id)
        hours[r.event_timestamp.replace(minute=0, second=0, microsecond=0)].append(r.entity_id)
    got = {(r.event_date, r.event_category, r.event_name): (r.n_events, r.n_entities)
           for r in activity.daily_event_counts(data["clean"]).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in days.items()}
    got = {r.hour_start: (r.n_entities, r.n_events)
           for r in activity.hourly_active_entities(data["clean"]).collect()}
    assert got == {k: (len(set(v)), len(v)) for k, v in hours.items()}


def test_entity_summary(data):
    per = defaultdict(list)
    for r in data["rows"]:
        per[r.entity_id].append(r)
    got = {r.entity_id: tuple(r)[1:] for r in
           activity.entity_activity_summary(data["clean"]).collect()}
    for e, rs in per.items():
        cats = Counter(r.event_category for r in rs)
        assert got[e] == (min(r.event_timestamp for r in rs), max(r.event_timestamp for r in rs),
                          len(rs), cats["product"], cats["order"], cats["account"],
                          len({r.event_timestamp.date() for r in rs}))
    assert len(got) == len(per)


def test_login_and_signup_stats(data):
    rows = data["acc_rows"]
    logins = [r for r in rows if r.event_name in ("login_success", "login_failed")]
    rates = defaultdict(lambda: [0, 0])
    for r in logins:
        rates[(r.location, r.device_type)][r.event_name == "login_failed"] += 1
    got = {(r.location, r.device_type): (r.n_success, r.n_failed, r.failure_rate)
           for r in A.failed_login_rates(data["accounts"]).collect()}
    assert got == {k: (s, f, f / (s + f)) for k, (s, f) in rates.items()}

    outs = defaultdict(list)
    for r in rows:
        if r.event_name == "logout":
            outs[r.logout_type].append(r.session_duration_minutes)
    got = {r.logout_type: r for r in A.logout_session_stats(data["accounts"]).collect()}
    for t, ms in outs.items():
        g = got[t]
        assert (g.n, g.min_minutes, g.max_minutes, g.n_over_day) == (
            len(ms), min(ms), max(ms), sum(m > 1440 for m in ms))
        assert abs(g.mean_minutes - statistics.fmean(ms)) < 1e-9

    signups = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.event_name == "account_created":
            k = (r.event_timestamp.date(), r.registration_source)
            signups[k][0] += 1
            signups[k][1] += bool(r.marketing_opt_in)
    got = {(r.signup_date, r.registration_source): (r.n_created, r.n_opt_in)
           for r in A.registration_source_mix(data["accounts"]).collect()}
    assert got == {k: tuple(v) for k, v in signups.items()}

    ips = defaultdict(list)
    for r in logins:
        ips[r.ip_address].append(r)
    want = {ip: (len({r.entity_id for r in rs}), len(rs),
                 sum(r.event_name == "login_failed" for r in rs))
            for ip, rs in ips.items() if len({r.entity_id for r in rs}) >= 3}
    got = {r.ip_address: (r.n_entities, r.n_logins, r.n_failed)
           for r in A.shared_ip_logins(data["accounts"]).collect()}
    assert got == want


def test_revenue_funnel_and_stale_orders(data):
    clean = data["clean"]
    life = {r.order_id: r for r in O.order_lifecycle(clean).collect()}
    items = P.explode_order_items(clean).collect()
    pay = {r.order_id: r.payment_method for r in P.first_order_payloads(clean).collect()}
    rev = defaultdict(lambda: [0, 0, set()])
    cents = defaultdict(int)
    for r in items:
        rev[r.product_id][0] += r.quantity
        rev[r.product_id][1] += r.item_cents
        rev[r.product_id][2].add(r.order_id)
        cents[r.order_id] += r.item_cents
    got = {r.product_id: (r.units, r.revenue, r.n_orders)
           for r in O.product_revenue(P.explode_order_items(clean)).collect()}
    assert got == {p: (u, c / 100, len(o)) for p, (u, c, o) in rev.items()}

    daily = defaultdict(lambda: [0, 0])
    funnel = defaultdict(lambda: [0, 0, 0, 0])
    for o, r in life.items():
        if r.placed_at is None:
            continue
        d = r.placed_at.date()
        daily[(d, pay[o])][0] += 1
        daily[(d, pay[o])][1] += cents.get(o, 0)
        f = funnel[d]
        f[0] += 1
        f[1] += r.confirmed_at is not None
        f[2] += r.shipped_at is not None
        f[3] += r.delivered_at is not None
    got = {(r.placed_date, r.payment_method): (r.n_orders, r.revenue)
           for r in O.daily_revenue(clean).collect()}
    assert got == {k: (n, c / 100) for k, (n, c) in daily.items()}
    got = {r.placed_date: tuple(r)[1:] for r in O.order_funnel(O.order_lifecycle(clean)).collect()}
    assert got == {d: tuple(v) for d, v in funnel.items()}

    cutoff = dt.datetime(2026, 12, 1)
    want = {o for o, r in life.items() if r.placed_at is not None
            and r.placed_at <= cutoff - dt.timedelta(days=7) and r.delivered_at is None}
    got = O.stale_orders(O.order_lifecycle(clean), cutoff).collect()
    assert {r.order_id for r in got} == want
    stage_col = {"order_placed": "placed_at", "order_confirmed": "confirmed_at",
                 "order_shipped": "shipped_at", "order_delivered": "delivered_at"}
    for r in got:
        assert r.last_stage == life[r.order_id].final_stage
        assert r.last_stage_at == getattr(life[r.order_id], stage_col[r.last_stage])
