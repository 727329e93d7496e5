"""Gap grouping, sessions, bursts and change histories against plain Python."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from eventlake.operators import accounts as A
from eventlake.operators import ordered, sessions
from eventlake.plans.inputs import Inputs
from tests import brute

T0 = dt.datetime(2026, 11, 1, 23, 40)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_gap_groups_across_buckets_and_ties(spark):
    # A hot key spanning many hourly buckets, an exact 30-minute gap (same
    # group), a 30 min + 1 µs gap (new group), equal times, and a second key.
    minutes = [0, 10, 10, 40, 70.0000001 + 0.0, 100, 250, 251, 280, 310, 341, 700]
    rows = [("hot", _ts(m)) for m in minutes] + [("cold", _ts(5)), ("cold", _ts(300))]
    rows += [("hot", _ts(40) + dt.timedelta(minutes=30, microseconds=1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    out = ordered.gap_groups(df, ["k"], "ts", 1800, out="g", bucket_seconds=3600).collect()
    by_key = defaultdict(list)
    for k, ts in rows:
        by_key[k].append(ts)
    want = {}
    for k, times in by_key.items():
        for t, g in zip(times, brute.gap_groups(times, 1800 * 1_000_000)):
            want[(k, t)] = g
    assert len(out) == len(rows)
    for r in out:
        assert r.g == want[(r.k, r.ts)]


def test_previous_and_next_across_buckets(spark):
    rows = [("a", _ts(m), f"v{i}") for i, m in enumerate([0, 5, 65, 190, 191, 600])]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string") \
        .withColumn("b", ordered.time_bucket("ts", 3600))
    prev = {r.ts: r.prev_v for r in ordered.previous_values(df, ["k"], ["ts"], ["v"], "b").collect()}
    nxt = {r.ts: r.next_v for r in ordered.next_values(df, ["k"], ["ts"], ["v"], "b").collect()}
    times = [r[1] for r in rows]
    for i, t in enumerate(times):
        assert prev[t] == (rows[i - 1][2] if i else None)
        assert nxt[t] == (rows[i + 1][2] if i + 1 < len(rows) else None)


def test_sessions_match_plain_python(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean()
    got = {(r.entity_id, r.session_start): (r.session_end, r.n_events, r.n_views)
           for r in sessions.sessionize_activity(clean).collect()}
    per = defaultdict(list)
    for r in clean.select("entity_id", "event_timestamp", "event_name").collect():
        per[r.entity_id].append((r.event_timestamp, r.event_name))
    want = {}
    for e, evs in per.items():
        starts = brute.gap_groups([t for t, _ in evs], 1800 * 1_000_000)
        for (t, name), s in zip(evs, starts):
            end, n, v = want.get((e, s), (t, 0, 0))
            want[(e, s)] = (max(end, t), n + 1, v + (name == "product_view"))
    assert got == want


def test_failure_bursts_match_plain_python(spark, data_root):
    accounts = Inputs(spark, os.path.join(data_root, "sf0.01")).accounts()
    got = {(r.entity_id, r.burst_start): (r.burst_end, r.n_failures, r.n_ips)
           for r in sessions.login_failure_bursts(accounts).collect()}
    per = defaultdict(list)
    for r in accounts.where(F.col("event_name") == "login_failed").collect():
        per[r.entity_id].append((r.event_timestamp, r.ip_address))
    want = {}
    for e, evs in per.items():
        groups = defaultdict(list)
        for (t, ip), s in zip(evs, brute.gap_groups([t for t, _ in evs], 120 * 1_000_000)):
            groups[s].append((t, ip))
        for s, g in groups.items():
            if len(g) >= 3:
                want[(e, s)] = (max(t for t, _ in g), len(g), len({ip for _, ip in g}))
    assert got == want


def test_change_history_matches_plain_python(spark, data_root):
    accounts = Inputs(spark, os.path.join(data_root, "sf0.01")).accounts()
    settings = A.profile_settings(accounts)
    got = sorted(tuple(r) for r in A.account_change_history(settings).collect())
    per = defaultdict(list)
    for r in settings.collect():
        per[(r.entity_id, r.field)].append((r.event_timestamp, r.value))
    want = []
    for (e, f), vals in per.items():
        kept = []
        for t, v in sorted(vals):
            if not kept or kept[-1][1] != v:
                kept.append((t, v))
        for i, (t, v) in enumerate(kept):
            want.append((e, f, v, t, kept[i + 1][0] if i + 1 < len(kept) else None))
    assert got == sorted(want)
