"""Open sessions per hour and frequent journeys against plain Python."""

import datetime as dt
import itertools
import os
from collections import defaultdict

from eventlake.operators import journeys
from eventlake.operators.journeys import frequent_journeys, session_steps
from eventlake.operators.sessions import concurrent_sessions, sessionize_activity
from eventlake.plans.inputs import Inputs

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 11, 1, 10)


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _open_by_hour(sessions):
    """hour: (peak, peak_at, mean) by trying every instant at which a session or an hour begins."""
    parts = defaultdict(list)
    for start, end in sessions:
        hour = _hour(start)
        while hour <= end:
            parts[hour].append((max(start, hour), min(end, hour + HOUR)))
            hour += HOUR
    out = {}
    for hour, own in parts.items():
        tries = [(sum(s <= t <= e for s, e in own), t) for t in sorted({s for s, _ in own})]
        peak = max(n for n, _ in tries)
        out[hour] = (peak, next(t for n, t in tries if n == peak),
                     round(sum(((e - s) for s, e in own), dt.timedelta()) / HOUR, 9))
    return out


def _rows(df):
    return {r.hour_start: (r.peak, r.peak_at, round(r.mean_open, 9)) for r in df.collect()}


def test_open_sessions_at_boundaries(spark):
    us = dt.timedelta(microseconds=1)
    sessions = [(T0, T0), (T0, T0), (T0 - us, T0 - us), (T0 - 3 * HOUR, T0 + 2 * HOUR), (T0 + us, T0 + HOUR - us),
                (T0 + HOUR - us, T0 + HOUR), (T0 + HOUR + us, T0 + HOUR + 9 * us), (T0 + HOUR + 9 * us, T0 + HOUR + 10 * us)]
    df = spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")
    assert _rows(concurrent_sessions(df)) == _open_by_hour(sessions)
    assert concurrent_sessions(df.limit(0)).collect() == []


def test_open_sessions_are_read_once(spark, tmp_dir):
    sessions = [(T0, T0 + HOUR), (T0, T0 + HOUR), (T0 + HOUR / 2, T0 + 2 * HOUR), (None, T0), (T0, None), (None, None)]
    spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp").write.parquet(f"{tmp_dir}/sessions")
    out = concurrent_sessions(spark.read.parquet(f"{tmp_dir}/sessions"))
    assert _rows(out) == _open_by_hour(sessions[:3])
    assert out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan") == 1


def test_open_sessions_of_the_log(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean_table()
    sessions = sessionize_activity(clean).select("session_start", "session_end").collect()
    got = _rows(concurrent_sessions(spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")))
    assert got == _open_by_hour([tuple(s) for s in sessions])
    assert set(got) == {_hour(r.event_timestamp) for r in clean.select("event_timestamp").collect()}


def _journeys(sessions, least):
    """All subsequences of all sessions, counted."""
    entities, times = defaultdict(set), defaultdict(int)
    for (entity, _), steps in sessions.items():
        for journey in {j for n in range(2, len(steps) + 1) for j in itertools.combinations(steps, n)}:
            entities[journey].add(entity)
            times[journey] += 1
    return {(" > ".join(j), len(j), len(e), times[j]) for j, e in entities.items() if len(e) >= least}


def test_journeys_of_made_up_sessions(spark):
    view = '{"source_page": "%s"}'
    kinds = [("login_success", "{}"), ("product_view", view % "home"), ("product_view", view % "search"), ("order_placed", "{}")]
    rows, sessions = [], defaultdict(list)
    for entity in range(40):
        for number in range(3):
            start = T0 + dt.timedelta(hours=20 * number, minutes=entity)
            for i in range((entity * 7 + number) % 8):
                name, value = kinds[(entity * i + i * i + number) % 4]
                # Every third event has the time of the one before it.
                at = start + dt.timedelta(minutes=12 * (i - (i % 3 == 2)))
                rows.append((f"e{entity}", at, name, value))
                step = name if value == "{}" else f"product_view:{value[17:-2]}"
                sessions[f"e{entity}", number].append((at, step))
    df = spark.createDataFrame(rows, "entity_id string, event_timestamp timestamp, event_name string, event_value string")
    steps = {key: [s for _, s in sorted(events)] for key, events in sessions.items()}
    got = [tuple(r) for r in frequent_journeys(session_steps(df), 5, 0.0).select(
        "journey", "n_steps", "n_entities", "n_sessions").collect()]
    want = _journeys(steps, 5)
    assert max(n for _, n, _, _ in want) > 3
    assert len(got) == len(set(got)) and set(got) == want
    assert frequent_journeys(session_steps(df.limit(0))).collect() == []


def test_journeys_across_parts_of_long_sessions(spark, monkeypatch):
    monkeypatch.setattr(journeys, "PART", 3)
    sessions = {(f"e{i}", 0): ["abc"[(i * k * k + k * k // 3 + i) % 3] for k in range(4 + i % 8)] for i in range(24)}
    rows = [(entity, T0, step, 50 + place) for (entity, _), steps in sessions.items() for place, step in enumerate(steps)]
    df = spark.createDataFrame(rows, "entity_id string, session_start timestamp, step string, place long")
    want = _journeys(sessions, 6)
    assert max(n for _, n, _, _ in want) > 4
    assert {tuple(r) for r in frequent_journeys(df, 6, 0.0).select("journey", "n_steps", "n_entities", "n_sessions").collect()} == want


def test_steps_of_sessions_are_found_in_one_pass(spark):
    df = spark.createDataFrame([("e", T0, "logout", "{}")], "entity_id string, event_timestamp timestamp, event_name string, event_value string")
    plan = session_steps(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("parse_json") <= 2
