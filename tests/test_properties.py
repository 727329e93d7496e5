"""Properties that must hold whatever the tuning: profile text rules and
bucket-size independence of the ordered helpers."""

import datetime as dt
import os
import statistics

from eventlake.operators import ordered, profiling, sessions
from eventlake.plans.inputs import Inputs


def test_describe_uses_only_numeric_text(spark):
    # Made-up values: two numbers, one word, one null, one spaced number.
    rows = [("1", "a"), ("2.5", "b"), ("x", "c"), (None, "d"), (" 3", "e")]
    df = spark.createDataFrame(rows, "event_name string, entity_id string")
    out = {r.summary: r for r in profiling.describe_events(df, ["event_name", "entity_id"]).collect()}
    assert out["count"].event_name == "4"
    assert float(out["mean"].event_name) == statistics.fmean([1, 2.5])
    assert abs(float(out["stddev"].event_name) - statistics.stdev([1, 2.5])) < 1e-12
    assert (out["min"].event_name, out["max"].event_name) == (" 3", "x")
    assert out["mean"].entity_id is None and out["stddev"].entity_id is None


def test_sessions_do_not_depend_on_bucket_size(spark, data_root):
    clean = Inputs(spark, os.path.join(data_root, "sf0.01")).clean_table()
    results = [sorted(tuple(r) for r in sessions.sessionize_activity(clean, bucket_seconds=b)
                      .collect()) for b in (300, 3600, 7 * 86_400)]
    assert results[0] == results[1] == results[2]


def test_gap_groups_single_hot_key_many_buckets(spark):
    start = dt.datetime(2026, 11, 1)
    # One key, an event every 10 minutes for two days, then a 45-minute gap.
    times = [start + dt.timedelta(minutes=10 * i) for i in range(288)]
    times += [times[-1] + dt.timedelta(minutes=45 + 5 * i) for i in range(3)]
    df = spark.createDataFrame([("hot", t) for t in times], "k string, ts timestamp")
    out = ordered.gap_groups(df, ["k"], "ts", 1800, out="g", bucket_seconds=600).collect()
    starts = {r.g for r in out}
    assert starts == {times[0], times[288]}
