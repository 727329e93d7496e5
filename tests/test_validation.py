"""Registry validation against a plain-Python statement of the rules."""

import os
from collections import Counter

import pytest

from eventlake.operators import validate as V
from eventlake.plans import events
from eventlake.plans.inputs import Inputs
from tests import brute


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_matches_rules(spark, data_root, folder):
    inp = Inputs(spark, os.path.join(data_root, folder))
    reg = brute.registry_dict(inp.registry())
    raw = [r.asDict() for r in inp.event_log().collect()]
    want = Counter()
    for r in raw:
        why = brute.reason(r, reg)
        if why:
            want[(r["event_name"], r["event_timestamp"], r["event_category"], r["event_value"],
                  r["entity_id"], why)] += 1
    got = Counter(tuple(r) for r in events.quarantine_invalid_events(
        spark, os.path.join(data_root, folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clean_log_matches_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    inp = Inputs(spark, path)
    reg = brute.registry_dict(inp.registry())
    want = set()
    for r in inp.event_log().collect():
        r = r.asDict()
        if brute.reason(r, reg) is None:
            want.add((brute.norm_name(r["event_name"]), r["event_timestamp"],
                      r["event_category"], r["event_value"], r["entity_id"].strip(" ").lower()))
    got = [tuple(r) for r in events.clean_event_log(spark, path).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_error_counts_sum_to_quarantine(spark, data_root):
    path = os.path.join(data_root, "odd")
    inp = Inputs(spark, path)
    counts = V.payload_error_counts(inp.event_log(), inp.registry())
    total = sum(r.n_rows for r in counts.collect())
    assert total == V.quarantine_invalid_events(inp.event_log(), inp.registry()).count()
    assert {r.reason for r in counts.collect()} <= set(V.REASONS)


def test_strict_json_cases(spark):
    # Payloads made up for the test: valid, Python-style, truncated, extra key.
    rows = [
        ("product_view", "product",
         '{"product_id": "a", "category": "books", "view_duration_seconds": 12, "source_page": "home"}'),
        ("product_view", "product",
         "{'product_id': 'a', 'category': 'books', 'view_duration_seconds': 12, 'source_page': 'home'}"),
        ("product_view", "product", '{"product_id": "a", "category": "books"'),
        ("product_view", "product",
         '{"product_id": "a", "category": "books", "view_duration_seconds": "12", "source_page": "home"}'),
        ("product_view", "product",
         '{"product_id": "a", "category": "books", "view_duration_seconds": 1.5, "source_page": "home", "schema_version": 2}'),
        ("product_view", "product",
         '{"product_id": "a", "category": "books", "view_duration_seconds": null, "source_page": "home"}'),
        ("logout", "account", '{"session_duration_minutes": 5.0, "logout_type": "user_initiated"}'),
        ("logout", "account", '{"session_duration_minutes": 5, "logout_type": "user_initiated"}'),
        (" Product View ", "product",
         '{"product_id": "a", "category": "books", "view_duration_seconds": 2, "source_page": "home"}'),
        ("page_ping", "product", "{}"),
        ("product_view", "order", "{}"),
    ]
    reg = V.Registry(
        category={"product_view": "product", "logout": "account"},
        fields={"product_view": [V.Field("product_id", "string", True, ""),
                                 V.Field("category", "string", True, ""),
                                 V.Field("view_duration_seconds", "double", True, ""),
                                 V.Field("source_page", "string", True, "")],
                "logout": [V.Field("session_duration_minutes", "int", True, ""),
                           V.Field("logout_type", "string", True, "")]})
    df = spark.createDataFrame(
        [(n, "2026-11-02 10:00:00", c, v, "e1") for n, c, v in rows],
        "event_name string, event_timestamp string, event_category string, event_value string, "
        "entity_id string").selectExpr("event_name", "cast(event_timestamp as timestamp) as event_timestamp",
                                       "event_category", "event_value", "entity_id")
    got = [r.reason for r in V.with_reason(df, reg).select("reason").collect()]
    assert got == [None, "bad_json", "bad_json", "bad_type", "extra_field", "missing_field",
                   "bad_type", None, None, "unknown_name", "category_mismatch"]
