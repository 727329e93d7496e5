"""Repair of quarantined events against a plain-Python statement of the rules."""

import ast
import json
import os
import re
from collections import Counter

import pytest

from eventlake.functions.pydict import dict_literal_to_json
from eventlake.operators import recover, validate
from eventlake.plans.inputs import Inputs
from tests import brute


# All texts are made up for the test.
@pytest.mark.parametrize("text,want", [
    ("{'a': 'it\\'s', 'b': \"O'Neil\", 'c': [1, {'d': None}], 'e': True}", {"a": "it's", "b": "O'Neil", "c": [1, {"d": None}], "e": True}),
    ("  {'a': 'say \"hi\"\\n\\x41\\u00e9', 'n': -1.5e3} ", {"a": 'say "hi"\nAé', "n": -1500.0}),
    ("{'a': '}, \\'b\\': 1'}", {"a": "}, 'b': 1"}), ("{}", {}),
    ("{'a': 'cut o", None), ("{'a': 1", None), ("{'a': true}", None), ("{'a': (1, 2)}", None), ("{1: 2}", None),
    ("{'a': 1, 'a': 2}", None), ("{'a': 1e999}", None), ("{'a': open('x')}", None), ("['a']", None), ("", None), (None, None),
    ("{'a': " * 5000, None), ("{'a': '\x00'}", None)])
def test_dict_literals(text, want):
    got = dict_literal_to_json(text)
    assert (got if want is None else json.loads(got)) == want


def repaired(row, reg):
    """The row after all repairs, by the rules."""
    name = brute.norm_name(row["event_name"])
    if name not in reg:
        return row
    category, fields = reg[name]
    payload = brute.strict_object(row["event_value"])
    if payload is None:
        try:
            payload = ast.literal_eval((row["event_value"] or "").strip())
        except (SyntaxError, ValueError):
            return {**row, "event_category": category}
    if not isinstance(payload, dict):
        return {**row, "event_category": category}
    out = {}
    for field, kind in fields:
        if field in payload:
            value = payload[field]
            number = r"-?(0|[1-9]\d*)" + (r"(\.\d+)?([eE][+-]?\d+)?" if kind == "double" else "")
            if kind in ("double", "int") and isinstance(value, str) and re.fullmatch(number, value):
                value = json.loads(value)
            out[field] = value
    return {**row, "event_category": category, "event_value": json.dumps(out)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recovered_events_match_rules(spark, data_root, tmp_dir, folder):
    inp = Inputs(spark, os.path.join(data_root, folder))
    reg = brute.registry_dict(inp.registry())
    failed = validate.quarantine_invalid_events(inp.event_log(), inp.registry())
    good, bad = recover.recover_events(spark, failed, inp.registry(), tmp_dir)
    want, stays = set(), Counter()
    key = lambda r: (r["event_name"], r["event_timestamp"], r["event_category"],
                     json.dumps(json.loads(r["event_value"]), sort_keys=True), r["entity_id"])
    for r in map(lambda r: r.asDict(), failed.collect()):
        new = repaired(r, reg)
        if brute.reason(new, reg) is None:
            want.add(key({**new, "event_name": brute.norm_name(r["event_name"]), "entity_id": r["entity_id"].strip(" ").lower()}))
        else:
            stays[tuple(r.values())] += 1
    got = [key(r.asDict()) for r in good.collect()]
    loose = lambda rows: Counter(re.sub(r"(\d)\.0\b", r"\1", str(r)) for r in rows)
    assert want and loose(got) == loose(want)
    assert Counter(tuple(r) for r in bad.collect()) == stays


def test_equal_payloads_spelt_differently_come_back_once(spark, tmp_dir, data_root):
    reg = Inputs(spark, os.path.join(data_root, "sf0.001")).registry()
    payloads = ['{"product_id": "a", "category": "toys", "view_duration_seconds": "1.50e1", "source_page": "home"}',
                '{"source_page":"home","category":"toys","product_id":"a","view_duration_seconds":15.0,"more":1}',
                "{'product_id': 'a', 'category': 'toys', 'view_duration_seconds': 15, 'source_page': 'home'}"]
    rows = spark.createDataFrame([(" Product View", "2026-11-02", "order", p, "E1 ", "bad_json") for p in payloads],
                                 "event_name string, at string, event_category string, event_value string, entity_id string, reason string")
    rows = rows.selectExpr("event_name", "cast(at as timestamp) event_timestamp", "event_category", "event_value", "entity_id", "reason")
    good, bad = recover.recover_events(spark, rows, reg, tmp_dir)
    assert [(r.event_name, r.event_category, r.entity_id) for r in good.collect()] == [("product_view", "product", "e1")]
    assert bad.count() == 0
    nothing = recover.recover_events(spark, rows.limit(0), reg, os.path.join(tmp_dir, "none"))
    assert [t.count() for t in nothing] == [0, 0]
