"""Canonical payload JSON: compact text, key order and parsed values."""

import json
import os
import re

from eventlake.operators import parse as P
from eventlake.plans.inputs import Inputs


def _inp(spark, data_root, folder="sf0.01"):
    return Inputs(spark, os.path.join(data_root, folder))


def test_product_view_payload_round_trip(spark, data_root):
    clean = _inp(spark, data_root).clean()
    for r in P.payload_product_view(clean).collect():
        assert not re.search(r'":\s', r.payload) and not re.search(r'[\d"],\s"', r.payload)
        body = json.loads(r.payload)
        assert list(body) == ["product_id", "category", "view_duration_seconds", "source_page"]


def test_account_payload_shapes(spark, data_root):
    inp = _inp(spark, data_root)
    reg = inp.registry()
    clean = inp.clean()
    originals = {}
    for r in clean.where("event_category = 'account'").collect():
        originals.setdefault((r.event_name, r.entity_id, r.event_timestamp), []).append(
            json.loads(r.event_value))
    seen = set()
    for r in P.payload_account(clean, reg).collect():
        body = json.loads(r.payload)
        assert list(body) == [f.name for f in reg.fields[r.event_name]]
        assert body in originals[(r.event_name, r.entity_id, r.event_timestamp)]
        seen.add(r.event_name)
    assert seen == set(reg.names_of("account"))


def test_order_payload_recomputes_cents(spark, data_root):
    clean = _inp(spark, data_root, "odd").clean()
    for r in P.payload_order(clean).collect():
        body = json.loads(r.payload)
        assert list(body) == ["order_id", "items", "total_amount", "payment_method",
                              "shipping_address"]
        total = 0
        for item in body["items"]:
            assert list(item) == ["product_id", "price", "quantity", "item_total"]
            c = round(item["price"] * 100) * item["quantity"]
            assert round(item["item_total"] * 100) == c
            total += c
        assert round(body["total_amount"] * 100) == total
