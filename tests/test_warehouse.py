"""The stored warehouse, the product table and profiles at order time."""

import os
from collections import Counter, defaultdict

import pytest

from eventlake.operators import accounts as A
from eventlake.operators import orders as O
from eventlake.operators import parse as P
from eventlake.plans import events
from eventlake.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def inputs(request, spark, data_root):
    return Inputs(spark, os.path.join(data_root, request.param))


def test_ledger_accounts_for_every_row(spark, inputs, tmp_path):
    out = str(tmp_path)
    load = lambda: events.store_warehouse(spark, inputs.event_log(), inputs.registry(), out)
    ledger = sorted(map(tuple, load().collect()), key=str)
    assert sum(r[2] for r in ledger) == inputs.event_log().count()
    assert all(raw == bad + again + clean and again >= 0 for _, _, raw, bad, again, clean in ledger)
    clean = inputs.clean_table()
    stored = spark.read.parquet(f"{out}/clean").select(*clean.columns)
    assert stored.exceptAll(clean).count() == clean.exceptAll(stored).count() == 0
    assert sorted(map(tuple, load().collect()), key=str) == ledger


def test_catalog_against_counting(spark, inputs):
    clean = inputs.clean_table()
    categories, prices = defaultdict(Counter), defaultdict(Counter)
    for r in P.parse_product_views(clean).collect():
        categories[r.product_id][r.category] += 1
    for r in P.explode_order_items(clean).collect():
        prices[r.product_id][r.price] += 1
    got = {r.product_id: r for r in events.product_catalog(spark, inputs.folder).collect()}
    assert set(got) == (set(categories) | set(prices)) - {None}
    for product, row in got.items():
        seen = [(-n, c) for c, n in categories[product].items() if c is not None]
        paid = [(-n, p) for p, n in prices[product].items() if p is not None]
        assert row.category == (min(seen)[1] if seen else None)
        assert row.category_share == (-min(seen)[0] / sum(categories[product].values()) if seen else None)
        assert row.usual_price == (min(paid)[1] if paid else None)
        assert (row.min_price, row.max_price) == ((min(p for _, p in paid), max(p for _, p in paid))
                                                  if paid else (None, None))


def test_change_history_parses_the_log_once(spark, inputs):
    out = events.account_change_history(spark, inputs.folder)
    # What remains to be done starts from the stored settings, not from the log.
    assert {os.path.basename(os.path.dirname(f)).split("-")[0] for f in out.inputFiles()} == {"settings"}
    want = A.account_change_history(A.profile_settings(inputs.accounts(shared=True)))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_profiles_at_order_time_follow_the_change_history(spark, inputs):
    clean = inputs.clean_table()
    history = defaultdict(list)
    for r in A.account_change_history(A.profile_settings(inputs.accounts(shared=True))).collect():
        history[r.entity_id, r.field].append(r)
    got = events.order_profile_as_of(spark, inputs.folder).collect()
    assert len(got) == O.order_lifecycle(clean).where("placed_at IS NOT NULL").count()
    for row in got:
        for field in A.PROFILE_FIELDS:
            held = [h.value for h in history[row.entity_id, field]
                    if h.valid_from <= row.placed_at and (h.valid_to is None or row.placed_at < h.valid_to)]
            assert [row[field]] == (held or [None])
