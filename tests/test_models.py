"""Learned scores: held-out accuracy and coverage."""

import os

from eventlake.plans import models


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_purchase_propensity_scores_everyone_and_beats_chance(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    out = models.purchase_propensity(spark, path)
    rows = out.collect()
    assert len(rows) == len({r.entity_id for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    auc = _auc([(r.score, r.placed_order) for r in rows if r.held_out])
    assert auc is not None and auc > 0.55


def test_login_risk_beats_chance(spark, data_root):
    rows = models.login_risk_scores(spark, os.path.join(data_root, "sf0.1")).collect()
    auc = _auc([(r.risk_score, r.event_name == "login_failed") for r in rows])
    assert auc is not None and auc > 0.5


def test_segments_cover_every_entity_once(spark, data_root):
    out = models.entity_segments(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(out) == len({r.entity_id for r in out})
    assert {r.segment for r in out} <= set(range(5)) and len({r.segment for r in out}) > 1


def test_login_attempt_features_match_plain_python(spark, data_root):
    import datetime as dt
    from collections import defaultdict

    from eventlake.plans.inputs import Inputs

    path = os.path.join(data_root, "sf0.01")
    accounts = Inputs(spark, path).accounts()
    logins = [r for r in accounts.collect() if r.event_name in ("login_success", "login_failed")]
    epoch = dt.datetime(1970, 1, 1)

    def hour(t):
        return int((t - epoch).total_seconds() // 3600)

    fails = defaultdict(int)
    first_use = {}
    for r in logins:
        if r.event_name == "login_failed":
            fails[(r.entity_id, hour(r.event_timestamp))] += 1
        k = (r.entity_id, r.ip_address)
        first_use[k] = min(first_use.get(k, r.event_timestamp), r.event_timestamp)
    got = models.login_attempt_features(spark, path).collect()
    assert len(got) == len(logins)
    for r in got:
        h = hour(r.event_timestamp)
        assert r.prior_failures == sum(fails[(r.entity_id, h - k)] for k in range(1, 25))
        assert r.new_ip == (first_use[(r.entity_id, r.ip_address)] == r.event_timestamp)


def test_purchase_propensity_reads_its_features_once_learned(spark, data_root):
    files = models.purchase_propensity(spark, os.path.join(data_root, "sf0.01")).inputFiles()
    assert files and all("/features-" in f for f in files)
