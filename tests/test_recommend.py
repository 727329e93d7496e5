"""Recommendations on made-up tastes: better than what is most popular, and never known already."""

import random
from collections import Counter

from eventlake.operators import recommend


def test_tastes_beat_popularity(spark):
    pick = random.Random(4)
    groups = [[f"p{g}-{i}" for i in range(20)] for g in range(4)]
    seen, later = set(), {}
    for e in range(200):
        liked = pick.choices(range(4), [8, 2, 2, 2])[0]
        chosen = pick.sample(groups[liked], 13) + pick.sample([p for g in groups for p in g], 2)
        seen |= {(f"e{e}", p) for p in chosen[3:]}
        later[f"e{e}"] = set(chosen[:3]) - set(chosen[3:])
    everything = {("busy", p) for g in groups for p in g}
    views = spark.createDataFrame([*seen, *everything, (None, "p0-1"), ("e1", None)], "entity_id string, product_id string")
    items = spark.createDataFrame([(e, p, "o") for e, p in list(seen)[:50]] * 2, "entity_id string, product_id string, order_id string")
    table = recommend.interactions(views, items)
    assert table.count() == len(seen | everything)
    found = {}
    for r in recommend.recommend_products(table, 5).collect():
        found.setdefault(r.entity_id, {})[r.rank] = r.product_id
    assert found.keys() == later.keys() and all(sorted(x) == [1, 2, 3, 4, 5] for x in found.values())
    assert not {(e, p) for e, x in found.items() for p in x.values()} & seen
    popular = [p for p, _ in Counter(p for _, p in seen).most_common()]
    plain = {e: [p for p in popular if (e, p) not in seen][:5] for e in later}
    hits = lambda lists: sum(len(later[e] & set(x)) for e, x in lists.items())
    assert hits({e: x.values() for e, x in found.items()}) > 1.3 * hits(plain)


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("cast(id % 333 as string) as v").repartition(7)
    assert sorted(r.n for r in recommend.numbered(rows, "v", "n").collect()) == list(range(333))
    assert recommend.recommend_products(recommend.interactions(
        spark.createDataFrame([], "entity_id string, product_id string"),
        spark.createDataFrame([], "entity_id string, product_id string, order_id string"))).collect() == []


def test_interactions_are_read_once(spark):
    rows = [(f"e{i % 9}", f"p{i % 7}", 1.0) for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame(rows, "entity_id string, product_id string, weight double")
    recommend.recommend_products(table.mapInArrow(counted, table.schema), 2).collect()
    assert read.value == len(rows)
