"""Products that entities are likely to want next, learned from what they looked at and ordered."""

from __future__ import annotations

import itertools

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import stored

#: An order says more about taste than a view does.
ORDER_WEIGHT = 5.0
FACTORS = 16
SEED = 42


def interactions(views: DataFrame, items: DataFrame) -> DataFrame:
    """One row per entity and product it viewed or ordered, with ``weight``.

    ``items`` may list an order once per stage; it counts once.
    """
    orders = items.select("entity_id", "product_id", "order_id").distinct()
    seen = views.select("entity_id", "product_id", F.lit(1.0).alias("w")).unionByName(
        orders.select("entity_id", "product_id", F.lit(ORDER_WEIGHT).alias("w")))
    return (seen.where("entity_id is not null and product_id is not null")
            .groupBy("entity_id", "product_id").agg(F.log1p(F.sum("w")).alias("weight")))


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each different value of ``column`` with a number from 0 on, without gaps.

    Rows are numbered within their partition, after all earlier partitions, so
    no task sees the whole column.
    """
    values = stored(rows.select(column).distinct().withColumn("_part", F.spark_partition_id()), number)
    sizes = values.groupBy("_part").count().orderBy("_part").collect()
    if not sizes:
        return values.select(column, F.lit(0).alias(number))
    starts = itertools.accumulate((r["count"] for r in sizes), initial=0)
    start = F.create_map(*(F.lit(x) for r, at in zip(sizes, starts) for x in (r["_part"], at)))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return values.select(column, (F.element_at(start, F.col("_part")) + place - 1).cast("int").alias(number))


def recommend_products(seen: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` products per entity that it has neither viewed nor ordered.

    ``seen`` comes from :func:`interactions`.  Entities and products get
    factors by alternating least squares on implicit feedback.  To leave out
    what an entity knows, it is given that many more products first; entities
    are asked for in groups of like need, so busy ones do not lengthen the lists
    of all others.  Entities that know every product get no row.
    """
    seen = stored(seen, "seen")  # read for entities, products and what they know
    entities = stored(numbered(seen, "entity_id", "entity"), "entities")
    products = stored(numbered(seen, "product_id", "product"), "products")
    known = stored(seen.join(entities, "entity_id").join(products, "product_id").select("entity", "product", "weight"), "known")
    if known.isEmpty():
        return seen.select("entity_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score")).limit(0)
    model = ALS(rank=FACTORS, maxIter=10, regParam=1.0, alpha=1.0, implicitPrefs=True, seed=SEED, userCol="entity",
                itemCol="product", ratingCol="weight").fit(known)

    catalogue = products.count()
    need = stored(known.groupBy("entity").agg((F.count("*") + most).alias("n"))
                  .select("entity", F.ceil(F.log2("n")).cast("int").alias("size")), "needs")
    found = None
    for size, in need.select("size").distinct().orderBy("size").collect():
        lists = model.recommendForUserSubset(need.where(F.col("size") == size).select("entity"), min(2**size, catalogue))
        rows = lists.select("entity", F.inline("recommendations"))
        found = rows if found is None else found.unionByName(rows)
    fresh = found.join(known.select("entity", "product"), ["entity", "product"], "left_anti")
    order = Window.partitionBy("entity").orderBy(F.desc("rating"), "product")
    return (fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(entities, "entity").join(products, "product")
            .select("entity_id", "rank", "product_id", F.col("rating").cast("double").alias("score")))
