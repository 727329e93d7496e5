"""Product analytics over product views and order line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_view_stats(views: DataFrame) -> DataFrame:
    """Views, distinct viewers, mean and lower median duration per product.

    The exact median keeps a count per distinct duration, so its buffer is
    bounded by the number of distinct durations, not by the views.
    """
    return views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.countDistinct("entity_id").alias("n_viewers"),
        F.avg("view_duration_seconds").alias("mean_duration"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY view_duration_seconds)")
        .alias("median_duration"))


def top_products_by_views(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each UTC day (ties by product id)."""
    daily = views.groupBy(F.to_date("event_timestamp").alias("view_date"), "product_id") \
        .agg(F.count(F.lit(1)).alias("n_views"))
    w = Window.partitionBy("view_date").orderBy(F.col("n_views").desc(), "product_id")
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("view_date", F.col("rank").cast("int").alias("rank"), "product_id",
                    "n_views"))


def ordered_products(lifecycle: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, entity_id, placed_at, product_id) per distinct product of
    each placed order."""
    placed = lifecycle.where(F.col("placed_at").isNotNull()).select(
        "order_id", "entity_id", "placed_at")
    products = items.select("order_id", "product_id").distinct()
    return placed.join(products, "order_id")


def view_to_order_conversion(views: DataFrame, lifecycle: DataFrame, items: DataFrame,
                             days: int = 7) -> DataFrame:
    """Share of a product's viewers who ordered it within ``days`` of first
    viewing it."""
    first = views.groupBy("entity_id", "product_id").agg(
        F.min("event_timestamp").alias("first_view"))
    ordered = ordered_products(lifecycle, items)
    converted = (first.join(ordered, ["entity_id", "product_id"])
                 .where((F.col("placed_at") >= F.col("first_view"))
                        & (F.col("placed_at") <= F.col("first_view")
                           + F.expr(f"INTERVAL {days} DAYS")))
                 .select("entity_id", "product_id").distinct()
                 .withColumn("_conv", F.lit(1)))
    return (first.join(converted, ["entity_id", "product_id"], "left")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_viewers"),
                 F.count("_conv").alias("n_converted"))
            .withColumn("rate", F.col("n_converted") / F.col("n_viewers")))


def coviewed_product_pairs(views: DataFrame, min_days: int = 3) -> DataFrame:
    """Product pairs viewed together on at least ``min_days`` entity-days.

    A pair can only reach the threshold when both products have that many
    entity-days, so rarer products are removed before pairs are formed;
    the pairs of an entity-day come from a join on (entity, day), which
    adaptive execution splits when one entity-day is large.

    Incomplete views are left out at the start: they pair with nothing, and
    with equal filters on both uses the distinct rows are computed once.
    """
    ed = (views.select("entity_id", F.to_date("event_timestamp").alias("d"), "product_id")
          .where("entity_id IS NOT NULL AND d IS NOT NULL AND product_id IS NOT NULL").distinct())
    frequent = (ed.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_days).select("product_id"))
    kept = ed.join(frequent, "product_id", "left_semi")
    a = kept.select("entity_id", "d", F.col("product_id").alias("product_a"))
    b = kept.select("entity_id", "d", F.col("product_id").alias("product_b"))
    return (a.join(b, ["entity_id", "d"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("n_entity_days"))
            .where(F.col("n_entity_days") >= min_days))


def order_source_attribution(views: DataFrame, lifecycle: DataFrame, items: DataFrame,
                             hours: int = 24) -> DataFrame:
    """Credit each placed order to the source page of the latest view, by
    its entity, of one of its products in the ``hours`` before placing.

    Views and orders of an (entity, product, UTC day) are put on one time line.
    An order marks there where its band opens and where it closes, or where the
    day ends, and reads how many views came before each mark and which was the
    last.  So no order meets every view in its band, however many a busy entity has.
    """
    placed = lifecycle.where(F.col("placed_at").isNotNull())
    opens = F.col("placed_at") - F.expr(f"INTERVAL {hours} HOURS")
    ordered = (ordered_products(placed, items).where("entity_id IS NOT NULL AND product_id IS NOT NULL")
               .withColumn("opens", opens))
    # At equal times a band opens before the views and closes after them.
    mark = lambda d, at, turn: F.struct(d.alias("d"), at.alias("at"), F.lit(turn).alias("turn"))
    day_end = lambda d: F.date_add(d, 1).cast("timestamp") - F.expr("INTERVAL 0.000001 SECONDS")
    closings = F.transform(F.sequence(F.to_date("opens"), F.to_date("placed_at")),
                           lambda d: mark(d, F.least("placed_at", day_end(d)), 1))
    orders = ordered.select("entity_id", "product_id", "order_id", "opens", F.inline(
        F.concat(F.array(mark(F.to_date("opens"), F.col("opens"), -1)), closings)))
    seen = (views.where("entity_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL")
            .select("entity_id", "product_id", F.to_date("event_timestamp").alias("d"),
                    F.col("event_timestamp").alias("at"), F.lit(0).alias("turn"), "source_page"))
    line = seen.unionByName(orders, allowMissingColumns=True)
    # The smallest page of equal times comes last.
    so_far = (Window.partitionBy("entity_id", "product_id", "d").orderBy("at", "turn", F.col("source_page").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    view = F.when(F.col("turn") == 0, F.struct((-F.unix_micros("at")).alias("k"), "source_page", F.col("at").alias("viewed_at")))
    marks = (line.withColumn("n", F.count(view).over(so_far)).withColumn("view", F.last(view, ignorenulls=True).over(so_far))
             .where("turn <> 0 AND n > 0"))
    inside = (F.col("turn") == 1) & (F.col("view.viewed_at") >= F.col("opens"))
    per_order = marks.groupBy("order_id").agg(F.min(F.when(inside, F.col("view"))).alias("_t"),
                                              F.sum(F.col("turn") * F.col("n")).alias("n_touches"))
    return (placed.select("order_id").join(per_order, "order_id", "left")
            .select("order_id", F.col("_t.source_page").alias("source_page"),
                    F.col("_t.viewed_at").alias("viewed_at"),
                    F.coalesce("n_touches", F.lit(0)).cast("bigint").alias("n_touches")))


def product_catalog(views: DataFrame, items: DataFrame) -> DataFrame:
    """One row per product found in views or order items.

    Its category is the one most views carry (ties: smallest), its usual price
    the one most items carry (ties: lowest).  Values are counted before they
    are compared, so a popular product is reduced where its rows are.
    """
    n = F.count(F.lit(1)).alias("n")
    ranked = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col("n")).alias("neg_n"), c)))
    seen = (views.where("product_id IS NOT NULL").groupBy("product_id", "category").agg(n)
            .groupBy("product_id").agg(ranked("category").alias("top"), F.sum("n").alias("n_views"))
            .select("product_id", F.col("top.category").alias("category"),
                    (-F.col("top.neg_n") / F.col("n_views")).alias("category_share")))
    sold = (items.where("product_id IS NOT NULL").groupBy("product_id", "price").agg(n)
            .groupBy("product_id").agg(ranked("price").alias("top"), F.min("price").alias("min_price"),
                                       F.max("price").alias("max_price"))
            .select("product_id", F.col("top.price").alias("usual_price"), "min_price", "max_price"))
    return seen.join(sold, "product_id", "full")
