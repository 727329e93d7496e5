"""Order lifecycle, funnel, revenue and the current-status table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.dates import ts_literal
from eventlake.operators.merge import changed_rows
from eventlake.operators.parse import cents, first_order_payloads, parse_orders
from eventlake.schema import ORDER_STAGES

STAGE_COLUMNS = {"order_placed": "placed_at", "order_confirmed": "confirmed_at",
                 "order_shipped": "shipped_at", "order_delivered": "delivered_at"}


def stage_rank(name: Column) -> Column:
    """1 for order_placed up to 4 for order_delivered, NULL otherwise."""
    expr = None
    for i, stage in enumerate(ORDER_STAGES, start=1):
        expr = F.when(name == stage, i) if expr is None else expr.when(name == stage, i)
    return expr


def stage_name(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in ORDER_STAGES]), rank.cast("int"))


def order_lifecycle(clean: DataFrame) -> DataFrame:
    """One row per order_id: stage times, furthest stage, hours to delivery."""
    orders = parse_orders(clean).where(F.col("order_id").isNotNull())
    name = F.col("event_name")
    aggs = [F.min(F.when(name == s, F.col("event_timestamp"))).alias(c)
            for s, c in STAGE_COLUMNS.items()]
    life = orders.groupBy("order_id").agg(
        F.min("entity_id").alias("entity_id"), *aggs,
        F.max(stage_rank(name)).alias("_rank"))
    hours = (F.unix_micros("delivered_at") - F.unix_micros("placed_at")) / 3.6e9
    return life.select("order_id", "entity_id", *STAGE_COLUMNS.values(),
                       stage_name(F.col("_rank")).alias("final_stage"),
                       hours.alias("hours_to_deliver"))


def order_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per day of placing, orders placed and how many reached each stage."""
    return (lifecycle.where(F.col("placed_at").isNotNull())
            .groupBy(F.to_date("placed_at").alias("placed_date"))
            .agg(F.count(F.lit(1)).alias("n_placed"),
                 F.count("confirmed_at").alias("n_confirmed"),
                 F.count("shipped_at").alias("n_shipped"),
                 F.count("delivered_at").alias("n_delivered")))


def stale_orders(lifecycle: DataFrame, cutoff: dt.datetime, days: int = 7) -> DataFrame:
    """Orders placed at least ``days`` before ``cutoff`` and not delivered."""
    limit = ts_literal(cutoff - dt.timedelta(days=days))
    stage_at = None
    for s, c in STAGE_COLUMNS.items():
        cond = F.col("final_stage") == s
        stage_at = F.when(cond, F.col(c)) if stage_at is None else stage_at.when(cond, F.col(c))
    return (lifecycle.where(F.col("placed_at").isNotNull() & (F.col("placed_at") <= limit)
                            & F.col("delivered_at").isNull())
            .select("order_id", "entity_id", "placed_at",
                    F.col("final_stage").alias("last_stage"), stage_at.alias("last_stage_at")))


def product_revenue(items: DataFrame) -> DataFrame:
    """Units, revenue and orders per product from order line items."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        (F.sum("item_cents") / 100).alias("revenue"),
        F.countDistinct("order_id").alias("n_orders"))


def order_cents(items: Column) -> Column:
    """Sum of price cents times quantity over an items array."""
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + F.coalesce(cents(x["price"]) * x["quantity"],
                                                       F.lit(0)))


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per day of placing and payment method."""
    payloads = first_order_payloads(clean).select(
        "order_id", "payment_method", order_cents(F.col("items")).alias("_cents"))
    placed = order_lifecycle(clean).where(F.col("placed_at").isNotNull()) \
        .select("order_id", "placed_at")
    return (placed.join(payloads, "order_id")
            .groupBy(F.to_date("placed_at").alias("placed_date"), "payment_method")
            .agg(F.count(F.lit(1)).alias("n_orders"), (F.sum("_cents") / 100).alias("revenue")))


# ------------------------------------------------------------ status table


def status_candidates(clean: DataFrame) -> DataFrame:
    """Status-table rows of a batch of clean order events.

    ``_best`` orders (highest stage, earliest time, smallest entity) first
    under ``min``; ``_events`` holds fingerprints of the batch's rows so
    that replaying a batch does not count its events twice.
    """
    orders = parse_orders(clean).where(F.col("order_id").isNotNull())
    fingerprint = F.xxhash64("event_name", "event_timestamp", "event_value", "entity_id")
    return orders.groupBy("order_id").agg(
        F.min(F.struct((-stage_rank(F.col("event_name"))).alias("neg_rank"),
                       F.col("event_timestamp").alias("at"),
                       F.col("entity_id").alias("entity_id"))).alias("_best"),
        F.collect_set(fingerprint).alias("_events"))


def merge_order_status(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of status rows into the status table keyed by order_id.

    The merge is a minimum and a set union, so any split, order or replay
    of batches gives the same table.
    """
    both = batch if current is None else current.unionByName(batch)
    return both.groupBy("order_id").agg(
        F.min("_best").alias("_best"),
        F.array_distinct(F.flatten(F.collect_list("_events"))).alias("_events"))


def order_status_view(table: DataFrame) -> DataFrame:
    return table.select("order_id", F.col("_best.entity_id").alias("entity_id"),
                        stage_name(-F.col("_best.neg_rank")).alias("status"),
                        F.col("_best.at").alias("status_at"),
                        F.size("_events").cast("bigint").alias("n_events"))


def merge_order_batch(table: str | None, clean: DataFrame, target: str) -> DataFrame:
    """Merge clean order events into the stored status table and publish it.

    The merged table goes to ``target``, a new folder, so readers of
    ``table`` (None: no table yet) are not disturbed.  Returns the rows that
    the batch inserted or changed, with ``change``.
    """
    spark = clean.sparkSession
    current = spark.read.parquet(table) if table else None
    merge_order_status(current, status_candidates(clean)).write.parquet(target)
    return changed_rows(None if current is None else order_status_view(current),
                        order_status_view(spark.read.parquet(target)), "order_id")
