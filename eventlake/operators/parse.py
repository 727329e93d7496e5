"""Typed views of clean events and canonical payload JSON.

Inputs are rows of the clean event log, whose payloads already passed
validation, so every registered field is present with its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.payload import parse_json_text, typed
from eventlake.operators.validate import Registry
from eventlake.schema import ACCOUNT_EVENTS, ITEM_TYPE

ITEM_DDL = ITEM_TYPE.simpleString()


def cents(amount: Column) -> Column:
    """Whole cents of an amount, rounded half away from zero."""
    return F.round(amount * 100).cast("bigint")


def parse_product_views(clean: DataFrame) -> DataFrame:
    """One row per product view with its payload fields as columns."""
    v = parse_json_text("event_value")
    return (clean.where(F.col("event_name") == "product_view")
            .select("entity_id", "event_timestamp", v.alias("_v"))
            .select("entity_id", "event_timestamp",
                    typed(F.col("_v"), "product_id", "string").alias("product_id"),
                    typed(F.col("_v"), "category", "string").alias("category"),
                    typed(F.col("_v"), "view_duration_seconds", "double")
                    .alias("view_duration_seconds"),
                    typed(F.col("_v"), "source_page", "string").alias("source_page")))


def _order_fields(v: Column) -> list[Column]:
    return [typed(v, "items", ITEM_DDL).alias("items"),
            typed(v, "total_amount", "double").alias("total_amount"),
            typed(v, "payment_method", "string").alias("payment_method"),
            typed(v, "shipping_address", "string").alias("shipping_address")]


def parse_orders(clean: DataFrame) -> DataFrame:
    """Order events with their payload fields (one row per clean row)."""
    v = F.col("_v")
    return (clean.where(F.col("event_category") == "order")
            .select("event_name", "event_timestamp", "entity_id", "event_value",
                    parse_json_text("event_value").alias("_v"))
            .select("event_name", "event_timestamp", "entity_id", "event_value",
                    typed(v, "order_id", "string").alias("order_id"), *_order_fields(v)))


def first_order_payloads(clean: DataFrame) -> DataFrame:
    """Per order_id, the payload of its earliest row (ties: smallest text).

    ``min`` over a struct ordered by (time, text) is an ordinary aggregate,
    so it is combined map-side before the shuffle.  Only the text travels; its
    fields are parsed once the earliest row is known.
    """
    orders = parse_orders(clean).where(F.col("order_id").isNotNull())
    first = F.min(F.struct("event_timestamp", "event_value", "entity_id"))
    return (orders.groupBy("order_id").agg(first.alias("_f"))
            .select("order_id", "_f.*", parse_json_text("_f.event_value").alias("_v"))
            .select("order_id", "event_timestamp", *_order_fields(F.col("_v")), "entity_id"))


def explode_order_items(clean: DataFrame) -> DataFrame:
    """One row per item of each order's first payload."""
    return (first_order_payloads(clean)
            .select("order_id", F.posexplode("items").alias("_pos", "_item"))
            .select("order_id", (F.col("_pos") + 1).cast("int").alias("item_no"),
                    F.col("_item.product_id").alias("product_id"),
                    F.col("_item.price").alias("price"),
                    F.col("_item.quantity").alias("quantity"),
                    (cents(F.col("_item.price")) * F.col("_item.quantity"))
                    .cast("bigint").alias("item_cents")))


def order_total(clean: DataFrame) -> DataFrame:
    """Total of each order recomputed from item totals in whole cents."""
    total = F.aggregate("items", F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(cents(x["item_total"]), F.lit(0)))
    return (first_order_payloads(clean)
            .select("order_id", F.size("items").cast("int").alias("n_items"),
                    total.alias("total_cents"), F.col("total_amount").alias("stored_total"))
            .select("order_id", "n_items", "total_cents",
                    (F.col("total_cents") / 100).alias("total_amount"), "stored_total",
                    (cents(F.col("stored_total")) == F.col("total_cents")).alias("matches")))


def payload_order(clean: DataFrame) -> DataFrame:
    """Canonical nested order JSON with totals recomputed in cents."""
    def item(x: Column) -> Column:
        c = cents(x["price"]) * x["quantity"]
        return F.struct(x["product_id"].alias("product_id"), x["price"].alias("price"),
                        x["quantity"].alias("quantity"), (c / 100).alias("item_total"))

    total = F.aggregate("items", F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(cents(x["price"]) * x["quantity"],
                                                        F.lit(0)))
    return first_order_payloads(clean).select(
        "order_id",
        F.to_json(F.struct(F.col("order_id"),
                           F.transform("items", item).alias("items"),
                           (total / 100).alias("total_amount"),
                           F.col("payment_method"), F.col("shipping_address")))
        .alias("payload"))


def payload_product_view(clean: DataFrame) -> DataFrame:
    """Product-view payloads re-packed as compact JSON in canonical key order."""
    views = parse_product_views(clean)
    return views.select("entity_id", "event_timestamp", F.to_json(F.struct(
        "product_id", "category", "view_duration_seconds", "source_page")).alias("payload"))


def account_fields(reg: Registry) -> dict[str, str]:
    """Account payload field -> registry type, in account-event order."""
    names = [n for n in ACCOUNT_EVENTS if n in reg.fields]
    names += [n for n in reg.names_of("account") if n not in names]
    return reg.field_types(names)


def parse_account_events(clean: DataFrame, reg: Registry) -> DataFrame:
    """All account events in one wide table, a column per payload field."""
    v = F.col("_v")
    cols = []
    for name, ddl in account_fields(reg).items():
        value = typed(v, name, ddl)
        if name == "email":
            value = F.lower(F.trim(value))
        cols.append(value.alias(name))
    return (clean.where(F.col("event_category") == "account")
            .select("event_name", "entity_id", "event_timestamp",
                    parse_json_text("event_value").alias("_v"))
            .select("event_name", "entity_id", "event_timestamp", *cols))


def payload_account(clean: DataFrame, reg: Registry) -> DataFrame:
    """Account payloads re-packed in the canonical shape of each event name."""
    v = F.col("_v")
    payload = None
    for name in [n for n in ACCOUNT_EVENTS if n in reg.fields]:
        body = F.to_json(F.struct(*[typed(v, f.name, f.type).alias(f.name)
                                    for f in reg.fields[name]]))
        cond = F.col("event_name") == name
        payload = F.when(cond, body) if payload is None else payload.when(cond, body)
    payload = F.lit(None).cast("string") if payload is None else payload
    return (clean.where(F.col("event_category") == "account")
            .select("event_name", "entity_id", "event_timestamp",
                    parse_json_text("event_value").alias("_v"))
            .select("event_name", "entity_id", "event_timestamp", payload.alias("payload")))
