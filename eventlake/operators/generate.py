"""Synthetic event logs as projections over a distributed range.

Each generator is ``spark.range(offset, offset + n)`` followed by one
projection of keyed draws (see :mod:`eventlake.functions.draws`), so it
has no shuffle and no Python in the plan, and the rows depend only on the
seed, the window and the keys - never on partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import draws as D
from eventlake.schema import ENVELOPE_COLUMNS, ORDER_STAGES

# Rows per range partition when a generator sizes its own parallelism.
ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Domains:
    """Value lists and pool sizes of the generated payloads.

    Defaults: 500 users, 100 products, 1-5 items per order and the value
    lists below.
    """

    users: int = 500
    products: int = 100
    # Product categories and the pages a product view comes from.
    categories: list[str] = field(default_factory=lambda: [
        "electronics", "clothing", "home", "books", "toys"])
    source_pages: list[str] = field(default_factory=lambda: [
        "home", "search", "category", "recommendation"])
    # Payment methods of an order.
    payment_methods: list[str] = field(default_factory=lambda: [
        "credit_card", "debit_card", "paypal", "bank_transfer"])
    registration_sources: list[str] = field(default_factory=lambda: [
        "web", "mobile_app", "social_media"])
    updated_fields: list[str] = field(default_factory=lambda: [
        "name", "email", "address", "phone"])
    password_sources: list[str] = field(default_factory=lambda: [
        "user_initiated", "reset_flow"])
    password_strengths: list[str] = field(default_factory=lambda: [
        "weak", "medium", "strong"])
    device_types: list[str] = field(default_factory=lambda: ["desktop", "mobile", "tablet"])
    browsers: list[str] = field(default_factory=lambda: ["chrome", "firefox", "safari", "edge"])
    # Cities of the login location, written "<city>, USA".
    cities: list[str] = field(default_factory=lambda: [
        "New York", "Los Angeles", "Chicago", "Houston", "Phoenix"])
    failure_reasons: list[str] = field(default_factory=lambda: [
        "incorrect_password", "account_locked", "suspicious_location"])
    logout_types: list[str] = field(default_factory=lambda: [
        "user_initiated", "session_timeout", "forced_by_system"])
    min_items: int = 1
    max_items: int = 5


DEFAULT_DOMAINS = Domains()

ACCOUNT_NAMES = ["account_created", "account_updated", "password_changed",
                 "login_success", "login_failed", "logout"]


def range_source(spark: SparkSession, n: int, offset: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """Distributed table of the ``n`` consecutive keys ``offset``..``offset+n-1``.

    Without ``partitions`` the range is cut into at least as many slices as
    the cluster has cores, and into slices of at most ROWS_PER_PARTITION
    rows for large ``n``.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    cores = spark.sparkContext.defaultParallelism
    parts = partitions or max(1, min(max(n, 1), max(cores, -(-n // ROWS_PER_PARTITION))))
    return spark.range(offset, offset + n, 1, parts)


def _envelope(name: Column, ts: Column, category: str, value: Column,
              entity: Column) -> list[Column]:
    return [name.alias("event_name"), ts.alias("event_timestamp"),
            F.lit(category).alias("event_category"), value.alias("event_value"),
            entity.alias("entity_id")]


def event_envelope(df: DataFrame, name, ts, category, value, entity) -> DataFrame:
    """Project any table onto the five envelope columns (column or literal each)."""
    def c(x):
        return x if isinstance(x, Column) else (F.col(x) if x in df.columns else F.lit(x))
    return df.select(c(name).cast("string").alias("event_name"),
                     c(ts).cast("timestamp").alias("event_timestamp"),
                     c(category).cast("string").alias("event_category"),
                     c(value).cast("string").alias("event_value"),
                     c(entity).cast("string").alias("entity_id"))


def payload_product_view(product_id: Column, category: Column, duration: Column,
                         source: Column) -> Column:
    """Product-view payload JSON; the last field is named ``source_page``."""
    return F.to_json(F.struct(product_id.alias("product_id"), category.alias("category"),
                              duration.alias("view_duration_seconds"),
                              source.alias("source_page")))


def order_items(seed, key: Column, domains: Domains = DEFAULT_DOMAINS) -> Column:
    """Array of 1..max items; item ``i`` draws with key ``<key>:<i>``.

    item_total is price cents times quantity over 100, without float noise.
    """
    if domains.min_items < 1 or domains.max_items < domains.min_items:
        raise ValueError("need 1 <= min_items <= max_items")
    n = D.draw_int(seed, "order.n_items", key, domains.min_items, domains.max_items)

    def item(i: Column) -> Column:
        k = F.concat_ws(":", key.cast("string"), i.cast("string"))
        p = D.draw_cents(seed, "order.item.price", k, 10, 200)
        q = D.draw_int(seed, "order.item.quantity", k, 1, 3)
        return F.struct(D.draw_pool_id(seed, "order.item.product", k, "product",
                                       domains.products).alias("product_id"),
                        (p / 100).cast("double").alias("price"), q.alias("quantity"),
                        (p * q / 100).cast("double").alias("item_total"))
    return F.transform(F.sequence(F.lit(1), n), item)


def order_total_of(items: Column) -> Column:
    """Sum of item totals, computed in whole cents."""
    return (F.aggregate(items, F.lit(0).cast("bigint"),
                        lambda a, x: a + F.round(x["item_total"] * 100).cast("bigint"))
            / 100).cast("double")


def payload_order(order_id: Column, items: Column, payment: Column,
                  address: Column) -> Column:
    """Nested order payload JSON with the total of its items."""
    return F.to_json(F.struct(order_id.alias("order_id"), items.alias("items"),
                              order_total_of(items).alias("total_amount"),
                              payment.alias("payment_method"),
                              address.alias("shipping_address")))


def gen_product_views(spark: SparkSession, n: int, start, end, seed, offset: int = 0,
                      domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """``n`` product-view events in [start, end)."""
    k = F.col("id")
    value = payload_product_view(
        D.draw_pool_id(seed, "product_view.product", k, "product", domains.products),
        D.draw_choice(seed, "product_view.category", k, domains.categories),
        D.draw_amount(seed, "product_view.view_duration_seconds", k, 5, 300),
        D.draw_choice(seed, "product_view.source_page", k, domains.source_pages))
    return range_source(spark, n, offset).select(*_envelope(
        F.lit("product_view"), D.draw_timestamp(seed, "product_view.event_timestamp", k,
                                                start, end),
        "product", value, D.draw_pool_id(seed, "product_view.user", k, "user", domains.users)))


def gen_orders(spark: SparkSession, n: int, start, end, seed, offset: int = 0,
               domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """``n`` order events with line items, totals, payment and address."""
    k = F.col("id")
    address = D.draw_template("%d Main St, City, State %d",
                              D.draw_int(seed, "order.address.number", k, 100, 999),
                              D.draw_int(seed, "order.address.zip", k, 10000, 99999))
    base = range_source(spark, n, offset).select(
        "id", order_items(seed, k, domains).alias("_items"))
    value = payload_order(D.entity_id_uuid(seed, "order.order_id", k), F.col("_items"),
                          D.draw_choice(seed, "order.payment_method", k,
                                        domains.payment_methods), address)
    return base.select(*_envelope(
        D.draw_choice(seed, "order.event_name", k, ORDER_STAGES),
        D.draw_timestamp(seed, "order.event_timestamp", k, start, end), "order", value,
        D.draw_pool_id(seed, "order.user", k, "user", domains.users)))


def _choice(seed, tag, k, values):
    return D.draw_choice(seed, tag, k, values)


def payload_account(name: Column, seed, k: Column, text: dict[str, Column],
                    domains: Domains = DEFAULT_DOMAINS) -> Column:
    """The account payload whose shape the event name selects; NULL for an
    unknown name.  ``text`` holds drawn ``name``, ``email`` and ``location``."""
    login = [_choice(seed, "login.device_type", k, domains.device_types).alias("device_type"),
             _choice(seed, "login.browser", k, domains.browsers).alias("browser"),
             D.draw_ipv4(seed, "login.ip", k).alias("ip_address"),
             text["location"].alias("location")]
    shapes = {
        "account_created": [text["email"].alias("email"), text["name"].alias("name"),
                            _choice(seed, "account.registration_source", k,
                                    domains.registration_sources).alias("registration_source"),
                            D.draw_bool(seed, "account.marketing_opt_in", k)
                            .alias("marketing_opt_in")],
        "account_updated": [
            _choice(seed, "account.field_updated", k, domains.updated_fields)
            .alias("field_updated"),
            F.concat(F.lit("old_value_"), D.draw_int(seed, "account.previous_value", k, 1, 1000)
                     .cast("string")).alias("previous_value"),
            F.concat(F.lit("new_value_"), D.draw_int(seed, "account.new_value", k, 1, 1000)
                     .cast("string")).alias("new_value")],
        "password_changed": [
            _choice(seed, "account.password_source", k, domains.password_sources).alias("source"),
            _choice(seed, "account.password_strength", k, domains.password_strengths)
            .alias("password_strength")],
        "login_success": login,
        "login_failed": login + [_choice(seed, "login.reason", k, domains.failure_reasons)
                                 .alias("reason")],
        "logout": [D.draw_int(seed, "logout.session_duration_minutes", k, 1, 120)
                   .alias("session_duration_minutes"),
                   _choice(seed, "logout.logout_type", k, domains.logout_types)
                   .alias("logout_type")],
    }
    expr = None
    for event, fields in shapes.items():
        body = F.to_json(F.struct(*fields))
        expr = F.when(name == event, body) if expr is None else expr.when(name == event, body)
    return expr


def _default_text(seed, k: Column, domains: Domains) -> dict[str, Column]:
    num = D.draw_int(seed, "account.email", k, 1, 10000).cast("string")
    return {"email": F.concat(F.lit("user"), num, F.lit("@example.com")),
            "name": F.concat(F.lit("User "), D.draw_int(seed, "account.name", k, 1, 10000)
                             .cast("string")),
            "location": F.concat(_choice(seed, "login.city", k, domains.cities),
                                 F.lit(", USA"))}


def gen_accounts(spark: SparkSession, n: int, start, end, seed, offset: int = 0,
                 vocab: DataFrame | None = None,
                 domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """``n`` account events; the drawn name picks one of six payload shapes.

    With a vocabulary (kind, idx, value), names, emails and locations are
    drawn from it (see :func:`realistic_text`); each account gets a new UUID.
    """
    k = F.col("id")
    base = range_source(spark, n, offset).withColumn(
        "_name", D.draw_choice(seed, "account.event_name", k, ACCOUNT_NAMES))
    if vocab is not None:
        base = realistic_text(base, vocab, seed, "id")
        text = {"email": F.col("email"), "name": F.col("name"),
                "location": F.col("location")}
    else:
        text = _default_text(seed, k, domains)
    value = payload_account(F.col("_name"), seed, k, text, domains)
    return base.select(*_envelope(
        F.col("_name"), D.draw_timestamp(seed, "account.event_timestamp", k, start, end),
        "account", value, D.entity_id_uuid(seed, "account.entity_id", k)))


# ------------------------------------------------------------- vocabulary

TEXT_PICKS = {"first": ("first_name", "text.first_name"),
              "last": ("last_name", "text.last_name"),
              "domain": ("email_domain", "text.email_domain"),
              "city": ("city", "text.city"),
              "country": ("country", "text.country")}


def realistic_text(df: DataFrame, vocab: DataFrame, seed, key: str,
                   picks: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add ``name``, ``email`` and ``location`` drawn from a vocabulary.

    For a kind with ``c`` entries the pick is the entry with
    ``idx = 1 + h(tag) mod c``.  The vocabulary is joined by (kind, idx).
    With ``picks``, only the columns whose parts are all picked are added.
    """
    picks = picks or TEXT_PICKS
    v = vocab.select("kind", "idx", "value")
    sizes = dict(v.groupBy("kind").agg(F.max("idx").alias("c")).collect())
    out = df
    for alias, (kind, tag) in picks.items():
        c = sizes.get(kind)
        if not c:
            out = out.withColumn(alias, F.lit(None).cast("string"))
            continue
        idx_col = f"_{alias}_idx"
        out = out.withColumn(idx_col, (F.lit(1) + F.pmod(D.keyed_hash(seed, tag, F.col(key)),
                                                          F.lit(c))).cast("int"))
        side = v.where(F.col("kind") == kind).select(
            F.col("idx").alias(idx_col), F.col("value").alias(alias))
        out = out.join(side, idx_col, "left").drop(idx_col)
    texts = {"name": (("first", "last"), F.concat_ws(" ", "first", "last")),
             "email": (("first", "last", "domain"),
                       F.concat(F.lower("first"), F.lit("."), F.lower("last"), F.lit("@"), F.col("domain"))),
             "location": (("city", "country"), F.concat_ws(", ", "city", "country"))}
    return (out.withColumns({name: text for name, (parts, text) in texts.items() if picks.keys() >= set(parts)})
            .drop(*picks.keys()))


# ------------------------------------------------------------- whole log

GENERATORS = {"product": gen_product_views, "order": gen_orders, "account": gen_accounts}


def gen_category(spark: SparkSession, category: str, n: int, start, end, seed,
                 offset: int = 0, vocab: DataFrame | None = None,
                 domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    if category not in GENERATORS:
        raise ValueError(f"unknown event category {category!r}")
    if category == "account":
        return gen_accounts(spark, n, start, end, seed, offset, vocab, domains)
    return GENERATORS[category](spark, n, start, end, seed, offset, domains)


def gen_event_log(spark: SparkSession, counts: dict[str, int], start, end, seed,
                  vocab: DataFrame | None = None,
                  domains: Domains = DEFAULT_DOMAINS) -> DataFrame:
    """UNION ALL of the families at the given row counts."""
    parts = [gen_category(spark, c, n, start, end, seed, 0, vocab, domains)
             for c, n in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ENVELOPE_COLUMNS)


def window_of(row) -> tuple[dt.datetime, dt.datetime]:
    return row.window_start, row.window_end
