"""Jobs over the raw and the clean event log: quality, payloads and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.ids import entity_id_hash
from eventlake.functions.names import normalize_entity
from eventlake.operators import (accounts as A, activity, journeys, orders as O, parse as P,
                                 products, recover, sessions, sketches, validate as V)
from eventlake.operators.generate import event_envelope as envelope
from eventlake.operators.sample import entity_sample as sample_entities
from eventlake.plans.inputs import Inputs
from eventlake.session import new_work_dir, stored
from eventlake.sources import store

# Start of the load window of the event log; earlier events are late.
WINDOW_START = dt.date(2026, 11, 1)
# Orders placed this long before the cut-off should have been delivered.
ORDER_CUTOFF = dt.datetime(2026, 12, 1)


# ------------------------------------------------------------------ quality


def _check_and_quarantine(spark: SparkSession, events: DataFrame, reg: V.Registry,
                          out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate once and write the quarantine table (failing rows with reason).

    Every occurrence is written with its reason, partitioned by whether it
    failed.  Returns that table and the clean rows (valid, normalised,
    deduplicated) read from it.
    """
    (V.with_reason(events, reg)
     .select(*V.ENVELOPE_COLUMNS, "_n", "reason",
             F.col("reason").isNotNull().alias("failed"))
     .write.mode("overwrite").partitionBy("failed").parquet(f"{out_dir}/checked"))
    done = spark.read.parquet(f"{out_dir}/checked")
    failed = F.col("failed").cast("string") == "true"
    (done.where(failed).select(*V.ENVELOPE_COLUMNS, "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    valid = done.where(~failed).select(
        F.col("_n").alias("event_name"), "event_timestamp", "event_category", "event_value",
        normalize_entity("entity_id").alias("entity_id"))
    return done, valid.dropDuplicates(V.ENVELOPE_COLUMNS)


def validate_and_store(spark: SparkSession, events: DataFrame, reg: V.Registry,
                       out_dir: str) -> tuple[str, str]:
    """Write the quarantine table and the clean table; return both paths."""
    _, clean = _check_and_quarantine(spark, events, reg, out_dir)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return f"{out_dir}/quarantine", f"{out_dir}/clean"


def store_warehouse(spark: SparkSession, events: DataFrame, reg: V.Registry,
                    out_dir: str) -> DataFrame:
    """Clean the raw log once into tables under ``out_dir`` that later jobs read.

    ``clean`` has the dated layout; ``product_views``, ``order_items`` and
    ``account_events`` are built from it, ``quarantine`` holds rejected rows.
    Existing tables are replaced.  Returns the ledger: per UTC date and
    category, what became of every raw row.
    """
    checked, valid = _check_and_quarantine(spark, events, reg, out_dir)
    store.write_by_date(store.with_date_columns(valid), f"{out_dir}/clean")
    clean = store.scan_dated(spark, f"{out_dir}/clean").select(*V.ENVELOPE_COLUMNS)
    for name, table in (("product_views", P.parse_product_views(clean)),
                        ("order_items", P.explode_order_items(clean)),
                        ("account_events", P.parse_account_events(clean, reg))):
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    group = [F.to_date("event_timestamp").alias("event_date"), "event_category"]
    rows = (checked.select(*group, F.lit(1).alias("raw"), F.col("reason").isNotNull().cast("int").alias("bad"),
                           F.lit(0).alias("kept"))
            .unionByName(clean.select(*group, F.lit(0).alias("raw"), F.lit(0).alias("bad"), F.lit(1).alias("kept"))))
    return (rows.groupBy("event_date", "event_category")
            .agg(F.sum("raw").alias("n_raw"), F.sum("bad").alias("n_rejected"), F.sum("kept").alias("n_clean"))
            .select("event_date", "event_category", "n_raw", "n_rejected",
                    (F.col("n_raw") - F.col("n_rejected") - F.col("n_clean")).alias("n_repeats"), "n_clean"))


def load_clean_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean log and its typed tables; the ledger of all raw rows."""
    inp = Inputs(spark, folder)
    return store_warehouse(spark, inp.event_log(), inp.registry(), new_work_dir(spark, "warehouse"))


def quarantine_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Failing raw events with the first reason found, from the written quarantine."""
    inp = Inputs(spark, folder)
    q, _ = validate_and_store(spark, inp.event_log(), inp.registry(),
                              new_work_dir(spark, "validated"))
    return spark.read.parquet(q)


def clean_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, normalised, deduplicated events, from the written clean table."""
    inp = Inputs(spark, folder)
    _, c = validate_and_store(spark, inp.event_log(), inp.registry(),
                              new_work_dir(spark, "validated"))
    return spark.read.parquet(c)


def recover_quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined events whose content is still readable, repaired and in
    the form of the clean log; the others stay in the stored quarantine."""
    inp = Inputs(spark, folder)
    failed = V.quarantine_invalid_events(inp.event_log(), inp.registry())
    recovered, _ = recover.recover_events(spark, failed, inp.registry(), new_work_dir(spark, "recovered"))
    return recovered


def payload_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return V.payload_error_counts(inp.event_log(), inp.registry())


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return V.payload_key_drift(inp.event_log(), inp.registry())


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return V.payload_field_profile(inp.event_log(), inp.registry())


def dedupe_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dedupe_event_log(Inputs(spark, folder).event_log())


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.duplicate_event_report(Inputs(spark, folder).event_log())


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.late_event_report(Inputs(spark, folder).event_log(), WINDOW_START)


# ------------------------------------------------------------------ payloads


def parse_product_views(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).views()


def parse_account_events(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).accounts()


def explode_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return P.explode_order_items(Inputs(spark, folder).clean())


def order_total(spark: SparkSession, folder: str) -> DataFrame:
    return P.order_total(Inputs(spark, folder).clean())


def payload_order(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_order(Inputs(spark, folder).clean())


def payload_product_view(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_product_view(Inputs(spark, folder).clean())


def payload_account(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return P.payload_account(inp.clean(), inp.registry())


def event_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """The shared ``events`` table shaped into the five-column envelope."""
    ev = Inputs(spark, folder).table("events")
    t = F.col("event_type")
    name = (F.when(t.isin("view", "click"), "product_view").when(t == "purchase", "order_placed")
            .when(t == "signup", "account_created").when(t == "error", "login_failed"))
    category = (F.when(t.isin("view", "click"), "product").when(t == "purchase", "order")
                .when(t.isin("signup", "error"), "account"))
    return envelope(ev, name, F.col("ts").cast("timestamp"), category, F.col("props"),
                    entity_id_hash("user_id", prefix="user_"))


def entity_id_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stable entity ids of the user numbers of the shared ``events`` table."""
    ev = Inputs(spark, folder).table("events")
    users = ev.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.select("user_id", entity_id_hash("user_id", prefix="user_").alias("entity_id"),
                        entity_id_hash("user_id").alias("raw_id"))


# ------------------------------------------------------------------ activity


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_event_counts(Inputs(spark, folder).clean())


def hourly_active_entities(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_active_entities(Inputs(spark, folder).clean())


def entity_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.entity_activity_summary(Inputs(spark, folder).clean())


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.retention_cohorts(Inputs(spark, folder).clean_table())


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_volume_anomalies(Inputs(spark, folder).clean_table())


def sessionize_activity(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessionize_activity(Inputs(spark, folder).clean_table())


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions are open at once, hour by hour, to size the service for its peaks."""
    return sessions.concurrent_sessions(stored(sessionize_activity(spark, folder), "sessions"))


def frequent_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Step sequences that many entities go through within a session."""
    return journeys.frequent_journeys(journeys.session_steps(Inputs(spark, folder).clean_table()))


def entity_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sample_entities(Inputs(spark, folder).clean())


def approx_daily_active_entities(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_active_entities(Inputs(spark, folder).clean())


def heavy_hitter_entities(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_entities(Inputs(spark, folder).clean())


def approx_view_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_view_duration_quantiles(Inputs(spark, folder).views())


def approx_distinct_products_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products_per_entity(Inputs(spark, folder).views())


# ------------------------------------------------------------------ accounts


def login_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.login_failure_bursts(Inputs(spark, folder).accounts(shared=True))


def failed_login_rates(spark: SparkSession, folder: str) -> DataFrame:
    return A.failed_login_rates(Inputs(spark, folder).accounts())


def logout_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.logout_session_stats(Inputs(spark, folder).accounts())


def registration_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.registration_source_mix(Inputs(spark, folder).accounts())


def shared_ip_logins(spark: SparkSession, folder: str) -> DataFrame:
    return A.shared_ip_logins(Inputs(spark, folder).accounts())


def account_profile_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile per entity, kept as a table merged by entity_id."""
    inp = Inputs(spark, folder)
    table = new_work_dir(spark, "profiles")
    merged = A.merge_profiles(None, A.profile_batch(A.profile_settings(inp.accounts())))
    merged.write.mode("overwrite").parquet(table)
    return A.profile_view(spark.read.parquet(table))


def account_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile value with the time it was in force.

    The settings are a small part of the log that the history goes through
    several times, so they are parsed once and stored.
    """
    settings = stored(A.profile_settings(Inputs(spark, folder).accounts(shared=True)), "settings")
    return A.account_change_history(settings)


def order_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every placed order with the customer's profile at that time."""
    inp = Inputs(spark, folder)
    placed = O.order_lifecycle(inp.clean_table()).where("placed_at IS NOT NULL")
    return A.profiles_at(placed, A.profile_settings(inp.accounts(shared=True)), "order_id", "placed_at")


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return A.linked_accounts(Inputs(spark, folder).accounts())


# ------------------------------------------------------------------ orders


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_lifecycle(Inputs(spark, folder).clean())


def order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return O.order_funnel(O.order_lifecycle(Inputs(spark, folder).clean()))


def stale_orders(spark: SparkSession, folder: str) -> DataFrame:
    return O.stale_orders(O.order_lifecycle(Inputs(spark, folder).clean()), ORDER_CUTOFF)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return O.product_revenue(P.explode_order_items(Inputs(spark, folder).clean()))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return O.daily_revenue(Inputs(spark, folder).clean_table())


def current_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status table of all orders, kept by merging batches keyed by order_id."""
    inp = Inputs(spark, folder)
    table = new_work_dir(spark, "order-status")
    O.merge_order_status(None, O.status_candidates(inp.clean())) \
        .write.mode("overwrite").parquet(table)
    return O.order_status_view(spark.read.parquet(table))


# ------------------------------------------------------------------ products


def product_view_stats(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_view_stats(Inputs(spark, folder).views())


def top_products_by_views(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_views(Inputs(spark, folder).views())


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product table that the log implies, written and read back."""
    clean = Inputs(spark, folder).clean_table()
    return stored(products.product_catalog(P.parse_product_views(clean), P.explode_order_items(clean)),
                  "products")


def coviewed_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.coviewed_product_pairs(Inputs(spark, folder).views(shared=True))


def view_to_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    clean = inp.clean_table()
    return products.view_to_order_conversion(P.parse_product_views(clean),
                                             O.order_lifecycle(clean),
                                             P.explode_order_items(clean))


def order_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    clean = inp.clean_table()
    return products.order_source_attribution(P.parse_product_views(clean),
                                             O.order_lifecycle(clean),
                                             P.explode_order_items(clean))


# ------------------------------------------------------------ result SQL
# DuckDB statements over the input tables stating what the jobs return.

_DAY = "CAST(timezone('UTC', event_timestamp) AS DATE)"

COPIES_PER_ROW_SQL = """
SELECT event_name, event_timestamp, event_category, event_value, entity_id,
       count(*) AS n_copies
FROM event_log GROUP BY ALL
"""

SURPLUS_REPEATS_PER_DAY_SQL = f"""
SELECT event_category, event_date, CAST(sum(c) AS BIGINT) AS n_rows,
       count(*) AS n_distinct, CAST(sum(c) - count(*) AS BIGINT) AS n_surplus
FROM (SELECT event_category, {_DAY} AS event_date, event_name, event_timestamp,
             event_value, entity_id, count(*) AS c
      FROM event_log GROUP BY ALL)
GROUP BY ALL
"""

LATE_EVENTS_PER_DAY_SQL = f"""
SELECT {_DAY} AS event_date, event_category, count(*) AS n_rows,
       count(DISTINCT lower(trim(entity_id))) AS n_entities,
       CAST(DATE '{WINDOW_START}' - {_DAY} AS INTEGER) AS days_late
FROM event_log
WHERE event_timestamp < TIMESTAMPTZ '{WINDOW_START} 00:00:00+00'
GROUP BY ALL
"""

USER_ENTITY_IDS_SQL = """
SELECT DISTINCT user_id, md5('user_' || CAST(user_id AS VARCHAR)) AS entity_id,
       md5(CAST(user_id AS VARCHAR)) AS raw_id
FROM events WHERE user_id IS NOT NULL
"""

EVENTS_AS_ENVELOPE_SQL = """
SELECT CASE WHEN event_type IN ('view', 'click') THEN 'product_view'
            WHEN event_type = 'purchase' THEN 'order_placed'
            WHEN event_type = 'signup' THEN 'account_created'
            WHEN event_type = 'error' THEN 'login_failed' END AS event_name,
       timezone('UTC', ts) AS event_timestamp,
       CASE WHEN event_type IN ('view', 'click') THEN 'product'
            WHEN event_type = 'purchase' THEN 'order'
            WHEN event_type IN ('signup', 'error') THEN 'account' END AS event_category,
       props AS event_value,
       md5('user_' || CAST(user_id AS VARCHAR)) AS entity_id
FROM events
"""
