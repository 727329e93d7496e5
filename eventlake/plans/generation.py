"""Jobs that generate synthetic event logs and draw columns by keyed hash.

Generation requests come from a settings table (one row per request:
run, category, row count, window, draw key, partition column, write mode).
That table is configuration: it is read on the driver, its size checked,
and each request becomes a distributed range projection.

The column-draw jobs key their draws by ``feed_offset`` of the feed table,
so their volume grows with the feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import draws as D
from eventlake.operators import generate as G
from eventlake.operators import mimic
from eventlake.plans.inputs import Inputs
from eventlake.schema import ENVELOPE_COLUMNS
from eventlake.session import new_work_dir
from eventlake.sources import store

MAX_REQUESTS = 10_000
DRAW_SEED = 42
# Payment methods the order payloads of the event log use.
FEED_PAYMENT_METHODS = ["credit_card", "debit_card", "wallet", "bank_transfer", "gift_card"]
DRAW_WINDOW = (dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1))


@dataclass(frozen=True)
class Request:
    request_id: int
    run_name: str
    category: str
    n: int
    start: dt.datetime
    end: dt.datetime
    seed: int
    partition_by: str
    write_mode: str
    offset: int


def _from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def load_requests(settings: DataFrame) -> list[Request]:
    """Generation requests in request_id order, each with its key offset:
    the rows of the same run's earlier requests."""
    rows = (settings.select("request_id", "run_name", "event_category", "num_events",
                            F.unix_micros("window_start").alias("s"),
                            F.unix_micros("window_end").alias("e"),
                            "draw_key", "partition_by", "write_mode")
            .orderBy("request_id").limit(MAX_REQUESTS + 1).collect())
    if len(rows) > MAX_REQUESTS:
        raise ValueError("too many generation requests for one job")
    offsets: dict[str, int] = {}
    out = []
    for r in rows:
        off = offsets.get(r.run_name, 0)
        out.append(Request(r.request_id, r.run_name, r.event_category, int(r.num_events),
                           _from_micros(r.s), _from_micros(r.e), int(r.draw_key),
                           r.partition_by, r.write_mode, off))
        offsets[r.run_name] = off + int(r.num_events)
    return out


def generate_request(spark: SparkSession, req: Request,
                     vocab: DataFrame | None = None) -> DataFrame:
    return G.gen_category(spark, req.category, req.n, req.start, req.end, req.seed,
                          req.offset, vocab)


def range_source(spark: SparkSession, folder: str, request_id: int = 2) -> DataFrame:
    """Keys of one generation request, offset after its run's earlier requests."""
    reqs = {r.request_id: r for r in load_requests(Inputs(spark, folder).table("gen_settings"))}
    req = reqs[request_id]
    return G.range_source(spark, req.n, req.offset)


def _generate(spark: SparkSession, folder: str, category: str) -> DataFrame:
    inp = Inputs(spark, folder)
    vocab = inp.table("text_vocab") if category == "account" else None
    parts = [generate_request(spark, r, vocab) for r in load_requests(inp.table("gen_settings"))
             if r.category == category]
    if not parts:
        return spark.createDataFrame([], store.ENVELOPE)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gen_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Product-view events of every product request of the settings."""
    return _generate(spark, folder, "product")


def gen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order events of every order request of the settings."""
    return _generate(spark, folder, "order")


def gen_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account events of every account request, with vocabulary text."""
    return _generate(spark, folder, "account")


def write_run(spark: SparkSession, requests: list[Request], path: str,
              vocab: DataFrame | None = None) -> None:
    """Write one run's requests to one dataset in request order.

    Consecutive appends after an overwrite are a single overwrite of their
    union, so the run is written with as few jobs as its modes allow.
    """
    groups: list[tuple[str, str, list[Request]]] = []
    for r in requests:
        if groups and r.write_mode == "append" and groups[-1][1] == r.partition_by:
            groups[-1][2].append(r)
        else:
            groups.append((r.write_mode, r.partition_by, [r]))
    for mode, partition_by, reqs in groups:
        df = generate_request(spark, reqs[0], vocab)
        for r in reqs[1:]:
            df = df.unionByName(generate_request(spark, r, vocab))
        cols = [c.strip() for c in partition_by.split(",") if c.strip()]
        store.write_by_category(df, path, cols, mode=mode)


def generate_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Generate every run of the settings into its own dataset and read the
    runs back, with the run name."""
    inp = Inputs(spark, folder)
    vocab = inp.table("text_vocab")
    runs: dict[str, list[Request]] = {}
    for r in load_requests(inp.table("gen_settings")):
        runs.setdefault(r.run_name, []).append(r)
    root = new_work_dir(spark, "generated")
    out = None
    for run, reqs in runs.items():
        path = f"{root}/{run}"
        write_run(spark, reqs, path, vocab)
        df = store.scan_events(spark, path).withColumn("run_name", F.lit(run))
        out = df if out is None else out.unionByName(df)
    if out is None:
        return spark.createDataFrame([], store.ENVELOPE).withColumn("run_name", F.lit(""))
    return out.select("run_name", *ENVELOPE_COLUMNS)


def mimic_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """An invented log with the daily volumes, value mix and skew of the clean
    log and nobody's real data, stored by category and read back."""
    inp = Inputs(spark, folder)
    profile = mimic.learn_profile(inp.clean_table(), inp.registry())
    path = new_work_dir(spark, "invented")
    store.write_by_category(mimic.invent_events(profile, inp.registry(), inp.table("text_vocab"), DRAW_SEED), path)
    return store.scan_events(spark, path)


# ------------------------------------------------------------- column draws


def _feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).large("ingest_feed").select("feed_offset")


def entity_id_uuid(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset", D.entity_id_uuid(DRAW_SEED, "account.entity_id", k).alias("uuid"))


def draw_pool_id(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset", D.draw_pool_id(DRAW_SEED, "order.user", k, "user", 500).alias("entity_id"))


def draw_choice(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset",
        D.draw_choice(DRAW_SEED, "order.payment_method", k, FEED_PAYMENT_METHODS)
        .alias("payment_method"),
        D.draw_bool(DRAW_SEED, "account.marketing_opt_in", k).alias("opt_in"))


def draw_int(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset",
        D.draw_int(DRAW_SEED, "logout.session_duration_minutes", k, 1, 120).alias("minutes"),
        D.draw_int(DRAW_SEED, "order.n_items", k, 1, 5).alias("n_items"))


def draw_amount(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset",
        D.draw_amount(DRAW_SEED, "product_view.view_duration_seconds", k, 5, 300)
        .alias("duration"),
        D.draw_amount(DRAW_SEED, "order.item.price", k, 10, 200).alias("price"))


def draw_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    start, end = DRAW_WINDOW
    return _feed_keys(spark, folder).select(
        "feed_offset", D.draw_timestamp(DRAW_SEED, "event_timestamp", k, start, end).alias("ts"))


def draw_template(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset", D.draw_ipv4(DRAW_SEED, "login.ip", k).alias("ip_address"),
        D.draw_template("old_value_%d", D.draw_int(DRAW_SEED, "account.previous_value", k,
                                                   1, 1000)).alias("previous_value"),
        D.draw_template("new_value_%d", D.draw_int(DRAW_SEED, "account.new_value", k,
                                                   1, 1000)).alias("new_value"))


def realistic_text(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    keys = inp.large("ingest_feed").select("feed_offset")
    picks = {k: G.TEXT_PICKS[k] for k in ("first", "last", "domain")}
    out = G.realistic_text(keys, inp.table("text_vocab"), DRAW_SEED, "feed_offset", picks)
    return out.select("feed_offset", "name", "email")


def order_items(spark: SparkSession, folder: str) -> DataFrame:
    k = F.col("feed_offset")
    return _feed_keys(spark, folder).select(
        "feed_offset", G.order_items(DRAW_SEED, k, G.Domains(products=100)).alias("items"))


# ------------------------------------------------------------ result SQL
# DuckDB statements over the input tables stating what the draw jobs return.


def _h(tag: str, key: str = "feed_offset") -> str:
    return (f"CAST('0x' || substr(md5('{DRAW_SEED}:{tag}:' || CAST({key} AS VARCHAR)), "
            f"1, 15) AS BIGINT)")


REQUEST_KEYS_SQL = """
WITH r AS (
  SELECT request_id, num_events,
         CAST(coalesce(sum(num_events) OVER (PARTITION BY run_name ORDER BY request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS off
  FROM gen_settings)
SELECT CAST(unnest(range(off, off + num_events)) AS BIGINT) AS id FROM r WHERE request_id = 2
"""

POOL_USER_IDS_SQL = f"""
SELECT feed_offset, md5('user_' || CAST(1 + {_h('order.user')} % 500 AS VARCHAR)) AS entity_id
FROM ingest_feed
"""

PAYMENT_AND_OPT_IN_SQL = f"""
SELECT feed_offset,
       list_element({FEED_PAYMENT_METHODS!r}, CAST(1 + {_h('order.payment_method')} % 5 AS INTEGER))
         AS payment_method,
       {_h('account.marketing_opt_in')} % 2 = 1 AS opt_in
FROM ingest_feed
"""

MINUTES_AND_ITEM_COUNTS_SQL = f"""
SELECT feed_offset,
       CAST(1 + {_h('logout.session_duration_minutes')} % 120 AS INTEGER) AS minutes,
       CAST(1 + {_h('order.n_items')} % 5 AS INTEGER) AS n_items
FROM ingest_feed
"""

DURATION_AND_PRICE_SQL = f"""
SELECT feed_offset,
       CAST(500 + {_h('product_view.view_duration_seconds')} % 29501 AS DOUBLE) / 100 AS duration,
       CAST(1000 + {_h('order.item.price')} % 19001 AS DOUBLE) / 100 AS price
FROM ingest_feed
"""

WINDOW_TIMESTAMPS_SQL = f"""
SELECT feed_offset,
       timezone('UTC', make_timestamp(epoch_us(TIMESTAMP '{DRAW_WINDOW[0]}')
         + {_h('event_timestamp')} % (epoch_us(TIMESTAMP '{DRAW_WINDOW[1]}')
                                      - epoch_us(TIMESTAMP '{DRAW_WINDOW[0]}')))) AS ts
FROM ingest_feed
"""

ADDRESS_AND_VALUES_SQL = f"""
SELECT feed_offset,
       concat_ws('.', 1 + {_h('login.ip.1')} % 255, 1 + {_h('login.ip.2')} % 255,
                 1 + {_h('login.ip.3')} % 255, 1 + {_h('login.ip.4')} % 255) AS ip_address,
       'old_value_' || CAST(1 + {_h('account.previous_value')} % 1000 AS VARCHAR) AS previous_value,
       'new_value_' || CAST(1 + {_h('account.new_value')} % 1000 AS VARCHAR) AS new_value
FROM ingest_feed
"""

KEYED_UUIDS_SQL = """
SELECT feed_offset,
       substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-4' || substr(m, 14, 3) || '-'
       || substr('89ab', CAST(('0x' || substr(m, 17, 1)) AS INTEGER) % 4 + 1, 1)
       || substr(m, 18, 3) || '-' || substr(m, 21, 12) AS uuid
FROM (SELECT feed_offset,
             md5('42:account.entity_id:' || CAST(feed_offset AS VARCHAR)) AS m
      FROM ingest_feed)
"""

VOCABULARY_NAMES_SQL = f"""
WITH c AS (SELECT kind, max(idx) AS n FROM text_vocab GROUP BY kind),
k AS (
  SELECT feed_offset,
         1 + {_h('text.first_name')} % (SELECT n FROM c WHERE kind = 'first_name') AS fi,
         1 + {_h('text.last_name')} % (SELECT n FROM c WHERE kind = 'last_name') AS li,
         1 + {_h('text.email_domain')} % (SELECT n FROM c WHERE kind = 'email_domain') AS di
  FROM ingest_feed)
SELECT k.feed_offset, f.value || ' ' || l.value AS name,
       lower(f.value) || '.' || lower(l.value) || '@' || d.value AS email
FROM k
JOIN text_vocab f ON f.kind = 'first_name' AND f.idx = k.fi
JOIN text_vocab l ON l.kind = 'last_name' AND l.idx = k.li
JOIN text_vocab d ON d.kind = 'email_domain' AND d.idx = k.di
"""
