"""Activity sessions and bursts of failed logins (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.payload import parse_json_text, typed
from eventlake.operators.ordered import gap_groups

SESSION_GAP_SECONDS = 30 * 60
BURST_GAP_SECONDS = 2 * 60
HOUR = 3_600_000_000  # microseconds


def sessionize_activity(clean: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS,
                        bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: events of an entity separated by at most
    ``gap_seconds``; counts of events, product views and distinct orders."""
    order_id = F.when(F.col("event_category") == "order",
                      typed(parse_json_text("event_value"), "order_id", "string"))
    rows = clean.select("entity_id", "event_timestamp", "event_name",
                        order_id.alias("order_id"))
    grouped = gap_groups(rows, ["entity_id"], "event_timestamp", gap_seconds,
                         out="session_start", bucket_seconds=bucket_seconds)
    return grouped.groupBy("entity_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_name") == "product_view", 1)).alias("n_views"),
        F.countDistinct("order_id").alias("n_orders"))


def login_failure_bursts(accounts: DataFrame, gap_seconds: float = BURST_GAP_SECONDS,
                         min_failures: int = 3, bucket_seconds: int = 3600) -> DataFrame:
    """Runs of failed logins per entity, each within ``gap_seconds`` of the
    previous one, with at least ``min_failures`` failures."""
    failures = accounts.where(F.col("event_name") == "login_failed").select(
        "entity_id", "event_timestamp", "ip_address")
    grouped = gap_groups(failures, ["entity_id"], "event_timestamp", gap_seconds,
                         out="burst_start", bucket_seconds=bucket_seconds)
    return (grouped.groupBy("entity_id", "burst_start").agg(
        F.max("event_timestamp").alias("burst_end"),
        F.count(F.lit(1)).alias("n_failures"),
        F.countDistinct("ip_address").alias("n_ips"))
        .where(F.col("n_failures") >= min_failures))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC hour: the most sessions open at one instant, the first such
    instant, and how many are open on average.

    ``sessions`` has session_start and session_end, both still open.  Each
    session is cut at hour boundaries, so every hour is counted by itself.
    Openings and closings are summed per instant, then run up within each
    second and over the seconds of the hour: a second has at most a million
    instants and an hour 3600 seconds, so no group grows with the data.
    An opening also carries how long its session stays open in the hour, so
    peaks and means come from one pass over the sessions.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    parts = sessions.select(
        start.alias("start"), end.alias("end"),
        F.explode(F.sequence(F.floor(start / HOUR), F.floor(end / HOUR))).alias("hour")
    ).select("hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
             F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))

    instants = (parts.select("hour", F.inline(F.array(
                    F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("length")),
                    F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("length")))))
                .where(F.col("at") < (F.col("hour") + 1) * HOUR)
                .groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("length").alias("length"))
                .withColumn("second", F.floor(F.col("at") / 1_000_000)))
    # The largest (open, -at) is the earliest instant with the most open sessions.
    in_second = Window.partitionBy("hour", "second").orderBy("at")
    seconds = (instants.withColumn("open", F.sum("change").over(in_second))
               .groupBy("hour", "second")
               .agg(F.sum("change").alias("change"), F.sum("length").alias("length"),
                    F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("top")))
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    top = F.struct((before + F.col("top.open")).alias("open"), F.col("top.at").alias("at"))
    return (seconds.select("hour", "length", top.alias("top"))
            .groupBy("hour").agg(F.max("top").alias("top"), (F.sum("length") / HOUR).alias("mean_open"))
            .select(F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), F.col("top.open").alias("peak"),
                    F.timestamp_micros(-F.col("top.at")).alias("peak_at"), "mean_open"))
