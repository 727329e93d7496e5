"""Counts over time and per entity, repeats and late arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.dates import ts_literal
from eventlake.functions.names import normalize_entity
from eventlake.schema import ENVELOPE_COLUMNS


def event_date(ts: str = "event_timestamp"):
    return F.to_date(F.col(ts))


def daily_event_counts(clean: DataFrame) -> DataFrame:
    """Events and distinct entities per UTC day, category and event name."""
    return (clean.groupBy(event_date().alias("event_date"), "event_category", "event_name")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.countDistinct("entity_id").alias("n_entities")))


def daily_category_totals(clean: DataFrame) -> DataFrame:
    """Events per UTC day and category."""
    return (clean.groupBy(event_date().alias("event_date"), "event_category")
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_active_entities(clean: DataFrame) -> DataFrame:
    """Distinct active entities and events per UTC hour."""
    return (clean.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour_start"))
            .agg(F.countDistinct("entity_id").alias("n_entities"),
                 F.count(F.lit(1)).alias("n_events")))


def entity_activity_summary(clean: DataFrame) -> DataFrame:
    """First and last activity, events per category and active days per entity.

    Every aggregate is combinable, so a hot entity is reduced map-side
    before the shuffle.
    """
    cat = F.col("event_category")
    return clean.groupBy("entity_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(cat == "product", 1)).alias("n_product"),
        F.count(F.when(cat == "order", 1)).alias("n_order"),
        F.count(F.when(cat == "account", 1)).alias("n_account"),
        F.countDistinct(event_date()).alias("n_active_days"))


def retention_cohorts(clean: DataFrame) -> DataFrame:
    """Weekly retention of entities by the Monday-started week first seen."""
    week = F.to_date(F.date_trunc("week", "event_timestamp"))
    active = clean.select("entity_id", week.alias("week")).distinct()
    cohort = active.groupBy("entity_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "entity_id")
               .select("cohort_week",
                       (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
               .groupBy("cohort_week", "week_offset")
               .agg(F.count(F.lit(1)).alias("n_active")))
    return (offsets.join(F.broadcast(sizes), "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "n_active"))


def late_event_report(events: DataFrame, window_start: dt.date) -> DataFrame:
    """Raw events dated before the load window, per event day and category."""
    start = F.lit(window_start.isoformat()).cast("date")
    late = events.where(F.col("event_timestamp") < ts_literal(
        dt.datetime.combine(window_start, dt.time())))
    return (late.groupBy(event_date().alias("event_date"), "event_category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(normalize_entity("entity_id")).alias("n_entities"))
            .withColumn("days_late", F.datediff(start, "event_date").cast("int")))


def dedupe_event_log(events: DataFrame) -> DataFrame:
    """Each distinct raw row once with the number of its copies."""
    return events.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Rows, distinct rows and surplus repeats per category and UTC day."""
    per_row = (events.withColumn("event_date", event_date())
               .groupBy("event_category", "event_date", *[c for c in ENVELOPE_COLUMNS
                                                          if c != "event_category"])
               .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_row.groupBy("event_category", "event_date")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct")))


def daily_volume_anomalies(clean: DataFrame, days: int = 7,
                           threshold: float = 3.0) -> DataFrame:
    """Flag category-days whose volume departs from the preceding ``days``.

    The baseline covers calendar dates, so each category's dates are filled
    with zeros between its first and last day; that grid has one row per
    category and day, whatever the data volume.
    """
    daily = daily_category_totals(clean)
    bounds = daily.groupBy("event_category").agg(F.min("event_date").alias("first_date"),
                                                  F.max("event_date").alias("last_date"))
    grid = bounds.select("event_category", "first_date", F.explode(
        F.sequence("first_date", "last_date")).alias("event_date"))
    filled = (grid.join(daily, ["event_category", "event_date"], "left")
              .withColumn("n0", F.coalesce("n", F.lit(0))))
    w = Window.partitionBy("event_category").orderBy("event_date").rowsBetween(-days, -1)
    stats = (filled
             .withColumn("_k", F.count(F.lit(1)).over(w))
             .withColumn("_mean", F.avg("n0").over(w))
             .withColumn("_std", F.stddev_pop("n0").over(w))
             .withColumn("_full", F.date_sub("event_date", days) >= F.col("first_date")))
    full = F.col("_full") & (F.col("_k") == days)
    mean = F.when(full, F.col("_mean").cast("double"))
    std = F.when(full, F.col("_std").cast("double"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("n") - mean) / std)
    return (stats.where(F.col("n").isNotNull())
            .select("event_date", "event_category", F.col("n").cast("bigint").alias("n"),
                    mean.alias("baseline_mean"), std.alias("baseline_std"), z.alias("z"))
            .withColumn("flagged", F.coalesce(F.abs("z") > threshold, F.lit(False))))
