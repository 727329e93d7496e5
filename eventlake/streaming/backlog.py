"""Replay of stored feed events in order of arrival, one day at a time.

Spark's own watermark moves one micro-batch late and drops events without a
trace.  Here the watermark of a day is the latest event time of all earlier
days less a delay, and every dropped event is kept in a side table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.dates import ts_literal

_HOUR = dt.timedelta(hours=1)
COUNTS = "hour_start timestamp, event_category string, n_events long, n_dropped long"


def land_by_arrival_day(events: DataFrame, landing: str) -> list[dt.date]:
    """Write ``events`` into a folder per UTC date of ``received_at``; the dates in order."""
    events.withColumn("arrival_day", F.to_date("received_at")).write.partitionBy("arrival_day").parquet(landing)
    days = events.sparkSession.read.schema("arrival_day date").parquet(landing).distinct().collect()
    return sorted(day for day, in days)


def _replay_day(spark: SparkSession, source: str, schema, out: str, day: dt.date, watermark: dt.datetime | None) -> None:
    """Count one day's events per hour, all in one micro-batch, and set late ones aside.

    A day that an earlier run has finished is skipped by its checkpoint; one
    that it left unfinished is written again to the same folders.
    """
    def count(batch: DataFrame, number: int) -> None:
        hour = F.date_trunc("hour", "event_timestamp")
        late = F.lit(False) if watermark is None else hour + _HOUR <= ts_literal(watermark)
        events = batch.withColumn("hour_start", hour).withColumn("late", late)
        folder = f"arrival_day={day}/batch={number}"
        (events.groupBy("hour_start", "event_category")
         .agg(F.count_if(~F.col("late")).alias("n_events"), F.count_if("late").alias("n_dropped"),
              F.max("event_timestamp").alias("latest"))
         .write.mode("overwrite").parquet(f"{out}/counts/{folder}"))
        events.where("late").drop("late").write.mode("overwrite").parquet(f"{out}/dropped/{folder}")

    query = (spark.readStream.schema(schema).parquet(f"{source}/arrival_day={day}").writeStream
             .option("checkpointLocation", f"{out}/_checkpoints/{day}").foreachBatch(count)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def replay_backlog(spark: SparkSession, events: DataFrame, out: str,
                   delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Hourly counts of ``events`` as a watermark closes the hours, with what came too late.

    Each UTC day of ``received_at`` is one micro-batch, in order, however its
    events are spread over files.  An event is dropped if its hour ended at or
    before the watermark: the latest ``event_timestamp`` of all earlier days
    less ``delay``.  An hour closes on the first day after which the watermark
    has reached its end; hours still open at the end give no row.  Dropped
    events are kept under ``out``/dropped.
    """
    days = land_by_arrival_day(events, f"{out}/events")
    if not days:
        return spark.createDataFrame([], COUNTS + ", closed_on date")
    latest, closings = None, []
    for day in days:
        _replay_day(spark, f"{out}/events", events.schema, out, day, latest and latest - delay)
        seen = spark.read.parquet(f"{out}/counts/arrival_day={day}").agg(F.max("latest")).first()[0]
        latest = max(latest or seen, seen)
        closings.append(F.struct(F.lit(day).alias("day"), ts_literal(latest - delay).alias("watermark")))
    counts = spark.read.schema(COUNTS).parquet(f"{out}/counts")
    closed = F.filter(F.array(*closings), lambda c: c["watermark"] >= F.col("hour_start") + _HOUR)
    return (counts.groupBy("hour_start", "event_category")
            .agg(F.sum("n_events").alias("n_events"), F.sum("n_dropped").alias("n_dropped"))
            .withColumn("closed_on", F.get(closed, 0)["day"]).where("closed_on is not null"))
