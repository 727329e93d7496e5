"""Stored daily counts that are revised as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.session import stored

_SEEN = "event_date date, event_category string, entity_id string, received_on date"
_REVISIONS = ("event_date date, event_category string, revision_no int, n_new long, n_events long, "
              "n_entities long, received_on date")
_GROUP = ["event_date", "event_category"]


def _replace(rows: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions that ``rows`` holds and leave all others as they are."""
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def create_daily_counts(spark: SparkSession, path: str) -> None:
    """Empty tables ``seen``, ``revisions`` and ``current`` under ``path``."""
    for name, schema in (("seen", _SEEN), ("revisions", _REVISIONS), ("current", _REVISIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}")


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Every revision of every day's counts."""
    return spark.read.schema(_REVISIONS).parquet(f"{path}/revisions")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The counts of every day as they stand."""
    return spark.read.schema(_REVISIONS).parquet(f"{path}/current")


def revise_daily_counts(spark: SparkSession, path: str, events: DataFrame) -> None:
    """Take ``events`` that arrived next into the daily counts stored under ``path``.

    ``events`` has event_timestamp, event_category, entity_id and received_at,
    and covers whole days of arrival.  Each day of arrival revises the counts
    of the event days it touches.  Distinct entities are kept up to date by
    storing on which day each one was first received, so no earlier event is
    read again.  Only touched days of ``current`` are rewritten.  State from
    the first day of ``events`` on is replaced: a batch can be taken in again.
    """
    rows = events.select(F.to_date("event_timestamp").alias("event_date"), "event_category", "entity_id",
                         F.to_date("received_at").alias("received_on"))
    # One row per entity and day of arrival, before anything is shuffled twice.
    rows = stored(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), "arrivals")
    since = rows.agg(F.min("received_on")).first()[0]
    if since is None:
        return
    touched = [day for day, in rows.select("event_date").distinct().collect()]
    earlier = (F.col("received_on") < F.lit(since)) & F.col("event_date").isin(touched)

    seen = spark.read.schema(_SEEN).parquet(f"{path}/seen").where(earlier).drop("received_on")
    first = (rows.groupBy(*_GROUP, "entity_id").agg(F.min("received_on").alias("received_on"))
             .join(seen, [*_GROUP, "entity_id"], "left_anti"))
    first = stored(first, "first-seen")
    _replace(first, f"{path}/seen", "received_on")

    before = (read_revisions(spark, path).where(earlier).groupBy(*_GROUP)
              .agg(F.max_by(F.struct("revision_no", "n_events", "n_entities", "n_new", "received_on"), "received_on").alias("before")))
    so_far = Window.partitionBy(*_GROUP).orderBy("received_on")
    new = (rows.groupBy(*_GROUP, "received_on").agg(F.sum("n").alias("n_new"))
           .join(first.groupBy(*_GROUP, "received_on").agg(F.count("*").alias("entities")), [*_GROUP, "received_on"], "left")
           .join(before, _GROUP, "left"))
    add = lambda name, more: (F.coalesce(F.col("before")[name], F.lit(0)) + more).alias(name)
    revisions = stored(new.select(
        *_GROUP, add("revision_no", F.row_number().over(so_far)), "n_new", add("n_events", F.sum("n_new").over(so_far)),
        add("n_entities", F.coalesce(F.sum("entities").over(so_far), F.lit(0))), "received_on"), "revisions")
    _replace(revisions, f"{path}/revisions", "received_on")

    standing = before.select(*_GROUP, "before.*").select(*revisions.columns)
    latest = F.max_by(F.struct(*(c for c in revisions.columns if c not in _GROUP)), "received_on")
    _replace(stored(revisions.unionByName(standing).groupBy(*_GROUP).agg(latest.alias("now")).select(*_GROUP, "now.*"), "current"),
             f"{path}/current", "event_date")
