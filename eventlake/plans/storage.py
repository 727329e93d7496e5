"""Jobs of the storage layer: the two layouts, backfills, compaction and
access-layer reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.dates import days_touched, ts_literal
from eventlake.functions.names import normalize_entity
from eventlake.operators import profiling
from eventlake.plans.inputs import Inputs
from eventlake.session import new_work_dir
from eventlake.sources import store


def _category_copy(inp: Inputs, name: str = "events") -> str:
    path = new_work_dir(inp.spark, name)
    store.write_by_category(inp.event_log(), path)
    return path


def _dated_copy(inp: Inputs, table: str, rebalance: bool = True) -> str:
    path = new_work_dir(inp.spark, table)
    store.write_by_date(inp.table(table), path, rebalance=rebalance)
    return path


def write_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw log partitioned by category (replacing it) and read it back."""
    inp = Inputs(spark, folder)
    path = new_work_dir(spark, "by-category")
    store.write_by_category(inp.event_log(), path)
    store.write_by_category(inp.event_log(), path)
    return store.scan_events(spark, path)


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read a category-partitioned copy of the raw log with the declared schema."""
    inp = Inputs(spark, folder)
    return store.scan_events(spark, _category_copy(inp))


def relayout_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the category layout as the dated layout and read it back."""
    inp = Inputs(spark, folder)
    src = _category_copy(inp)
    return store.relayout_by_date(spark, src, new_work_dir(spark, "by-date"))


def daily_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store by category, re-lay out by date, read back, count per day and category."""
    dated = relayout_by_date(spark, folder)
    return (dated.groupBy("year", "month", "day", "event_category")
            .agg(F.count(F.lit(1)).alias("n")))


def scan_dated_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dated store from its day-partitioned layout."""
    inp = Inputs(spark, folder)
    return store.scan_dated(spark, _dated_copy(inp, "dated_store"))


def backfill_dated_store(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the dated store with the raw log, replacing only touched days."""
    inp = Inputs(spark, folder)
    path = _dated_copy(inp, "dated_store")
    store.backfill_by_date(inp.event_log(), path)
    return store.scan_dated(spark, path)


def compact_dated_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a dated store written as many small files per day."""
    inp = Inputs(spark, folder)
    path = _dated_copy(inp, "dated_store", rebalance=False)
    store.compact_dated_store(spark, path)
    return store.scan_dated(spark, path)


ENTITY = "0af19a1d9258ce39a8527107a9356259"
LOOKUP_FIRST, LOOKUP_LAST = dt.date(2026, 11, 10), dt.date(2026, 11, 12)


def lookup_entity(spark: SparkSession, dated_path: str, entity: str,
                  first: dt.date, last: dt.date) -> DataFrame:
    """Stored events of one entity on the UTC dates first..last, reading
    only those day directories."""
    df = store.scan_dated(spark, dated_path)
    return (df.where(store.between_days(first, last, with_unknown=False))
            .where(F.col("Date").between(F.lit(first), F.lit(last)))
            .where(normalize_entity("entity_id") == entity.strip().lower())
            .select("event_name", "event_timestamp", "event_category", "event_value",
                    "entity_id"))


def entity_point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """All stored events of the busiest entity over three days."""
    inp = Inputs(spark, folder)
    path = new_work_dir(spark, "by-date")
    store.write_by_date(store.with_date_columns(inp.event_log()), path)
    return lookup_entity(spark, path, ENTITY, LOOKUP_FIRST, LOOKUP_LAST)


def scan_time_range(spark: SparkSession, dated_path: str, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """Rows with start <= event_timestamp < end, reading only touched days."""
    first, last = days_touched(start, end)
    df = store.scan_dated(spark, dated_path)
    return (df.where(store.between_days(first, last))
            .where((F.col("event_timestamp") >= ts_literal(start))
                   & (F.col("event_timestamp") < ts_literal(end))))


RANGE_START = dt.datetime(2026, 10, 15, 6)
RANGE_END = dt.datetime(2026, 10, 16, 18)


def time_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dated-store rows of 2026-10-15 06:00 to 2026-10-16 18:00 UTC."""
    inp = Inputs(spark, folder)
    return scan_time_range(spark, _dated_copy(inp, "dated_store"), RANGE_START, RANGE_END)


# Entities whose events are to be erased.
ERASED_ENTITIES = ("b7843d8a594c9d4af5174a9402c45339", "684190abff94c96d2ecfb4734536a34c")


def erase_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The dated store after the events of two entities were erased from it."""
    inp = Inputs(spark, folder)
    path = _dated_copy(inp, "dated_store")
    store.erase_entities(spark, path, spark.createDataFrame([(e,) for e in ERASED_ENTITIES], "entity_id string"))
    return store.scan_dated(spark, path)


def count_events(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.count_events(Inputs(spark, folder).event_log())


def describe_events(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_events(Inputs(spark, folder).event_log())


def preview_events(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview_events(Inputs(spark, folder).event_log())


# ------------------------------------------------------------ result SQL
# DuckDB statements over the input tables (registered under their names)
# stating what the jobs above return.

_UTC = "timezone('UTC', event_timestamp)"
_DATED_SELECT = (
    "event_name, event_timestamp, event_category, event_value, entity_id, "
    f"CAST({_UTC} AS DATE) AS \"Date\", strftime({_UTC}, '%Y') AS year, "
    f"strftime({_UTC}, '%m') AS month, strftime({_UTC}, '%d') AS day")

EVENTS_PER_DAY_AND_CATEGORY_SQL = f"""
SELECT strftime({_UTC}, '%Y') AS year, strftime({_UTC}, '%m') AS month,
       strftime({_UTC}, '%d') AS day, event_category, count(*) AS n
FROM event_log GROUP BY ALL
"""

ENVELOPE_ROWS_SQL = """
SELECT event_name, event_timestamp, event_category, event_value, entity_id FROM event_log
"""

DATED_ROWS_SQL = f"SELECT {_DATED_SELECT} FROM event_log"

DATED_STORE_ROWS_SQL = """
SELECT event_name, event_timestamp, event_category, event_value, entity_id,
       "Date", year, month, day FROM dated_store
"""

STORE_WITHOUT_ERASED_SQL = f"""
SELECT event_name, event_timestamp, event_category, event_value, entity_id,
       "Date", year, month, day FROM dated_store
WHERE coalesce(lower(trim(entity_id)), '') NOT IN {ERASED_ENTITIES}
"""

BACKFILLED_STORE_SQL = f"""
WITH fresh AS (SELECT {_DATED_SELECT} FROM event_log),
     days AS (SELECT DISTINCT year, month, day FROM fresh)
SELECT * FROM fresh
UNION ALL
SELECT event_name, event_timestamp, event_category, event_value, entity_id,
       "Date", year, month, day
FROM dated_store s
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.year IS NOT DISTINCT FROM s.year
                  AND d.month IS NOT DISTINCT FROM s.month
                  AND d.day IS NOT DISTINCT FROM s.day)
"""

ENTITY_DAYS_SQL = f"""
SELECT event_name, event_timestamp, event_category, event_value, entity_id
FROM event_log
WHERE lower(trim(entity_id)) = '{ENTITY}'
  AND CAST({_UTC} AS DATE) BETWEEN DATE '{LOOKUP_FIRST}' AND DATE '{LOOKUP_LAST}'
"""

TIME_RANGE_ROWS_SQL = f"""
SELECT event_name, event_timestamp, event_category, event_value, entity_id,
       "Date", year, month, day
FROM dated_store
WHERE event_timestamp >= TIMESTAMPTZ '{RANGE_START.isoformat(sep=' ')}+00'
  AND event_timestamp < TIMESTAMPTZ '{RANGE_END.isoformat(sep=' ')}+00'
"""

ROW_COUNT_SQL = "SELECT count(*) AS n FROM event_log"

FIRST_TWENTY_ROWS_SQL = """
SELECT event_name, event_timestamp, event_category, event_value, entity_id FROM event_log
ORDER BY event_timestamp NULLS FIRST, event_name NULLS FIRST, event_category NULLS FIRST,
         event_value NULLS FIRST, entity_id NULLS FIRST
LIMIT 20
"""
