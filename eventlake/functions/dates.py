"""Calendar columns of the dated layout.

All dates are UTC dates; the jobs pin the session time zone to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_event_date(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Add ``Date``, the calendar date of ``ts``.

    When ``ts`` is absent an existing ``Date`` column is kept; a frame with
    neither is rejected.  Spark column names are case-insensitive, so an
    existing ``date`` column is replaced.
    """
    if ts in df.columns:
        return df.withColumn("Date", F.to_date(F.col(ts)))
    if "Date" in df.columns:
        return df
    raise ValueError(f"neither {ts!r} nor 'Date' is a column")


def add_date_parts(df: DataFrame, source: str = "Date") -> DataFrame:
    """Add or replace zero-padded ``year``, ``month`` and ``day`` strings."""
    src = F.col(source)
    return df.withColumns({
        "year": F.date_format(src, "yyyy"),
        "month": F.date_format(src, "MM"),
        "day": F.date_format(src, "dd"),
    })


def day_key(year: Column | str = "year", month: Column | str = "month",
            day: Column | str = "day") -> Column:
    """``yyyy-MM-dd`` text of the partition columns, ordered like dates."""
    return F.concat_ws("-", F.col(year) if isinstance(year, str) else year,
                       F.col(month) if isinstance(month, str) else month,
                       F.col(day) if isinstance(day, str) else day)


def days_touched(start: dt.datetime, end: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last UTC date touched by the half-open range [start, end)."""
    last = end - dt.timedelta(microseconds=1)
    return start.date(), last.date()


def utc(ts: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from text or an aware datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def ts_literal(ts: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(micros(utc(ts))))


def micros(value: dt.datetime) -> int:
    """Microseconds since the epoch of a naive UTC datetime."""
    epoch = dt.datetime(1970, 1, 1)
    delta = value - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
