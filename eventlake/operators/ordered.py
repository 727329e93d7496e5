"""Ordered per-key computations that stay balanced under hot keys.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends all rows of a key to
one task; a key holding a large share of the log would make that task the
whole job.  These helpers order rows within (key, time bucket) windows
instead, and connect neighbouring buckets through a summary with one row
per (key, bucket).  The summary of a hot key has one row per bucket, not
per event, so no task sees more than one bucket of one key.

All helpers return the input rows with added columns; none drops rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / (seconds * 1_000_000)).cast("bigint")


def _order(cols: list[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def _neighbour(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
               bucket: str, prefix: str, descending: bool) -> DataFrame:
    w = Window.partitionBy(*keys, bucket).orderBy(*_order(order, descending))
    rn, tmp = f"_{prefix}rn", f"_{prefix}edge"
    out = df.withColumn(rn, F.row_number().over(w))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    edge = F.max if not descending else F.min
    summary = df.groupBy(*keys, bucket).agg(
        edge(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in cols]))
        .alias(tmp))
    wb = Window.partitionBy(*keys).orderBy(F.col(bucket).desc() if descending else F.col(bucket))
    summary = summary.select(*keys, bucket, F.lag(tmp).over(wb).alias(tmp))
    # The summary grows with the keys, so it is merged, however small its source looks when compressed.
    out = out.join(summary.hint("merge"), [*keys, bucket], "left")
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(rn) == 1, F.col(tmp)[f"_c_{c}"])
                             .otherwise(F.col(f"{prefix}{c}")))
    return out.drop(rn, tmp)


def previous_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                    bucket: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: column ``c`` of the preceding row of the key in
    ``order`` (NULL for the key's first row).  Rows must fall into buckets
    that increase with ``order``."""
    return _neighbour(df, keys, order, cols, bucket, prefix, descending=False)


def next_values(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                bucket: str, prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>``: column ``c`` of the following row of the key."""
    return _neighbour(df, keys, order, cols, bucket, prefix, descending=True)


def running_max(df: DataFrame, keys: list[str], order: str, value: str, bucket: str,
                out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows up to this one in
    ``order``, rows with an equal ``order`` value included."""
    w = (Window.partitionBy(*keys, bucket).orderBy(order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    res = df.withColumn("_in_bucket", F.max(value).over(w))
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    wb = (Window.partitionBy(*keys).orderBy(bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, bucket, F.max("_bmax").over(wb).alias("_before"))
    res = res.join(summary, [*keys, bucket], "left")
    return res.withColumn(out, F.greatest("_in_bucket", "_before")).drop("_in_bucket", "_before")


def gap_groups(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
               out: str = "group_start",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               ties: list[str] | None = None, place: str | None = None) -> DataFrame:
    """Assign each row the start time of its gap-separated group.

    Per key, rows ordered by ``ts`` form one group while each row comes at
    most ``gap_seconds`` after the previous one; rows with equal times share
    a group.  Returns the rows with column ``out`` added, and with ``place``
    the row's number from 1 among the key's rows, equal times in order of ``ties``.

    Rows are shuffled by bucket, and their keys and times once more for the
    summary, from which a bucket takes over what came before it.
    """
    b, gap_us = "_bucket", int(round(gap_seconds * 1_000_000))
    w = Window.partitionBy(*keys, b).orderBy(ts)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = lambda later, earlier: F.unix_micros(later) - F.unix_micros(earlier) > gap_us
    rows = df.withColumn(b, time_bucket(ts, bucket_seconds))
    if place:  # First, because its order also serves the others.
        rows = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys, b).orderBy(ts, *(ties or []))))
    rows = (rows.withColumn("_prev", F.lag(ts).over(w))
            .withColumn("_start", F.max(F.when(apart(F.col(ts), F.col("_prev")), F.col(ts))).over(so_far))
            .withColumn("_first", F.first(ts).over(so_far)))
    wb = Window.partitionBy(*keys).orderBy(b)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag("_last").over(wb)
    summary = (rows.groupBy(*keys, b).agg(F.min(ts).alias("_opens"), F.max(ts).alias("_last"),
                                          F.max("_start").alias("_inner"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_new", F.when(last.isNull() | apart(F.col("_opens"), last), F.col("_opens")))
               .select(*keys, b, F.coalesce("_new", F.max(F.greatest("_new", "_inner")).over(before)).alias("_open"),
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    # Rows without a key match no summary: their groups end with the bucket.
    res = rows.join(summary, [*keys, b], "left").withColumn(out, F.coalesce("_start", "_open", "_first"))
    if place:
        res = res.withColumn(place, F.col("_before") + F.col("_place")).drop("_place")
    return res.drop(b, "_prev", "_start", "_first", "_open", "_before")
