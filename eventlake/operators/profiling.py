"""Row counts, column profiles and previews of an event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schema import ENVELOPE_COLUMNS

# Text that is a decimal number as a whole (optional sign, fraction, exponent).
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

STRING_COLUMNS = ["event_name", "event_category", "event_value", "entity_id"]


def count_events(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def describe_events(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, stddev, min and max of string columns, as text.

    min and max compare by code point; mean and sample stddev use only
    values whose whole text is a decimal number.  One aggregation pass
    computes all five statistics of every column.
    """
    cols = columns or STRING_COLUMNS
    aggs = []
    for c in cols:
        num = F.when(F.col(c).rlike(NUMBER_TEXT), F.col(c).cast("double"))
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(num).alias(f"{c}__mean"),
                 F.stddev_samp(num).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "max"]
    rows = F.array(*[F.struct(F.lit(s).alias("summary"),
                              *[F.col(f"{c}__{s}").cast("string").alias(c) for c in cols])
                     for s in stats])
    return wide.select(F.inline(rows))


def preview_events(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by time (nulls first), then the text
    columns by code point, whatever the file layout."""
    order = [F.col(c).asc_nulls_first() for c in
             ["event_timestamp", "event_name", "event_category", "event_value", "entity_id"]]
    return df.select(*ENVELOPE_COLUMNS).orderBy(*order).limit(n)
