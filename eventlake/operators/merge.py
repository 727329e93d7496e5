"""What a merge changed in a stored table that holds one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before`` in any column.

    ``change`` says ``inserted`` or ``updated``; null equals null.  Without
    ``before`` every row was inserted.
    """
    if before is None:
        return after.withColumn("change", F.lit("inserted"))
    rest = F.struct(*(c for c in after.columns if c != key))
    old = before.select(key, F.struct(*(c for c in after.columns if c != key)).alias("_before"))
    return (after.join(old, key, "left").where(~F.col("_before").eqNullSafe(rest))
            .withColumn("change", F.when(F.col("_before").isNull(), "inserted").otherwise("updated"))
            .drop("_before"))
