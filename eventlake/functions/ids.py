"""Stable entity identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_id_hash(col: Column | str, prefix: str = "",
                   fallback: Column | None = None) -> Column:
    """Lower-case hex MD5 of ``<prefix><value as text>``.

    Every non-null value is hashed, zero included; NULL gives ``fallback``
    (NULL without one).
    """
    c = F.col(col) if isinstance(col, str) else col
    h = F.md5(F.concat(F.lit(prefix), c.cast("string")))
    return h if fallback is None else F.coalesce(h, fallback)
