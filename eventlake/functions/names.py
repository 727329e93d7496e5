"""Normalisation of event names and entity ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col: Column | str) -> Column:
    """Trimmed, lower-cased, each inner run of spaces replaced by ``_``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.trim(c)), " +", "_")


def normalize_entity(col: Column | str) -> Column:
    """Trimmed and lower-cased entity id."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
