"""Repeatable entity sampling by keyed hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.draws import keyed_hash


def entity_sample(clean: DataFrame, seed: int = 42, buckets: int = 100) -> DataFrame:
    """Every event of the entities whose keyed hash is 0 modulo ``buckets``.

    The decision depends on the entity id alone, so an entity is in or out
    with all its events and other entities cannot change it.
    """
    h = keyed_hash(seed, "sample", F.col("entity_id"))
    return clean.where(F.pmod(h, F.lit(buckets)) == 0)
