"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (u, v) with the smallest of its component.

    Large-star and small-star steps alternate: the first hangs every larger
    neighbour of a vertex under the smallest vertex it can see, the second
    does the same with the smaller neighbours.  The number of rounds grows
    with the logarithm of the longest chain, not with its length.  Every round
    is checkpointed to the shared checkpoint folder.  Self-loops and repeated
    edges do no harm, null ends are left out, and an empty table gives an
    empty result.  Returns (u, component); a vertex with no edge to another
    one is its own component.
    """
    e = edges.select("u", "v").where("u is not null and v is not null")
    pairs = _downward(e).checkpoint()
    alone = e.select("u").union(e.select("v")).distinct()
    before = None
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        now = tuple(pairs.agg(
            F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return (alone.join(pairs.withColumnRenamed("v", "component"), "u", "left")
            .select("u", F.coalesce("component", "u").alias("component")))


def _downward(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return (pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .where("u != v").distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _downward(both.where("v > u").join(low, "u").select(F.col("v").alias("u"),
                                                               F.col("m").alias("v")))


def _small_star(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(pairs.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .union(low))
