"""Step sequences that many entities go through within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.payload import parse_json_text, typed
from eventlake.operators.ordered import gap_groups
from eventlake.operators.sessions import SESSION_GAP_SECONDS
from eventlake.session import stored

SESSION = ["entity_id", "session_start"]
#: Steps of a session that are searched one by one for what follows a journey.
PART = 256


def session_steps(clean: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS,
                  bucket_seconds: int = 3600) -> DataFrame:
    """One row per event: its session, step and place in the entity's history.

    A step is the event name, for product views with the page they came from.
    Events of equal time are ordered by step.
    """
    page = typed(parse_json_text("event_value"), "source_page", "string")
    step = F.when(F.col("event_name") == "product_view", F.concat(F.lit("product_view:"), page)).otherwise(F.col("event_name"))
    return (gap_groups(clean.select("entity_id", "event_timestamp", step.alias("step")), ["entity_id"],
                       "event_timestamp", gap_seconds, out="session_start", bucket_seconds=bucket_seconds,
                       ties=["step"], place="place")
            .select(*SESSION, "step", "place"))


def frequent_journeys(steps: DataFrame, least_entities: int = 10, least_share: float = 0.005) -> DataFrame:
    """Journeys of two or more steps, in order but not necessarily adjacent,
    in sessions of at least ``least_entities`` entities and ``least_share`` of all.

    ``steps`` comes from :func:`session_steps`.  Journeys grow by one step a
    round.  For every session and frequent journey only the earliest place at
    which the journey can end is kept: whatever may follow any occurrence also
    follows that one.  A journey can only be frequent if its beginning is, so
    sessions are never expanded into all their subsequences.  Long sessions are
    cut in parts, and of later parts only the first of each step is looked at.  The rounds end when no journey is frequent.
    """
    steps = stored(steps, "steps")
    entities = steps.agg(F.count_distinct("entity_id")).first()[0]
    often = (F.col("n_entities") >= least_entities) & (F.col("n_entities") >= least_share * entities)

    def frequent(found: DataFrame) -> DataFrame:
        return stored(found.groupBy("journey", "n_steps", "entity_id").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("journey", "n_steps").agg(F.count(F.lit(1)).alias("n_entities"), F.sum("n").alias("n_sessions"))
                      .where(often), "journeys")

    # From here on places count from 0 within each session of several steps.
    several = steps.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("begin")).where("n > 1").drop("n")
    steps = stored(steps.join(several, SESSION)
                   .select(*SESSION, "step", (F.col("place") - F.col("begin")).alias("place")), "steps")
    found = stored(steps.groupBy(*SESSION, F.col("step").alias("journey"), F.lit(1).alias("n_steps"))
                   .agg(F.min("place").alias("reached")), "found")
    journeys = frequent(found)
    steps = (steps.join(journeys.select(F.col("journey").alias("step")), "step", "left_semi")
             .withColumn("part", F.floor(F.col("place") / PART)))
    # The first of each step in every later part of a long session.
    later = stored(steps.where("part > 0").groupBy(*SESSION, "step", "part").agg(F.min("place").alias("place")), "later")
    rounds = []
    while not journeys.isEmpty():
        ends = (found.join(journeys.select("journey"), "journey", "left_semi")
                .withColumn("part", F.floor(F.col("reached") / PART)))
        near = ends.join(steps, [*SESSION, "part"]).where("place > reached")
        far = ends.withColumnRenamed("part", "own").join(later, SESSION).where("part > own")
        found = stored(
            near.unionByName(far.drop("own"))
            .groupBy(*SESSION, "journey", "step", "n_steps").agg(F.min("place").alias("reached"))
            .select(*SESSION, F.concat_ws(" > ", "journey", "step").alias("journey"), (F.col("n_steps") + 1).alias("n_steps"), "reached"), "found")
        journeys = frequent(found)
        rounds.append(journeys)
    out = rounds[0] if rounds else journeys
    for more in rounds[1:]:
        out = out.union(more)
    return out
