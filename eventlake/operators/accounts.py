"""Account analytics: logins, sign-ups, profiles and linked identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.merge import changed_rows
from eventlake.operators.ordered import next_values, previous_values, running_max, time_bucket

PROFILE_FIELDS = ["email", "name", "address", "phone"]

LOGINS = ["login_success", "login_failed"]


def failed_login_rates(accounts: DataFrame) -> DataFrame:
    """Successes, failures and failure rate per location and device type."""
    failed = F.col("event_name") == "login_failed"
    return (accounts.where(F.col("event_name").isin(*LOGINS))
            .groupBy("location", "device_type")
            .agg(F.count(F.when(~failed, 1)).alias("n_success"),
                 F.count(F.when(failed, 1)).alias("n_failed"))
            .withColumn("failure_rate", F.col("n_failed") / (F.col("n_success") + F.col("n_failed"))))


def logout_session_stats(accounts: DataFrame, long_minutes: int = 1440) -> DataFrame:
    """Session length statistics per logout type; outliers are kept."""
    m = F.col("session_duration_minutes")
    return (accounts.where(F.col("event_name") == "logout").groupBy("logout_type")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(m).alias("mean_minutes"),
                 F.min(m).alias("min_minutes"), F.max(m).alias("max_minutes"),
                 F.count(F.when(m > long_minutes, 1)).alias("n_over_day")))


def registration_source_mix(accounts: DataFrame) -> DataFrame:
    """Daily sign-ups per registration source with the opt-in rate."""
    return (accounts.where(F.col("event_name") == "account_created")
            .groupBy(F.to_date("event_timestamp").alias("signup_date"), "registration_source")
            .agg(F.count(F.lit(1)).alias("n_created"),
                 F.count(F.when(F.col("marketing_opt_in"), 1)).alias("n_opt_in"))
            .withColumn("opt_in_rate", F.col("n_opt_in") / F.col("n_created")))


def shared_ip_logins(accounts: DataFrame, min_entities: int = 3) -> DataFrame:
    """Addresses used for logins by at least ``min_entities`` entities."""
    return (accounts.where(F.col("event_name").isin(*LOGINS)).groupBy("ip_address")
            .agg(F.countDistinct("entity_id").alias("n_entities"),
                 F.count(F.lit(1)).alias("n_logins"),
                 F.count(F.when(F.col("event_name") == "login_failed", 1)).alias("n_failed"),
                 F.min("event_timestamp").alias("first_at"),
                 F.max("event_timestamp").alias("last_at"))
            .where(F.col("n_entities") >= min_entities))


# ------------------------------------------------------------- profiles


def profile_settings(accounts: DataFrame) -> DataFrame:
    """(entity_id, field, value, event_timestamp) for every profile value set.

    A creation sets email and name; an update sets its ``field_updated``.
    Emails are trimmed and lower-cased.
    """
    created = accounts.where(F.col("event_name") == "account_created").select(
        "entity_id", "event_timestamp",
        F.explode(F.array(F.struct(F.lit("email").alias("field"), F.col("email").alias("value")),
                          F.struct(F.lit("name").alias("field"), F.col("name").alias("value"))))
        .alias("_s")).select("entity_id", "_s.field", "_s.value", "event_timestamp")
    upd = accounts.where(F.col("event_name") == "account_updated")
    value = F.when(F.col("field_updated") == "email", F.lower(F.trim("new_value"))) \
        .otherwise(F.col("new_value"))
    updated = upd.select("entity_id", F.col("field_updated").alias("field"),
                         value.alias("value"), "event_timestamp")
    return created.unionByName(updated)


def profile_batch(settings: DataFrame) -> DataFrame:
    """Profile rows of one batch: per entity and field the latest setting
    (equal times: larger value), kept with its time for later merges."""
    aggs = [F.max(F.when(F.col("field") == f, F.struct(F.col("event_timestamp").alias("at"),
                                                        F.col("value").alias("value"))))
            .alias(f"_{f}") for f in PROFILE_FIELDS]
    return settings.where(F.col("field").isin(*PROFILE_FIELDS)).groupBy("entity_id").agg(*aggs)


def merge_profiles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch into a profile table keyed by entity_id.

    Each field keeps the newest value by event time, so merging batches in
    any order, or a batch twice, gives the same table.
    """
    both = batch if current is None else current.unionByName(batch)
    return both.groupBy("entity_id").agg(*[F.max(f"_{f}").alias(f"_{f}")
                                           for f in PROFILE_FIELDS])


def profile_view(table: DataFrame) -> DataFrame:
    """The public columns of a profile table."""
    return table.select("entity_id", *[F.col(f"_{f}.value").alias(f) for f in PROFILE_FIELDS],
                        F.greatest(*[F.col(f"_{f}.at") for f in PROFILE_FIELDS])
                        .alias("updated_at"))


def merge_profile_batch(table: str | None, settings: DataFrame, target: str) -> DataFrame:
    """Merge new settings into the stored profile table and publish the result.

    The merged table is written to ``target``, a new folder, so readers of
    ``table`` (None: no table yet) are never disturbed and a failed merge
    leaves it whole.  Returns the rows that the batch inserted or changed,
    with ``change``.
    """
    spark = settings.sparkSession
    current = spark.read.parquet(table) if table else None
    merge_profiles(current, profile_batch(settings)).write.parquet(target)
    return changed_rows(None if current is None else profile_view(current),
                        profile_view(spark.read.parquet(target)), "entity_id")


def account_change_history(settings: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Validity intervals of each entity's profile values per field.

    Settings are ordered by time, then value; one equal to the setting
    before it is dropped; an interval ends at the next remaining setting.
    """
    keys = ["entity_id", "field"]
    order = ["event_timestamp", "value"]
    b = "_bucket"
    rows = settings.withColumn(b, time_bucket("event_timestamp", bucket_seconds))
    prev = previous_values(rows, keys, order, ["value"], b)
    kept = prev.where(F.col("prev_value").isNull() | (F.col("value") != F.col("prev_value"))) \
        .drop("prev_value")
    nxt = next_values(kept, keys, order, ["event_timestamp"], b)
    return nxt.select("entity_id", "field", "value",
                      F.col("event_timestamp").alias("valid_from"),
                      F.col("next_event_timestamp").alias("valid_to"))


def profiles_at(moments: DataFrame, settings: DataFrame, key: str, at: str) -> DataFrame:
    """``moments`` (``key``, entity_id, ``at``) with the profile in force then.

    A field's value is the latest one set up to and including that time
    (equal times: larger value), null if there was none.  Moments and settings
    are ordered together in daily buckets, so an entity with many of both is
    neither paired up nor put in one task.
    """
    fields = F.explode(F.array(*map(F.lit, PROFILE_FIELDS)))
    asked = moments.select(key, "entity_id", F.col(at).alias("_at"), fields.alias("field"))
    known = (settings.where(F.col("value").isNotNull() & F.col("field").isin(*PROFILE_FIELDS))
             .select("entity_id", "field", F.col("event_timestamp").alias("_at"),
                     F.struct(F.col("event_timestamp").alias("at"), "value").alias("_set")))
    rows = (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("_bucket", time_bucket("_at", 86_400)))
    found = (running_max(rows, ["entity_id", "field"], "_at", "_set", "_bucket", "_now")
             .where(F.col(key).isNotNull()))
    return found.groupBy(key).agg(
        F.first("entity_id").alias("entity_id"), F.first("_at").alias(at),
        *[F.max(F.when(F.col("field") == f, F.col("_now.value"))).alias(f) for f in PROFILE_FIELDS])


# ------------------------------------------------------------- identities


def email_edges(accounts: DataFrame) -> DataFrame:
    """Distinct (entity_id, email) uses, emails trimmed and lower-cased."""
    created = accounts.where(F.col("event_name") == "account_created").select(
        "entity_id", F.col("email").alias("email"))
    upd = accounts.where((F.col("event_name") == "account_updated")
                         & (F.col("field_updated") == "email"))
    changed = upd.select("entity_id", F.explode(F.array(
        F.lower(F.trim("previous_value")), F.lower(F.trim("new_value")))).alias("email"))
    return (created.unionByName(changed).where(F.col("email").isNotNull())
            .distinct())


def linked_accounts(accounts: DataFrame) -> DataFrame:
    """Entities sharing an email, grouped transitively (groups of two or more).

    Every entity of an email is linked with the smallest one, so a widely
    shared email gives as many edges as entities, not pairs of them.
    """
    uses = email_edges(accounts)
    first = uses.groupBy("email").agg(F.min("entity_id").alias("v"))
    edges = uses.join(first, "email").select(F.col("entity_id").alias("u"), "v")
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("u").alias("entity_id"), F.col("component").alias("group_id"), "group_size"))
