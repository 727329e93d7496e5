"""Learned scores over the clean event log, trained with Spark MLlib.

Features are per-entity or per-attempt aggregates computed with grouped
aggregation (combinable, so hot entities are reduced map-side); the models
are MLlib estimators that train over the distributed feature table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (FeatureHasher, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.draws import keyed_hash
from eventlake.functions.dates import ts_literal
from eventlake.operators import recommend
from eventlake.operators.ordered import time_bucket
from eventlake.operators.parse import parse_orders
from eventlake.plans.inputs import Inputs
from eventlake.session import stored

PROPENSITY_CUTOFF = dt.datetime(2026, 11, 24)
PROPENSITY_END = dt.datetime(2026, 12, 1)
SEED = 42

ACTIVITY_FEATURES = ["n_events", "n_views", "n_orders", "n_logins", "n_failed_logins",
                     "n_active_days", "n_products", "days_since_last"]


def entity_features(clean: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Per-entity activity counts (optionally before ``until``)."""
    df = clean if until is None else clean.where(F.col("event_timestamp") < ts_literal(until))
    name = F.col("event_name")
    if until is not None:
        ref = ts_literal(until)
    else:
        last = df.agg(F.unix_micros(F.max("event_timestamp"))).first()[0] or 0
        ref = F.timestamp_micros(F.lit(last))
    views = df.where(name == "product_view").select(
        "entity_id", F.get_json_object("event_value", "$.product_id").alias("p"))
    products = views.groupBy("entity_id").agg(
        F.countDistinct("p").alias("n_products"))
    agg = df.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(name == "product_view", 1)).alias("n_views"),
        F.count(F.when(name == "order_placed", 1)).alias("n_orders"),
        F.count(F.when(name.isin("login_success", "login_failed"), 1)).alias("n_logins"),
        F.count(F.when(name == "login_failed", 1)).alias("n_failed_logins"),
        F.countDistinct(F.to_date("event_timestamp")).alias("n_active_days"),
        F.max("event_timestamp").alias("last_seen"))
    out = agg.join(products, "entity_id", "left").fillna(0, ["n_products"])
    return out.withColumn("days_since_last",
                          (F.unix_micros(ref) - F.unix_micros("last_seen")) / 8.64e10) \
        .drop("last_seen")


def _log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in cols])


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each entity places an order in the last week of the
    window, learned from activity before 2026-11-24.

    The label is whether the entity placed an order between the cut-off and
    the window end.  Entities without activity before the cut-off get zero
    counts and the longest recency; they are scored only, because later
    activity alone makes them known.  The others are split into training and
    held-out sets by keyed hash, and ``held_out`` marks the rows to measure
    accuracy on.  Without any entity to learn from all scores are null.
    """
    clean = Inputs(spark, folder).clean_table()
    everyone = clean.select("entity_id").distinct()
    window_days = (PROPENSITY_CUTOFF - dt.datetime(2026, 11, 1)).days
    feats = (everyone.join(entity_features(clean, PROPENSITY_CUTOFF), "entity_id", "left")
             .withColumn("_active", F.col("days_since_last").isNotNull())
             .fillna(0, [c for c in ACTIVITY_FEATURES if c != "days_since_last"])
             .fillna(float(window_days), ["days_since_last"]))
    later = clean.where((F.col("event_timestamp") >= ts_literal(PROPENSITY_CUTOFF))
                        & (F.col("event_timestamp") < ts_literal(PROPENSITY_END))
                        & (F.col("event_name") == "order_placed"))
    buyers = later.select("entity_id").distinct().withColumn("label", F.lit(1.0))
    data = (feats.join(buyers, "entity_id", "left").fillna(0.0, ["label"])
            .withColumn("held_out", F.pmod(keyed_hash(SEED, "propensity.split",
                                                      F.col("entity_id")), F.lit(5)) == 0)
            .withColumn("held_out", F.col("held_out") & F.col("_active")))
    # Learning and scoring read the features several times; the log is read for them once.
    data = stored(_log_features(data, ACTIVITY_FEATURES), "features")
    assembler = VectorAssembler(inputCols=[f"_l_{c}" for c in ACTIVITY_FEATURES],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    columns = ["entity_id", *ACTIVITY_FEATURES, (F.col("label") == 1.0).alias("placed_order"), "held_out"]
    known = data.where("_active AND NOT held_out")
    if known.isEmpty():
        return data.select(*columns, F.lit(None).cast("double").alias("score"))
    scored = Pipeline(stages=[assembler, lr]).fit(known).transform(data)
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"))


def login_attempts(accounts: DataFrame, hours: int = 24) -> DataFrame:
    """Login attempts with the entity's failures in the ``hours`` hourly
    buckets before the attempt's hour.

    Failures are counted per (entity, hour) first and spread to the
    following hours, so the feature is a join of aggregates rather than a
    window over all of an entity's logins.
    """
    logins = accounts.where(F.col("event_name").isin("login_success", "login_failed")) \
        .withColumn("_h", time_bucket("event_timestamp", 3600))
    fails = (logins.where(F.col("event_name") == "login_failed").groupBy("entity_id", "_h")
             .agg(F.count(F.lit(1)).alias("_n")))
    spread = (fails.select("entity_id", F.explode(F.sequence(F.col("_h") + 1,
                                                             F.col("_h") + hours)).alias("_h"),
                           "_n")
              .groupBy("entity_id", "_h").agg(F.sum("_n").alias("prior_failures")))
    ips = (logins.groupBy("entity_id", "ip_address")
           .agg(F.min("event_timestamp").alias("_first_ip_use")))
    return (logins.join(spread, ["entity_id", "_h"], "left")
            .join(ips, ["entity_id", "ip_address"], "left")
            .fillna(0, ["prior_failures"])
            .withColumn("new_ip", (F.col("_first_ip_use") == F.col("event_timestamp"))
                        .cast("double"))
            .withColumn("label", (F.col("event_name") == "login_failed").cast("double"))
            .drop("_h", "_first_ip_use"))


def login_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that a login attempt is part of an account takeover, learned
    from failure outcomes: device, browser, location, first use of an
    address and the entity's recent failures."""
    attempts = login_attempts(Inputs(spark, folder).accounts(shared=True)) \
        .withColumn("_pf", F.log1p(F.col("prior_failures").cast("double")))
    stages = [StringIndexer(inputCols=["device_type", "browser"],
                            outputCols=["_dev_i", "_br_i"], handleInvalid="keep"),
              OneHotEncoder(inputCols=["_dev_i", "_br_i"], outputCols=["_dev", "_br"]),
              FeatureHasher(inputCols=["location"], outputCol="_loc", numFeatures=256),
              VectorAssembler(inputCols=["_dev", "_br", "_loc", "_pf", "new_ip"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                                 regParam=0.01)]
    columns = ["entity_id", "event_timestamp", "event_name", "ip_address", "device_type", "browser",
               "location", "prior_failures", F.col("new_ip").cast("boolean").alias("new_ip")]
    if attempts.isEmpty():
        return attempts.select(*columns, F.lit(None).cast("double").alias("risk_score"))
    model = Pipeline(stages=stages).fit(attempts)
    return model.transform(attempts).select(*columns, vector_to_array("probability")[1].alias("risk_score"))


def entity_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Behaviour segments of entities by k-means over scaled log counts of
    views, orders, logins, failures, products and active days."""
    feats = _log_features(entity_features(Inputs(spark, folder).clean_table()),
                          ACTIVITY_FEATURES)
    assembler = VectorAssembler(inputCols=[f"_l_{c}" for c in ACTIVITY_FEATURES],
                                outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True)
    km = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    if feats.isEmpty():
        return feats.select("entity_id", *ACTIVITY_FEATURES, F.lit(None).cast("int").alias("segment"))
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select("entity_id", *ACTIVITY_FEATURES,
                                         F.col("segment").cast("int").alias("segment"))


def login_attempt_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every login attempt with the features the risk score learns from: the
    entity's failures in the 24 hourly buckets before it and whether it is
    the entity's first use of the address."""
    attempts = login_attempts(Inputs(spark, folder).accounts(shared=True))
    return attempts.select("entity_id", "event_timestamp", "event_name", "ip_address",
                           "device_type", "browser", "location",
                           F.col("prior_failures").cast("bigint").alias("prior_failures"),
                           F.col("new_ip").cast("boolean").alias("new_ip"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per entity that it has not yet viewed or ordered."""
    inp = Inputs(spark, folder)
    items = parse_orders(inp.clean_table()).select("entity_id", "order_id", F.explode("items.product_id").alias("product_id"))
    return recommend.recommend_products(recommend.interactions(inp.views(shared=True), items))
