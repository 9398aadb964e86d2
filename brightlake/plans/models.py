"""Learned shopper and session scores with Spark MLlib: segments, churn risk, purchase propensity, recommendations.

Features are built with DataFrame aggregations over sales facts and silver
events; models are trained and applied with MLlib estimators, which run as
distributed Spark jobs.  Seeds are fixed so a rerun gives the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.operators.ranking import rank_values
from brightlake.plans.sales import per_order, sales_facts
from brightlake.plans.silver import silver_events
from brightlake.plans.visits import sessionize
from brightlake.session import read_source, stored

SEED = 7
AS_OF = "2026-03-31"
BROWSE_TYPES = ["page_view", "search", "product_view", "add_to_cart", "checkout_start"]


def _browsing_mix(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Per user: events and the share of each browsing event type."""
    counts = events.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in BROWSE_TYPES])
    return counts.select(key, "events", *[(F.col(f"n_{t}") / F.col("events")).alias(f"share_{t}")
                                          for t in BROWSE_TYPES])


def shopper_features(shoppers: DataFrame, facts: DataFrame, events: DataFrame, as_of: str,
                     days: int | None = None) -> DataFrame:
    """Per shopper as of ``as_of``: recency, frequency, spend, events and browsing mix (zeros when absent).

    With ``days``, only that many days before ``as_of`` count.
    """
    day = F.to_date(F.lit(as_of))
    within = lambda c: (F.col(c) < day) & (F.lit(days is None) | (F.col(c) >= F.date_sub(day, days or 0)))
    orders = per_order(facts.filter(F.col("user_id").isNotNull() & within("order_date")), "user_id", "order_date")
    rfm = orders.groupBy("user_id").agg(
        F.datediff(day, F.max("order_date")).alias("recency_days"), F.count(F.lit(1)).alias("frequency"),
        F.sum("net").cast("double").alias("monetary"))
    mix = _browsing_mix(events.filter(within("event_date")))
    feats = shoppers.select("user_id").join(rfm, "user_id", "left").join(mix, "user_id", "left")
    return feats.select(
        "user_id",
        F.coalesce(F.col("recency_days").cast("double"), F.lit(60.0)).alias("recency_days"),
        F.coalesce(F.col("frequency").cast("double"), F.lit(0.0)).alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.coalesce(F.col("events").cast("double"), F.lit(0.0)).alias("events"),
        *[F.coalesce(f"share_{t}", F.lit(0.0)).alias(f"share_{t}") for t in BROWSE_TYPES])


SEGMENT_FEATURES = ["recency_days", "frequency", "monetary", "events", *[f"share_{t}" for t in BROWSE_TYPES]]


def customer_segments(features: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments of standardised shopper features; one row per shopper with its segment and distance."""
    assemble = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=SEED, maxIter=50)
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(features)
    scored = model.transform(features)
    return scored.select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES,
                         vector_to_array("_x").alias("scaled_features"))


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    features = shopper_features(read_source(spark, source_dir, "shoppers"), sales_facts(spark, source_dir),
                                silver_events(spark, source_dir), AS_OF)
    return customer_segments(stored(features, "segments"))


#: Days of history that describe a shopper, and days ahead that the churn risk covers.
CHURN_DAYS = 15
TRAIN_CUTOFF = "2026-03-16"


def churn_training_set(shoppers: DataFrame, facts: DataFrame, events: DataFrame, cutoff: str,
                       days: int = CHURN_DAYS) -> DataFrame:
    """Features of the ``days`` before ``cutoff``; label 1 when the shopper places no order in the ``days`` from it on."""
    day = F.to_date(F.lit(cutoff))
    later = (facts.filter(F.col("user_id").isNotNull() & (F.col("order_date") >= day)
                          & (F.col("order_date") < F.date_add(day, days)))
             .select("user_id").distinct().withColumn("_ordered", F.lit(True)))
    feats = shopper_features(shoppers, facts, events, cutoff, days)
    return (feats.join(later, "user_id", "left")
            .withColumn("label", F.when(F.col("_ordered"), 0.0).otherwise(1.0)).drop("_ordered"))


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", probabilityCol="_p", regParam=0.01, maxIter=100),
    ])


def churn_risk(shoppers: DataFrame, facts: DataFrame, events: DataFrame, as_of: str = AS_OF,
               cutoff: str = TRAIN_CUTOFF, days: int = CHURN_DAYS) -> DataFrame:
    """Probability that each shopper places no order in the ``horizon_days`` from ``as_of`` on.

    The model learns from the ``days`` before ``cutoff`` and what happened in as
    many days after it, and scores the same length of history before ``as_of``.
    """
    model = _classifier(SEGMENT_FEATURES).fit(churn_training_set(shoppers, facts, events, cutoff, days))
    current = shopper_features(shoppers, facts, events, as_of, days)
    return model.transform(current).select(
        "user_id", vector_to_array("_p")[1].alias("churn_risk"), F.lit(days).alias("horizon_days"),
        "recency_days", "frequency", "monetary")


def churn_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_risk(read_source(spark, source_dir, "shoppers"), sales_facts(spark, source_dir),
                      silver_events(spark, source_dir))


SESSION_FEATURES = ["events", "product_views", "cart_adds", "cart_removes", "checkouts", "searches",
                    "duration_seconds", "logged_in", "tagged_entry", "app_device"]
HOLDOUT_FROM = "2026-03-24"
#: Age at which a visit is scored.
OPEN_SECONDS = 120


def open_session_features(events: DataFrame, open_seconds: int = OPEN_SECONDS) -> DataFrame:
    """Per visit: what is known ``open_seconds`` after its start, and whether it buys later.

    Every visit is described at the same age, whatever comes of it.  Visits
    that have bought by then are left out, as there is nothing to foretell.
    """
    s = sessionize(events)
    open_ = F.unix_micros("ts") - F.unix_micros("session_start") < open_seconds * 1_000_000

    def n(t: str):
        return F.count_if(open_ & (F.col("event_type") == t)).cast("double")

    def seen(c):
        return F.max(F.when(open_, c.cast("double")))

    is_purchase = F.col("event_type") == "purchase"
    agg = s.groupBy("anonymous_id", "session_number").agg(
        F.min("session_start").alias("started_at"), F.count_if(open_).cast("double").alias("events"),
        n("product_view").alias("product_views"), n("add_to_cart").alias("cart_adds"),
        n("remove_from_cart").alias("cart_removes"), n("checkout_start").alias("checkouts"),
        n("search").alias("searches"),
        ((F.unix_micros(F.max(F.when(open_, F.col("ts")))) - F.unix_micros(F.min("ts"))) / 1e6)
        .alias("duration_seconds"),
        seen(F.col("user_id").isNotNull()).alias("logged_in"),
        seen(F.col("utm_source").isNotNull()).alias("tagged_entry"),
        seen(F.coalesce(F.col("device_type") == "app", F.lit(False))).alias("app_device"),
        F.count_if(open_ & is_purchase).alias("_bought"),
        F.max(is_purchase.cast("double")).alias("label"))
    return agg.filter("_bought = 0").drop("_bought").fillna(0.0, subset=SESSION_FEATURES)


def purchase_propensity(events: DataFrame, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Purchase probability per visit from a model trained on visits started before ``holdout_from``.

    Later visits are scored without being seen in training (``split`` = 'holdout').
    """
    visits = stored(open_session_features(events), "visits").withColumn(
        "split", F.when(F.col("started_at") < F.to_timestamp(F.lit(holdout_from)), "train").otherwise("holdout"))
    model = _classifier(SESSION_FEATURES).fit(visits.filter(F.col("split") == "train"))
    return model.transform(visits).select(
        "anonymous_id", F.col("session_number").cast("int"), "started_at", "split",
        vector_to_array("_p")[1].alias("purchase_probability"), F.col("label").cast("boolean").alias("purchased"))


def purchase_propensity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["anonymous_id", "ts", "event_id", "event_type", "user_id", "utm_source", "device_type"]
    return purchase_propensity(stored(silver_events(spark, source_dir).select(*columns), "propensity"))


# implicit-feedback weight of each interaction kind
INTERACTION_WEIGHTS = {"product_view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
TOP_K = 10


def interactions(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (user, product): weighted views and cart adds from events plus purchased order lines."""
    browse = (events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                            & F.col("event_type").isin("product_view", "add_to_cart"))
              .select("user_id", "product_id",
                      F.when(F.col("event_type") == "product_view", INTERACTION_WEIGHTS["product_view"])
                      .otherwise(INTERACTION_WEIGHTS["add_to_cart"]).alias("w")))
    bought = (facts.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", "product_id", F.lit(INTERACTION_WEIGHTS["purchase"]).alias("w")))
    return browse.unionByName(bought).groupBy("user_id", "product_id").agg(F.sum("w").alias("strength"))


def recommend(strengths: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` active products per user from implicit-feedback ALS over ``strengths``.

    Only active products are learned from, so every candidate can be shown and
    each user gets ``k`` of them where there are as many.  ALS takes 32-bit
    ids: users and products are numbered densely for it, whatever their ids.
    """
    active = products.filter(F.col("is_active")).select("product_id").distinct()
    strengths = strengths.join(active, "product_id", "left_semi").checkpoint()
    users, items = (rank_values(strengths.select(c).distinct(), c).select(c, F.col("_rank").cast("int").alias(n)).checkpoint()
                    for c, n in (("user_id", "_u"), ("product_id", "_i")))
    als = ALS(userCol="_u", itemCol="_i", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=12,
              regParam=0.05, alpha=10.0, seed=SEED, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(strengths.join(users, "user_id").join(items, "product_id").select("_u", "_i", "strength"))
    flat = model.recommendForAllUsers(k).select("_u", F.explode("recommendations").alias("_r")).select(
        "_u", F.col("_r._i").alias("_i"), F.col("_r.rating").alias("score"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id"))
    return (flat.join(users, "_u").join(items, "_i")
            .select("user_id", F.row_number().over(w).alias("rank"), "product_id", F.col("score").cast("double")))


def product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommend(interactions(silver_events(spark, source_dir), sales_facts(spark, source_dir)),
                     read_source(spark, source_dir, "products"))
