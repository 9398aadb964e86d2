"""Learned jobs: held-out accuracy, nearest-centroid assignment and well-formed recommendations."""

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from brightlake.plans import models
from brightlake.plans.sales import sales_facts
from brightlake.plans.silver import silver_events
from brightlake.session import read_source


def test_purchase_propensity_ranks_held_out_visits(spark, sf01):
    scored = models.purchase_propensity(silver_events(spark, sf01))
    held = scored.filter(F.col("split") == "holdout").withColumn("label", F.col("purchased").cast("double"))
    assert held.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability", labelCol="label").evaluate(held)
    assert auc > 0.8


def test_segments_are_nearest_centroids(spark, sf01):
    feats = models.shopper_features(read_source(spark, sf01, "shoppers"), sales_facts(spark, sf01),
                                    silver_events(spark, sf01), models.AS_OF)
    rows = models.customer_segments(feats).select("user_id", "segment", "scaled_features").collect()
    assert len({r.user_id for r in rows}) == len(rows) == read_source(spark, sf01, "shoppers").count()
    x = np.array([r.scaled_features for r in rows])
    seg = np.array([r.segment for r in rows])
    centres = {s: x[seg == s].mean(axis=0) for s in set(seg)}
    nearest = np.array([min(centres, key=lambda s: np.linalg.norm(v - centres[s])) for v in x])
    assert (nearest == seg).mean() >= 0.99


def test_churn_risk_is_a_probability_per_shopper(spark, sf01):
    risk = models.churn_risk_model_job(spark, sf01)
    rows = risk.collect()
    assert len(rows) == read_source(spark, sf01, "shoppers").count()
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    never = [r.churn_risk for r in rows if r.frequency == 0]
    buyers = [r.churn_risk for r in rows if r.frequency > 2]
    assert np.mean(never) > np.mean(buyers)


def test_churn_risk_foretells_later_orders(spark, sf01):
    """Learned from the days to the 21st, scored against the orders of the ten days after it."""
    shoppers, facts = read_source(spark, sf01, "shoppers"), sales_facts(spark, sf01)
    events = silver_events(spark, sf01)
    risk = {r.user_id: r.churn_risk
            for r in models.churn_risk(shoppers, facts, events, "2026-03-21", "2026-03-11", 10).collect()}
    later = models.churn_training_set(shoppers, facts, events, "2026-03-21", 10).select("user_id", "label").collect()
    p, label = np.array([risk[r.user_id] for r in later]), np.array([r.label for r in later])
    loss = lambda q: -np.mean(label * np.log(q) + (1 - label) * np.log(1 - q))
    assert loss(p) < loss(label.mean())


def test_visits_are_described_at_one_age(spark):
    """Made-up visits: one buys late, one early, one never; all do the same in their first minute."""
    start = dt.datetime(2026, 3, 1, 10)
    rows = [(d, start + dt.timedelta(seconds=s), kind, n) for n, (d, s, kind) in enumerate(
        [(d, s, k) for d in ("late", "early", "never") for s, k in ((0, "page_view"), (60, "add_to_cart"))]
        + [("late", 500, "checkout_start"), ("late", 600, "purchase"), ("early", 90, "purchase"), ("never", 700, "page_view")])]
    events = spark.createDataFrame(rows, "anonymous_id STRING, ts TIMESTAMP, event_type STRING, event_id BIGINT").selectExpr(
        "*", "CAST(NULL AS BIGINT) AS user_id", "CAST(NULL AS STRING) AS utm_source", "'web' AS device_type",
        "CAST(NULL AS DECIMAL(18,2)) AS value", "CAST(NULL AS STRING) AS utm_campaign", "to_date(ts) AS event_date")
    visits = {r.anonymous_id: r for r in models.open_session_features(events, 120).collect()}
    assert {d: r.label for d, r in visits.items()} == {"late": 1.0, "never": 0.0}
    late, never = ([visits[d][f] for f in models.SESSION_FEATURES] for d in ("late", "never"))
    assert late == never and visits["late"].events == 2 and visits["late"].checkouts == 0


def test_recommendations_are_distinct_active_products(spark, sf01):
    recs = models.product_recommendations_job(spark, sf01)
    active = {r.product_id for r in read_source(spark, sf01, "products").filter("is_active").collect()}
    per_user = {}
    for r in recs.collect():
        per_user.setdefault(r.user_id, []).append(r)
    assert per_user
    for user, rs in per_user.items():
        assert 1 <= len(rs) <= 10
        assert sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        assert len({r.product_id for r in rs}) == len(rs)
        assert all(r.product_id in active for r in rs)


def test_users_of_mostly_inactive_products_get_full_lists(spark):
    """Made-up tastes: user 1 likes 40 products that are gone; ids are larger than 32 bits."""
    big = 1 << 40
    likes = [(big + 1, big + p, 9) for p in range(40)] + [(big + u, big + p, 1 + (u + p) % 3) for u in range(1, 9) for p in range(40, 60)]
    strengths = spark.createDataFrame(likes, "user_id BIGINT, product_id BIGINT, strength INT")
    products = spark.createDataFrame([(big + p, p >= 40) for p in range(60)], "product_id BIGINT, is_active BOOLEAN")
    rows = models.recommend(strengths, products).collect()
    assert sorted((r.user_id - big, r["rank"]) for r in rows) == [(u, k) for u in range(1, 9) for k in range(1, 11)]
    assert all(40 <= r.product_id - big < 60 for r in rows)
