"""Sketch guarantees checked against exact counts on generated skewed rows and on the test tables."""

import os

from pyspark.sql import functions as F

from brightlake.operators.sketches import heavy_hitters
from brightlake.plans.approx import daily_sketches, estimate_uniques
from brightlake.plans.silver import silver_events


def test_heavy_hitters_bounds_against_exact_counts(spark):
    # skewed made-up items: item 0 takes about a third, a few others a few percent, a long tail of rare ones
    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 50 == 1, F.lit(1))
        .when(F.col("id") % 70 == 2, F.lit(2))
        .when(F.col("id") % 150 == 4, F.lit(3))
        .when(F.col("id") % 180 == 5, F.lit(4))
        .otherwise(F.col("id") % 10_000 + 100).alias("item")).repartition(7)
    exact = {r.item: r["count"] for r in df.groupBy("item").count().collect()}
    got = {r.item: r.approx_count for r in heavy_hitters(df, "item", 0.01, k=300).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got, item
        if c < 0.005 * n:
            assert item not in got, item
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.005 * n


def test_daily_uniques_within_five_percent_and_mergeable(spark):
    events = silver_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    exact = {r.event_date: (r.d, r.u) for r in events.groupBy("event_date").agg(
        F.count_distinct("anonymous_id").alias("d"), F.count_distinct("user_id").alias("u")).collect()}
    sketches = daily_sketches(events)
    for r in estimate_uniques(sketches, "event_date").collect():
        d, u = exact[r.event_date]
        assert abs(r.approx_devices - d) <= 0.05 * d and abs(r.approx_users - u) <= 0.05 * u
        assert (r.approx_users == 0) == (u == 0)
    merged = estimate_uniques(sketches.withColumn("all", F.lit(1)), "all").first()
    total = events.agg(F.count_distinct("anonymous_id")).first()[0]
    assert abs(merged.approx_devices - total) <= 0.05 * total
