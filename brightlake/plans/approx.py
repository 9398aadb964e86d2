"""Approximate traffic measures with small, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.operators.sketches import distinct_sketch, heavy_hitters, merged_estimate
from brightlake.plans.silver import silver_events

HEAVY_SHARE = 0.01


def daily_sketches(events: DataFrame) -> DataFrame:
    """One row per event date with HyperLogLog sketches of devices and users.

    This is the table to keep: estimates for any set of dates come from
    merging its sketches, never from the events again.
    """
    return events.groupBy("event_date").agg(distinct_sketch("anonymous_id").alias("device_sketch"),
                                            distinct_sketch("user_id").alias("user_sketch"))


def estimate_uniques(sketches: DataFrame, *keys: str) -> DataFrame:
    """Distinct devices and users estimated from stored sketches, merged per ``keys``."""
    return sketches.groupBy(*keys).agg(merged_estimate("device_sketch").cast("bigint").alias("approx_devices"),
                                       merged_estimate("user_sketch").cast("bigint").alias("approx_users"))


def approx_daily_uniques_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimate_uniques(daily_sketches(silver_events(spark, source_dir)), "event_date")


def product_heavy_hitters(events: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products with at least ``share`` of all product views, in one pass with bounded memory per task."""
    views = events.filter((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    return heavy_hitters(views, "product_id", share).withColumnRenamed("approx_count", "approx_views")


def approx_product_heavy_hitters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_heavy_hitters(silver_events(spark, source_dir))
