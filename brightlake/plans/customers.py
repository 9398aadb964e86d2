"""One gold row per shopper account: who they are, where they came from and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.plans.refunds import refund_clean
from brightlake.plans.sales import per_order, sales_facts
from brightlake.plans.shoppers import clean_shoppers, shopper_upsert_job
from brightlake.plans.silver import silver_events
from brightlake.session import read_source


def visits_of_users(events: DataFrame) -> DataFrame:
    """Per user: ``devices``, ``last_seen`` and ``first_source``, that of the earliest event with a campaign source.

    Events are first reduced to one row per user and device, so a busy user's
    events never meet in one task.
    """
    touch = F.when(F.col("utm_source").isNotNull(), F.struct("ts", "event_id", "utm_source"))
    devices = (events.filter(F.col("user_id").isNotNull()).groupBy("user_id", "anonymous_id")
               .agg(F.max("ts").alias("last_seen"), F.min(touch).alias("first_touch")))
    return (devices.groupBy("user_id")
            .agg(F.count("anonymous_id").alias("devices"), F.max("last_seen").alias("last_seen"),
                 F.min("first_touch").alias("first_touch"))
            .select("user_id", "devices", "last_seen", F.col("first_touch.utm_source").alias("first_source")))


def purchases_of_users(facts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per user: ``orders``, ``net_spend`` and what was ``refunded`` for these orders, each refund once."""
    paid_back = refunds.groupBy("order_id").agg(F.sum("amount").alias("refunded"))
    orders = per_order(facts.filter(F.col("user_id").isNotNull()), "user_id").join(paid_back, "order_id", "left")
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_spend"),
                                         F.sum("refunded").alias("refunded"))


def customer_360(accounts: DataFrame, countries: DataFrame, events: DataFrame, facts: DataFrame,
                 refunds: DataFrame) -> DataFrame:
    """One row per live account; those without events, sales or refunds have counts and amounts of zero."""
    # accounts created by the change feed have no signup time
    profile = clean_shoppers(accounts.withColumn("signup_at", F.lit(None).cast("timestamp")), countries)
    rows = (profile.join(visits_of_users(events), "user_id", "left")
            .join(purchases_of_users(facts, refunds), "user_id", "left"))
    amount = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind)
    net, refunded = amount("net_spend", "decimal(28,4)"), amount("refunded", "decimal(28,2)")
    return rows.select("user_id", "email", "country_code", "segment", amount("devices", "bigint").alias("devices"),
                       "last_seen", "first_source", amount("orders", "bigint").alias("orders"), net.alias("net_spend"),
                       refunded.alias("refunded"), (net - refunded).cast("decimal(28,4)").alias("lifetime_value"))


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts as the change feed leaves them, with their visits, orders and refunds."""
    return customer_360(shopper_upsert_job(spark, source_dir), read_source(spark, source_dir, "countries"),
                        silver_events(spark, source_dir), sales_facts(spark, source_dir), refund_clean(spark, source_dir))
