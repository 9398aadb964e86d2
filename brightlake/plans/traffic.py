"""Gold traffic and revenue measures over silver events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.lake import Lake, read_table, run_lake, write_table
from brightlake.plans.silver import SILVER_EVENTS_SQL, silver_events

KPI_COLUMNS = ["events", "active_devices", "active_users", "purchases", "buyers", "revenue"]


def daily_kpis(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events, active devices and users, purchases, buyers and revenue per UTC day.

    Events are first reduced to one row per (day, groups, device, user), which
    the map-side partial aggregation shrinks before any shuffle; the distinct
    counts then run over that much smaller set.  A hot device costs one row
    per day, not one per event.
    """
    keys = ["event_date", *by]
    is_purchase = F.col("event_type") == "purchase"
    per_actor = events.groupBy(*keys, "anonymous_id", "user_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(is_purchase).alias("_purchases"),
        F.sum(F.when(is_purchase, F.coalesce("value", F.lit(0)))).alias("_revenue"),
    )
    return per_actor.groupBy(*keys).agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.count_distinct("anonymous_id").alias("active_devices"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("_purchases").cast("bigint").alias("purchases"),
        F.count_distinct(F.when(F.col("_purchases") > 0, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def write_daily_kpis(lake: Lake, kpis: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Write the gold daily KPI table partitioned by event_date and read it back.

    The table holds one row per date, so one task per date writes it.
    """
    write_table(lake, kpis.repartition("event_date"), "gold", "daily_kpis", mode=mode, partition_by=["event_date"])
    return read_table(lake, "gold", "daily_kpis").select("event_date", *KPI_COLUMNS)


def daily_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_daily_kpis(run_lake(spark, "gold"), daily_kpis(silver_events(spark, source_dir)))


def daily_kpis_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from brightlake.plans.enrich import click_enrich_job

    return daily_kpis(click_enrich_job(spark, source_dir), by=["country_code"])


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events, distinct devices and summed value per UTC hour and event type."""
    per_device = (events.withColumn("hour_start", F.date_trunc("hour", "ts"))
                  .groupBy("hour_start", "event_type", "anonymous_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_v")))
    return per_device.groupBy("hour_start", "event_type").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count_distinct("anonymous_id").alias("devices"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(28,2)").alias("value_sum"),
    )


def hourly_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_traffic(silver_events(spark, source_dir))


FUNNEL_STEPS = ["product_view", "add_to_cart", "checkout_start", "purchase"]
#: Seconds of a device's day that one task puts in order.
FUNNEL_SPAN = 300


def funnel_daily(events: DataFrame, steps: Sequence[str] = tuple(FUNNEL_STEPS)) -> DataFrame:
    """Devices per UTC day reaching each step strictly after the previous one, that same day.

    A device's day is cut into spans of ``FUNNEL_SPAN`` seconds.  Each span is
    reduced to where it leads from every step, and the spans of a day are then
    followed in order.  Thus a busy device is spread over many tasks, and
    events are read and shuffled once.
    """
    keys = ["anonymous_id", "event_date"]
    step = F.array_position(F.lit(list(steps)), F.col("event_type")).cast("int")
    # at one instant later steps come first, so that no two steps are taken at once
    seen = F.array_sort(F.collect_set(F.struct("ts", (-step).alias("step"))))
    spans = (events.filter(F.col("event_type").isin(*steps))
             .groupBy(*keys, F.floor(F.unix_seconds("ts") / FUNNEL_SPAN).alias("_span")).agg(seen.alias("_seen")))
    leads_to = F.aggregate("_seen", F.lit(list(range(len(steps) + 1))), lambda at, event: F.transform(
        at, lambda s: F.when(s + event["step"] == -1, s + 1).otherwise(s)))
    days = (spans.select(*keys, F.struct("_span", leads_to.alias("to")).alias("_part"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list("_part")).alias("_parts")))
    reached = F.aggregate("_parts", F.lit(0), lambda at, part: F.get(part["to"], at))
    names = ["viewed", "carted", "checked_out", "purchased"]
    return (days.select("event_date", reached.alias("_step")).filter("_step > 0").groupBy("event_date")
            .agg(*[F.count_if(F.col("_step") > i).cast("bigint").alias(n) for i, n in enumerate(names)]))


def funnel_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_daily(silver_events(spark, source_dir))


def device_mix_daily(events: DataFrame) -> DataFrame:
    """Events, devices, users and purchases per day and device type (null type is a group)."""
    is_purchase = F.col("event_type") == "purchase"
    per_actor = events.groupBy("event_date", "device_type", "anonymous_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_purchase).alias("_p"))
    return per_actor.groupBy("event_date", "device_type").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count_distinct("anonymous_id").alias("devices"),
        F.count_distinct("user_id").alias("users"),
        F.sum("_p").cast("bigint").alias("purchases"),
    )


def device_mix_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_mix_daily(silver_events(spark, source_dir))


def bot_traffic_flags(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Devices with at least ``min_share`` of all events, with their activity profile.

    Per-device and per-device-hour counts are partial aggregates; the total is
    one number joined back as a scalar, so nothing is collected to the driver.
    """
    hours = (events.groupBy("anonymous_id", F.date_trunc("hour", "ts").alias("_h"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("anonymous_id").agg(F.max("_n").alias("peak_hour_events")))
    per_device = events.groupBy("anonymous_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "product_view").alias("product_views"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    total = events.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    flagged = (per_device.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
               .withColumn("share", F.col("events") / F.col("_total"))
               .filter(F.col("events") >= F.lit(min_share) * F.col("_total")))
    return (flagged.join(hours, "anonymous_id", "left")
            .select("anonymous_id", F.col("events").cast("bigint"), "share",
                    F.col("active_days").cast("bigint"), F.col("users").cast("bigint"),
                    F.col("product_views").cast("bigint"), F.col("purchases").cast("bigint"),
                    F.col("peak_hour_events").cast("bigint")))


def bot_traffic_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bot_traffic_flags(silver_events(spark, source_dir))


def search_terms_top(events: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent normalised search terms with searches and distinct devices."""
    from brightlake.functions.text import search_term

    s = (events.filter((F.col("event_type") == "search") & F.col("search_query").isNotNull())
         .select(search_term(F.col("search_query")).alias("term"), "anonymous_id")
         .filter(F.col("term") != ""))
    per_term = (s.groupBy("term", "anonymous_id").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("term").agg(F.sum("_n").cast("bigint").alias("searches"),
                                     F.count("anonymous_id").alias("devices")))
    # Spark compares strings by their UTF-8 bytes, which is code point order
    ranked = per_term.orderBy(F.col("searches").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("searches").desc(), F.col("term").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "term", "searches",
                         F.col("devices").cast("bigint"))


def search_terms_top_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_terms_top(silver_events(spark, source_dir))


# The daily traffic and revenue table in SQL over the silver events stated in SQL.
DAILY_KPIS_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """)
SELECT event_date, COUNT(*) AS events, COUNT(DISTINCT anonymous_id) AS active_devices,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CAST(COALESCE(SUM(COALESCE(value, 0)) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28, 2)) AS revenue
FROM e
GROUP BY event_date
"""

# Events, devices and value per UTC hour and event type.
HOURLY_TRAFFIC_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """)
SELECT date_trunc('hour', ts) AS hour_start, event_type, COUNT(*) AS events,
       COUNT(DISTINCT anonymous_id) AS devices, CAST(COALESCE(SUM(value), 0) AS DECIMAL(28, 2)) AS value_sum
FROM e GROUP BY 1, 2
"""

# Events, devices, users and purchases per day and device type.
DEVICE_MIX_DAILY_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """)
SELECT event_date, device_type, COUNT(*) AS events, COUNT(DISTINCT anonymous_id) AS devices,
       COUNT(DISTINCT user_id) AS users, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM e GROUP BY 1, 2
"""

# Devices per day that reach view, cart, checkout and purchase in that order on the same day.
FUNNEL_DAILY_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
s1 AS (SELECT anonymous_id, event_date, MIN(ts) AS t1 FROM e WHERE event_type = 'product_view' GROUP BY 1, 2),
s2 AS (SELECT s1.*, (SELECT MIN(ts) FROM e WHERE e.anonymous_id = s1.anonymous_id AND e.event_date = s1.event_date
                     AND e.event_type = 'add_to_cart' AND e.ts > s1.t1) AS t2 FROM s1),
s3 AS (SELECT s2.*, (SELECT MIN(ts) FROM e WHERE e.anonymous_id = s2.anonymous_id AND e.event_date = s2.event_date
                     AND e.event_type = 'checkout_start' AND e.ts > s2.t2) AS t3 FROM s2),
s4 AS (SELECT s3.*, (SELECT MIN(ts) FROM e WHERE e.anonymous_id = s3.anonymous_id AND e.event_date = s3.event_date
                     AND e.event_type = 'purchase' AND e.ts > s3.t3) AS t4 FROM s3)
SELECT event_date, COUNT(*) AS viewed, COUNT(t2) AS carted, COUNT(t3) AS checked_out, COUNT(t4) AS purchased
FROM s4 GROUP BY 1
"""

# Devices with at least 5% of all silver events and their activity profile.
BOT_TRAFFIC_FLAGS_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
tot AS (SELECT COUNT(*) AS n FROM e),
d AS (SELECT anonymous_id, COUNT(*) AS events, COUNT(DISTINCT event_date) AS active_days,
             COUNT(DISTINCT user_id) AS users, COUNT(*) FILTER (WHERE event_type = 'product_view') AS product_views,
             COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM e GROUP BY 1),
h AS (SELECT anonymous_id, MAX(c) AS peak_hour_events
      FROM (SELECT anonymous_id, date_trunc('hour', ts), COUNT(*) AS c FROM e GROUP BY 1, 2) GROUP BY 1)
SELECT d.anonymous_id, d.events, d.events / tot.n AS share, d.active_days, d.users, d.product_views, d.purchases,
       h.peak_hour_events
FROM d JOIN h USING (anonymous_id), tot
WHERE d.events >= 0.05 * tot.n
"""
