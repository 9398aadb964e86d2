"""Gold visit measures: sessions, their summaries, cart abandonment and navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.operators.ordered import previous_value, with_bucket
from brightlake.operators.sessions import BUCKET_SECONDS, sessionize
from brightlake.plans.silver import SILVER_EVENTS_SQL, silver_events
from brightlake.session import shared_root, stored


def sessionize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessionize(silver_events(spark, source_dir)).select(
        "event_id", "anonymous_id", "ts", "session_number", "session_start")


def _is_type(t: str):
    return F.col("event_type") == t


def session_summary(sessioned: DataFrame) -> DataFrame:
    """One row per (device, session): span, size, user, product views, carts, purchases, revenue, entry source.

    All measures are algebraic aggregates, so even a session holding a large
    share of the rows is combined map-side before the shuffle.
    """
    agg = sessioned.groupBy("anonymous_id", "session_number").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_type("product_view")).alias("product_views"),
        F.count_if(_is_type("add_to_cart")).alias("add_to_carts"),
        F.count_if(_is_type("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(_is_type("purchase"), F.coalesce("value", F.lit(0)))), F.lit(0)).alias("revenue"),
        F.min_by(F.col("utm_source"), F.struct("ts", "event_id")).alias("entry_source"),
        F.sum(F.when(_is_type("add_to_cart"), F.coalesce("value", F.lit(0)))).alias("_cart_value"),
    )
    return agg.select(
        "anonymous_id", "session_number", "user_id", "started_at", "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("duration_seconds"),
        F.col("events").cast("bigint"), F.col("product_views").cast("bigint"),
        F.col("add_to_carts").cast("bigint"), F.col("purchases").cast("bigint"),
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        (F.col("events") == 1).alias("bounced"), "entry_source", "_cart_value",
    )


SUMMARY_COLUMNS = [
    "anonymous_id", "session_number", "user_id", "started_at", "ended_at", "duration_seconds", "events",
    "product_views", "add_to_carts", "purchases", "revenue", "bounced", "entry_source",
]


def session_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary(sessionize(silver_events(spark, source_dir))).select(*SUMMARY_COLUMNS)


def cart_abandonment(summary: DataFrame) -> DataFrame:
    """Per start date: carted sessions, abandoned ones, their share and the cart value left."""
    carted = summary.filter(F.col("add_to_carts") > 0)
    abandoned = F.col("purchases") == 0
    return (carted.groupBy(F.to_date("started_at").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("carted_sessions"),
                 F.count_if(abandoned).alias("abandoned_sessions"),
                 F.coalesce(F.sum(F.when(abandoned, F.col("_cart_value"))), F.lit(0)).alias("abandoned_value"))
            .select("session_date", F.col("carted_sessions").cast("bigint"),
                    F.col("abandoned_sessions").cast("bigint"),
                    (F.col("abandoned_sessions") / F.col("carted_sessions")).alias("abandonment_rate"),
                    F.col("abandoned_value").cast("decimal(28,2)")))


def cart_abandonment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_abandonment(session_summary(sessionize(silver_events(spark, source_dir))))


def next_in_session(sessioned: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` = ``col`` of the next event in the same session (null for its last event).

    Runs as a previous-value scan in reverse order, bucketed like sessionize.
    """
    rev = (sessioned.withColumn("_rts", F.timestamp_micros(-F.unix_micros("ts")))
           .withColumn("_reid", -F.col("event_id"))
           .withColumn("_skey", F.concat_ws("#", F.col("anonymous_id"), F.col("session_number").cast("string"))))
    rev = with_bucket(rev, "_rts", BUCKET_SECONDS)
    return previous_value(rev, "_skey", ["_rts", "_reid"], col, out).drop("_rts", "_reid", "_skey", "_bucket")


def navigation_transitions(sessioned: DataFrame) -> DataFrame:
    """Counts and shares of each next event type within a session, 'exit' after the last."""
    t = next_in_session(sessioned, "event_type", "_next")
    pairs = (t.select(F.col("event_type").alias("from_type"), F.coalesce("_next", F.lit("exit")).alias("to_type"))
             .groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_type"))  # of a few rows, one for each pair of types
    return pairs.select("from_type", "to_type", F.col("transitions").cast("bigint"), (F.col("transitions") / total).alias("share"))


def navigation_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = stored(silver_events(spark, source_dir).select("anonymous_id", "ts", "event_id", "event_type"), "navigation")
    return navigation_transitions(sessionize(events))


def session_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start date: exact session count and approximate p50/p90/p99 of duration and size.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most 1/accuracy of the group, well inside 1%.
    """
    qs = [0.5, 0.9, 0.99]
    return (summary.groupBy(F.to_date("started_at").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.percentile_approx("duration_seconds", qs, accuracy).alias("_d"),
                 F.percentile_approx(F.col("events").cast("double"), qs, accuracy).alias("_e"))
            .select("session_date", F.col("sessions").cast("bigint"),
                    F.col("_d")[0].alias("duration_p50"), F.col("_d")[1].alias("duration_p90"),
                    F.col("_d")[2].alias("duration_p99"), F.col("_e")[0].alias("events_p50"),
                    F.col("_e")[1].alias("events_p90"), F.col("_e")[2].alias("events_p99")))


def approx_session_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_quantiles(session_summary(sessionize(silver_events(spark, source_dir))))


def product_flow_edges(sessioned: DataFrame) -> DataFrame:
    """Weighted product-to-product edges: consecutive product views of a session, A then B with A != B.

    The previous view is found per (session, hour bucket) with the carried
    summary of the ordered-scan operator, so one heavy device's sessions never
    sit in one task.
    """
    views = (sessioned.filter((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
             .select(F.concat_ws("#", "anonymous_id", F.col("session_number").cast("string")).alias("_visit"),
                     "ts", "event_id", "product_id"))
    views = previous_value(with_bucket(views, "ts", BUCKET_SECONDS), "_visit", ["ts", "event_id"],
                           "product_id", "_prev")
    return (views.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("product_id")))
            .groupBy(F.col("_prev").alias("src"), F.col("product_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def product_navigation_rank(events: DataFrame) -> DataFrame:
    """PageRank of viewed products over session navigation, with each product's incoming weight."""
    from brightlake.operators.pagerank import pagerank

    shared_root(events.sparkSession)
    edges = product_flow_edges(sessionize(events)).checkpoint()
    nodes = (events.filter((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
             .select(F.col("product_id").alias("node")).distinct().checkpoint())
    scores = pagerank(nodes, edges)
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_weight"))
    return (scores.join(incoming, "node", "left")
            .select(F.col("node").alias("product_id"), F.col("score").cast("double"),
                    F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")))


def product_navigation_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_navigation_rank(silver_events(spark, source_dir))


def campaign_conversion(sessioned: DataFrame) -> DataFrame:
    """Per entry source and campaign (the tags of a visit's first event): visits, buying visits, revenue.

    Visits are first reduced to one row each with algebraic aggregates, so a
    device with many visits is combined map-side.
    """
    buy = F.col("event_type") == "purchase"
    visits = sessioned.groupBy("anonymous_id", "session_number").agg(
        F.min_by(F.struct("utm_source", "utm_campaign"), F.struct("ts", "event_id")).alias("_entry"),
        F.count_if(buy).alias("_buys"),
        F.sum(F.when(buy, F.coalesce("value", F.lit(0)))).alias("_rev"))
    per = visits.groupBy(F.col("_entry.utm_source").alias("entry_source"),
                         F.col("_entry.utm_campaign").alias("entry_campaign")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("_buys") > 0).alias("buying_visits"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return per.select("entry_source", "entry_campaign", F.col("visits").cast("bigint"),
                      F.col("buying_visits").cast("bigint"), "revenue",
                      (F.col("buying_visits") / F.col("visits")).alias("conversion_rate"))


def campaign_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_conversion(sessionize(silver_events(spark, source_dir)))


# Visit numbers per device in SQL: a gap of more than 30 minutes opens a new visit.
SESSIONED_EVENTS_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS is_start
      FROM e WINDOW w AS (PARTITION BY anonymous_id ORDER BY ts, event_id)),
n AS (SELECT *, CAST(SUM(is_start) OVER (PARTITION BY anonymous_id ORDER BY ts, event_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)
                  AS session_number
      FROM g)
SELECT *, MIN(ts) OVER (PARTITION BY anonymous_id, session_number) AS session_start FROM n
"""

SESSIONIZE_SQL = ("SELECT event_id, anonymous_id, ts, session_number, session_start FROM ("
                  + SESSIONED_EVENTS_SQL + ")")

# One row per visit with its span, size and entry source.
SESSION_SUMMARY_SQL = """
SELECT anonymous_id, session_number, MIN(user_id) AS user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at,
       (epoch_us(MAX(ts)) - epoch_us(MIN(ts))) / 1e6 AS duration_seconds, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(COALESCE(SUM(COALESCE(value, 0)) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28, 2)) AS revenue,
       COUNT(*) = 1 AS bounced, arg_min(utm_source, (ts, event_id)) AS entry_source
FROM (""" + SESSIONED_EVENTS_SQL + """)
GROUP BY anonymous_id, session_number
"""

# Next-step counts between event types within visits, exits included.
NAVIGATION_TRANSITIONS_SQL = """
WITH t AS (SELECT event_type AS from_type,
                  COALESCE(lead(event_type) OVER (PARTITION BY anonymous_id, session_number ORDER BY ts, event_id),
                           'exit') AS to_type
           FROM (""" + SESSIONED_EVENTS_SQL + """))
SELECT from_type, to_type, COUNT(*) AS transitions,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_type) AS share
FROM t GROUP BY 1, 2
"""

# Visits, buying visits and revenue per entry source and campaign.
CAMPAIGN_CONVERSION_SQL = """
WITH v AS (SELECT anonymous_id, session_number, arg_min(utm_source, (ts, event_id)) AS entry_source,
                  arg_min(utm_campaign, (ts, event_id)) AS entry_campaign,
                  COUNT(*) FILTER (WHERE event_type = 'purchase') AS buys,
                  SUM(COALESCE(value, 0)) FILTER (WHERE event_type = 'purchase') AS rev
           FROM (""" + SESSIONED_EVENTS_SQL + """) GROUP BY 1, 2)
SELECT entry_source, entry_campaign, COUNT(*) AS visits, COUNT(*) FILTER (WHERE buys > 0) AS buying_visits,
       CAST(COALESCE(SUM(rev), 0) AS DECIMAL(28, 2)) AS revenue,
       (COUNT(*) FILTER (WHERE buys > 0)) / COUNT(*) AS conversion_rate
FROM v GROUP BY 1, 2
"""

# Carted and abandoned visits per start date and the cart value left behind.
CART_ABANDONMENT_SQL = """
WITH v AS (SELECT anonymous_id, session_number, CAST(MIN(ts) AS DATE) AS session_date,
                  COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
                  COUNT(*) FILTER (WHERE event_type = 'purchase') AS buys,
                  SUM(COALESCE(value, 0)) FILTER (WHERE event_type = 'add_to_cart') AS cart_value
           FROM (""" + SESSIONED_EVENTS_SQL + """) GROUP BY 1, 2)
SELECT session_date, COUNT(*) AS carted_sessions, COUNT(*) FILTER (WHERE buys = 0) AS abandoned_sessions,
       (COUNT(*) FILTER (WHERE buys = 0)) / COUNT(*) AS abandonment_rate,
       CAST(COALESCE(SUM(cart_value) FILTER (WHERE buys = 0), 0) AS DECIMAL(28, 2)) AS abandoned_value
FROM v WHERE carts > 0 GROUP BY 1
"""
