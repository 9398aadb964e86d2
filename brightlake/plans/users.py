"""Gold user activity: rolling actives, cohorts, first purchase and campaign attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.operators.ordered import running_last, with_bucket
from brightlake.plans.silver import SILVER_EVENTS_SQL, silver_events
from brightlake.session import stored


def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) of events with a user."""
    return events.filter(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct()


def active_in_window(days: DataFrame, length: int) -> DataFrame:
    """Per date, users with an active day in the trailing ``length`` days.

    Each user's active days become covering intervals ``[day, day + length - 1]``;
    overlapping ones are merged per user, and a sweep over +1/-1 changes per
    date counts users without ever expanding a user-day into ``length`` rows.
    """
    w = Window.partitionBy("user_id").orderBy("event_date")
    runs = (days.withColumn("_prev", F.lag("event_date").over(w))
            .withColumn("_new", (F.col("_prev").isNull() | (F.datediff("event_date", "_prev") > length)).cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("user_id", "_run")
            .agg(F.min("event_date").alias("_from"), F.max("event_date").alias("_to")))
    changes = (runs.select(F.col("_from").alias("day"), F.lit(1).alias("_d"))
               .unionByName(runs.select(F.date_add("_to", length).alias("day"), F.lit(-1).alias("_d")))
               .groupBy("day").agg(F.sum("_d").alias("_delta")))
    return changes


def active_users_rolling(events: DataFrame) -> DataFrame:
    """DAU, WAU (7 days), MAU (28 days) and stickiness for every date from first to last."""
    days = user_days(events)
    span = days.agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    out = calendar
    for name, length in (("dau", 1), ("wau", 7), ("mau", 28)):
        changes = active_in_window(days, length).withColumnRenamed("_delta", f"_{name}")
        out = out.join(changes, "day", "left")
    # the calendar is one row per date of the data: a single ordered pass is small
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name in ("dau", "wau", "mau"):
        out = out.withColumn(name, F.coalesce(F.sum(F.coalesce(F.col(f"_{name}"), F.lit(0))).over(w), F.lit(0)).cast("bigint"))
    return out.select("day", "dau", "wau", "mau",
                      F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")).alias("stickiness"))


def active_users_rolling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_users_rolling(silver_events(spark, source_dir))


def first_days(days: DataFrame) -> DataFrame:
    return days.groupBy("user_id").agg(F.min("event_date").alias("first_date"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly cohorts by first active date (week starting Monday) and their return rates."""
    days = user_days(events)
    firsts = first_days(days).withColumn("cohort_week", F.to_date(F.date_trunc("week", "first_date")))
    sizes = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (days.join(firsts, "user_id")
              .withColumn("week_number", F.floor(F.datediff("event_date", "cohort_week") / 7).cast("int"))
              .select("cohort_week", "week_number", "user_id").distinct()
              .groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_number", F.col("cohort_size").cast("bigint"),
                    F.col("active_users").cast("bigint"),
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_cohorts(silver_events(spark, source_dir))


def new_vs_returning(events: DataFrame) -> DataFrame:
    """Per date: active users, those first seen that date, and the rest."""
    days = user_days(events)
    firsts = first_days(days)
    return (days.join(firsts, "user_id")
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"))
            .select("event_date", F.col("active_users").cast("bigint"), F.col("new_users").cast("bigint"),
                    (F.col("active_users") - F.col("new_users")).cast("bigint").alias("returning_users")))


def new_vs_returning_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning(silver_events(spark, source_dir))


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Per buying user: first seen, first purchase, hours between and events before buying.

    Events are counted by user and hour first, so a busy user is spread over
    many tasks and only a row for each hour is put in order.
    """
    hour = Window.partitionBy("user_id", "_hour")
    e = (events.filter(F.col("user_id").isNotNull())
         .select("user_id", "ts", F.date_trunc("hour", "ts").alias("_hour"),
                 F.when(F.col("event_type") == "purchase", F.col("ts")).alias("_buy"))
         .withColumn("_buy", F.min("_buy").over(hour)))
    hours = e.groupBy("user_id", "_hour").agg(
        F.min("ts").alias("_seen"), F.min("_buy").alias("_buy"), F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("ts") < F.col("_buy")).alias("_before"))
    earlier = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.col("_before")
    users = hours.withColumn("_before", before).groupBy("user_id").agg(
        F.min("_seen").alias("first_seen"), F.min("_buy").alias("first_purchase"),
        F.min_by("_before", "_buy").alias("events_before"))
    return (users.filter(F.col("first_purchase").isNotNull())
            .select("user_id", "first_seen", "first_purchase",
                    ((F.unix_micros("first_purchase") - F.unix_micros("first_seen")) / 3.6e9).alias("hours"),
                    F.col("events_before").cast("bigint")))


def time_to_first_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_to_first_purchase(silver_events(spark, source_dir))


def first_touch_channel(events: DataFrame) -> DataFrame:
    """Per user, the source and campaign of their earliest tagged event (ts, then event_id)."""
    tagged = events.filter(F.col("user_id").isNotNull() & F.col("utm_source").isNotNull())
    first = tagged.groupBy("user_id").agg(
        F.min_by(F.struct("utm_source", "utm_campaign", "ts"), F.struct("ts", "event_id")).alias("_f"))
    return first.select("user_id", F.col("_f.utm_source").alias("first_source"),
                        F.col("_f.utm_campaign").alias("first_campaign"), F.col("_f.ts").alias("first_touch_at"))


def first_touch_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_touch_channel(silver_events(spark, source_dir))


LOOKBACK_DAYS = 7


def last_touch_attribution(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Credit each purchase to the device's latest campaign touch in the last ``lookback_days``.

    An as-of join done as one ordered scan per device over touches and
    purchases together (no pairs are formed): touches sort before purchases
    at the same instant, and higher event_ids come later, so the last touch
    seen is the one to credit.  The scan is bucketed by day to spread busy
    devices.
    """
    touch = F.col("utm_source").isNotNull()
    purchase = F.col("event_type") == "purchase"
    rows = (events.filter(touch | purchase)
            .select("anonymous_id", "ts", "event_id", "user_id", "value", "utm_source", "utm_campaign",
                    purchase.alias("_is_purchase"), touch.alias("_is_touch")))
    # a tagged purchase is both a touch and a purchase: split into two rows, touch first
    touches = rows.filter("_is_touch").withColumn("_side", F.lit(0))
    buys = rows.filter("_is_purchase").withColumn("_side", F.lit(1))
    both = touches.unionByName(buys).withColumn(
        "_touch", F.when(F.col("_side") == 0, F.struct("ts", "utm_source", "utm_campaign")))
    both = with_bucket(both, "ts", 86400)
    scanned = running_last(both, "anonymous_id", ["ts", "_side", "event_id"], "_touch", "_last")
    credited = (scanned.filter(F.col("_side") == 1)
                .withColumn("_ok", F.col("_last.ts") >= F.col("ts") - F.expr(f"INTERVAL {lookback_days} DAYS"))
                .select(F.when(F.col("_ok"), F.col("_last.utm_source")).alias("utm_source"),
                        F.when(F.col("_ok"), F.col("_last.utm_campaign")).alias("utm_campaign"),
                        "user_id", "value", "event_id"))
    return credited.groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    ).select("utm_source", "utm_campaign", F.col("purchases").cast("bigint"), "revenue",
             F.col("buyers").cast("bigint"))


def last_touch_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["anonymous_id", "ts", "event_id", "event_type", "user_id", "value", "utm_source", "utm_campaign"]
    return last_touch_attribution(stored(silver_events(spark, source_dir).select(*columns), "attribution"))


# Per day: active users, first-time users and returning users.
NEW_VS_RETURNING_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """ ),
u AS (SELECT DISTINCT user_id, event_date FROM e WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(event_date) AS first_date FROM u GROUP BY 1)
SELECT u.event_date, COUNT(*) AS active_users, COUNT(*) FILTER (WHERE f.first_date = u.event_date) AS new_users,
       COUNT(*) FILTER (WHERE f.first_date < u.event_date) AS returning_users
FROM u JOIN f USING (user_id) GROUP BY 1
"""

_USER_DAYS_SQL = ("SELECT DISTINCT user_id, event_date FROM (" + SILVER_EVENTS_SQL + ") WHERE user_id IS NOT NULL")

# Daily, weekly and 28-day active users for every date of the data.
ACTIVE_USERS_ROLLING_SQL = """
WITH u AS (""" + _USER_DAYS_SQL + """),
cal AS (SELECT CAST(d AS DATE) AS day
        FROM (SELECT unnest(generate_series(MIN(event_date), MAX(event_date), INTERVAL 1 DAY)) AS d FROM u))
SELECT cal.day,
       COUNT(DISTINCT u.user_id) FILTER (WHERE u.event_date = cal.day) AS dau,
       COUNT(DISTINCT u.user_id) FILTER (WHERE u.event_date > cal.day - 7) AS wau,
       COUNT(DISTINCT u.user_id) AS mau,
       CASE WHEN COUNT(DISTINCT u.user_id) > 0
            THEN (COUNT(DISTINCT u.user_id) FILTER (WHERE u.event_date = cal.day)) / COUNT(DISTINCT u.user_id)
       END AS stickiness
FROM cal LEFT JOIN u ON u.event_date BETWEEN cal.day - 27 AND cal.day
GROUP BY cal.day
"""

# Weekly cohorts by first active date and how many return in each later week.
RETENTION_COHORTS_SQL = """
WITH u AS (""" + _USER_DAYS_SQL + """),
f AS (SELECT user_id, MIN(event_date) AS first_date, CAST(date_trunc('week', MIN(event_date)) AS DATE) AS cohort_week
      FROM u GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort_week, CAST(floor((u.event_date - f.cohort_week) / 7) AS INTEGER) AS week_number,
             COUNT(DISTINCT u.user_id) AS active_users
      FROM u JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_number, s.cohort_size, a.active_users, a.active_users / s.cohort_size AS retention
FROM a JOIN sizes s USING (cohort_week)
"""

# First sighting and first purchase of every buying user.
TIME_TO_FIRST_PURCHASE_SQL = """
WITH e AS (SELECT * FROM (""" + SILVER_EVENTS_SQL + """) WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(ts) AS first_seen, MIN(ts) FILTER (WHERE event_type = 'purchase') AS first_purchase
      FROM e GROUP BY 1 HAVING MIN(ts) FILTER (WHERE event_type = 'purchase') IS NOT NULL)
SELECT f.user_id, f.first_seen, f.first_purchase,
       (epoch_us(f.first_purchase) - epoch_us(f.first_seen)) / 3.6e9 AS hours,
       (SELECT COUNT(*) FROM e WHERE e.user_id = f.user_id AND e.ts < f.first_purchase) AS events_before
FROM f
"""

# Each user's earliest tagged event.
FIRST_TOUCH_CHANNEL_SQL = """
SELECT user_id, arg_min(utm_source, (ts, event_id)) AS first_source, arg_min(utm_campaign, (ts, event_id))
         AS first_campaign, MIN(ts) AS first_touch_at
FROM (""" + SILVER_EVENTS_SQL + """)
WHERE user_id IS NOT NULL AND utm_source IS NOT NULL
GROUP BY user_id
"""

# Purchases credited to the device's latest campaign touch within seven days.
LAST_TOUCH_ATTRIBUTION_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
t AS (SELECT anonymous_id, ts, event_id, utm_source, utm_campaign FROM e WHERE utm_source IS NOT NULL),
m AS (SELECT p.user_id, p.value,
             (SELECT {'s': t.utm_source, 'c': t.utm_campaign} FROM t
              WHERE t.anonymous_id = p.anonymous_id AND t.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts
              ORDER BY t.ts DESC, t.event_id DESC LIMIT 1) AS touch
      FROM e p WHERE p.event_type = 'purchase')
SELECT touch.s AS utm_source, touch.c AS utm_campaign, COUNT(*) AS purchases,
       CAST(COALESCE(SUM(COALESCE(value, 0)), 0) AS DECIMAL(28, 2)) AS revenue, COUNT(DISTINCT user_id) AS buyers
FROM m GROUP BY 1, 2
"""
