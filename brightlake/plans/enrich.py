"""Silver events enriched with the shopper's segment and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.text import clean_code
from brightlake.operators.enrich import enrich
from brightlake.plans.silver import SILVER_EVENTS_SQL, silver_events
from brightlake.session import read_source

ENRICHED_COLUMNS = [
    "event_id", "ts", "event_date", "user_id", "anonymous_id", "event_type", "value",
    "segment", "country_code", "country_name", "region", "matched",
]


def shopper_geo(shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per shopper: segment, cleaned country code and, when listed, its name and region."""
    geo = countries.select(clean_code(F.col("country_code")).alias("country_code"), "country_name", "region")
    s = shoppers.select("user_id", "segment", clean_code(F.col("country_code")).alias("country_code"))
    return s.join(geo, "country_code", "left")


def enrich_clicks(events: DataFrame, shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """Every event once, with shopper columns where its user_id is a known shopper."""
    dim = shopper_geo(shoppers, countries)
    joined = enrich(events, dim, "user_id", ["segment", "country_code", "country_name", "region"], spread_by="event_id")
    return joined.select(*ENRICHED_COLUMNS)


def click_enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_clicks(silver_events(spark, source_dir), read_source(spark, source_dir, "shoppers"),
                         read_source(spark, source_dir, "countries"))


# Silver events with the shopper's segment and geography, stated in SQL.
CLICK_ENRICH_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
s AS (SELECT user_id, segment, CASE WHEN upper(trim(country_code)) <> '' THEN upper(trim(country_code)) END AS code
      FROM shoppers)
SELECT e.event_id, e.ts, e.event_date, e.user_id, e.anonymous_id, e.event_type, e.value, s.segment,
       s.code AS country_code, c.country_name, c.region, s.user_id IS NOT NULL AS matched
FROM e LEFT JOIN s ON s.user_id = e.user_id
LEFT JOIN countries c ON upper(trim(c.country_code)) = s.code
"""

# Daily traffic and revenue per enriched country code.
DAILY_KPIS_BY_COUNTRY_SQL = """
WITH e AS (""" + CLICK_ENRICH_SQL + """)
SELECT event_date, country_code, COUNT(*) AS events, COUNT(DISTINCT anonymous_id) AS active_devices,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CAST(COALESCE(SUM(COALESCE(value, 0)) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(28, 2)) AS revenue
FROM e GROUP BY 1, 2
"""
