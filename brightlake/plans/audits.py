"""Audits of the clickstream path: lateness, redeliveries, quarantine, payload drift, lost rows, orphans.

Each report reduces the parsed topic with one aggregation.  Conditions are
counted inside the aggregation (``count_if``) rather than applied as filters
on parsed columns: Spark pushes such filters below the projection that
parses the body, which would parse each body once more per condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.json_kinds import json_kind, with_json_object
from brightlake.lake import read_table, run_lake, write_table
from brightlake.operators.parse import parse_clicks
from brightlake.operators.validate import click_rules, with_reasons
from brightlake.plans.orders import order_latest
from brightlake.plans.refunds import refund_clean
from brightlake.plans.silver import CLICK_CHECKED_SQL, bronze_clicks, checked_clicks, silver_events, write_silver
from brightlake.session import read_source, stored


def _checked(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_reasons(parse_clicks(bronze_clicks(spark, source_dir)), click_rules())


def late_arrival_profile(checked: DataFrame) -> DataFrame:
    """Per enqueue date: valid deliveries, how many were late past 10 minutes, 1 hour, 1 day, or ahead."""
    lateness = (F.unix_micros("enqueued_at") - F.unix_micros("ts")) / F.lit(1e6)
    rows = checked.select(F.to_date("enqueued_at").alias("enqueue_date"), "valid", lateness.alias("_late"))
    valid = F.col("valid")
    daily = rows.groupBy("enqueue_date").agg(
        F.count_if(valid).alias("messages"),
        F.count_if(valid & (F.col("_late") > 600)).alias("late_10m"),
        F.count_if(valid & (F.col("_late") > 3600)).alias("late_1h"),
        F.count_if(valid & (F.col("_late") > 86400)).alias("late_1d"),
        F.count_if(valid & (F.col("_late") < 0)).alias("ahead"),
        F.max(F.when(valid, F.col("_late"))).alias("max_lateness_seconds"))
    return (daily.filter(F.col("messages") > 0)
            .select("enqueue_date", *[F.col(c).cast("bigint") for c in
                                      ["messages", "late_10m", "late_1h", "late_1d", "ahead"]],
                    F.col("max_lateness_seconds").cast("double"),
                    (F.col("late_10m") / F.col("messages")).alias("share_late_10m")))


def late_arrival_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_profile(_checked(spark, source_dir))


def redelivery_report(parsed: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, distinct events, redeliveries and the longest redelivery delay.

    Deliveries are first reduced per (partition, event_id); a redelivery stays
    in its partition, so this is exact.  Rows without an event_id form one
    group per partition that the second step ignores.
    """
    per_event = parsed.groupBy("topic_partition", "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        ((F.unix_micros(F.max("enqueued_at")) - F.unix_micros(F.min("enqueued_at"))) / F.lit(1e6)).alias("_span"))
    has_id = F.col("event_id").isNotNull()
    out = per_event.groupBy("topic_partition").agg(
        F.sum(F.when(has_id, F.col("_n"))).alias("deliveries"),
        F.count_if(has_id).alias("events"),
        F.max(F.when(has_id & (F.col("_n") > 1), F.col("_span"))).alias("max_redelivery_delay_seconds"))
    return (out.filter(F.col("deliveries").isNotNull())
            .select(F.col("topic_partition").cast("int"), F.col("deliveries").cast("bigint"),
                    F.col("events").cast("bigint"), (F.col("deliveries") - F.col("events")).cast("bigint")
                    .alias("redeliveries"), F.col("max_redelivery_delay_seconds").cast("double")))


def redelivery_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return redelivery_report(parse_clicks(bronze_clicks(spark, source_dir)))


def quarantine_summary(checked: DataFrame) -> DataFrame:
    """Per enqueue date and broken rule (and 'any'): quarantined messages.

    Valid rows explode into nothing, so no filter is needed.
    """
    reasons = F.when(~F.col("valid"), F.concat(F.col("reasons"), F.array(F.lit("any"))))
    return (checked.select(F.to_date("enqueued_at").alias("enqueue_date"), F.explode(reasons).alias("reason"))
            .groupBy("enqueue_date", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def quarantine_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_summary(_checked(spark, source_dir))


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Per app version, top-level field and JSON kind: how many bodies carry that field with that kind.

    Each body is parsed once to a VARIANT and once to a map of raw field
    texts (which tells ``1`` from ``1.0``); its top-level fields are exploded
    with a lateral join, and the counts are combined map-side.
    """
    spark = bronze.sparkSession
    text = F.col("raw").cast("string")
    texts = bronze.select(F.when(F.is_valid_utf8(text), text).alias("_text"))
    body = (with_json_object(texts, F.col("_text"), "_v")
            .withColumn("_raw", F.when(F.col("_v").isNotNull(), F.from_json("_text", "map<string,string>")))
            .withColumn("app_version", F.try_variant_get("_v", "$.device.app_version", "string"))
            .withColumn("app_version", F.when(
                F.schema_of_variant(F.try_variant_get("_v", "$.device.app_version", "variant")) == "STRING",
                F.col("app_version"))))
    fields = body.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    kinds = fields.select("app_version", F.col("key").alias("field"),
                          json_kind(F.schema_of_variant("value"), F.element_at("_raw", F.col("key"))).alias("kind"))
    return kinds.groupBy("app_version", "field", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))


def schema_drift_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_drift(bronze_clicks(spark, source_dir))


def reconcile(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Bronze positions against silver plus quarantine positions, as multisets, in one row.

    Both sides are counted per (partition, offset) and full-outer joined, so
    a position is compared once however often it occurs.  Only positions that
    the sides hold unequally often are stored; all other bronze rows are matched.
    ``duplicates_dropped`` counts missing positions whose valid event id sits in
    silver elsewhere; only the messages at missing positions are parsed for it.
    """
    key = ["topic_partition", "topic_offset"]
    src = bronze.groupBy(*key).agg(F.count(F.lit(1)).alias("_s"))
    tgt = silver.select(*key).unionByName(quarantine.select(*key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_t"))
    both = src.join(tgt, key, "full").fillna(0, ["_s", "_t"])
    uneven = stored(both.filter(F.col("_s") != F.col("_t")), "reconcile-uneven")
    kept = silver.select("event_id", F.col("topic_partition").alias("_sp"), F.col("topic_offset").alias("_so"))
    missing = uneven.filter(F.col("_s") > F.col("_t")).select(*key)
    checked = checked_clicks(bronze.join(missing, key, "left_semi")).select(*key, "event_id", "valid")
    valid = stored(checked, "reconcile-missing").filter("valid")
    redelivered = (valid.select(*key, "event_id").dropDuplicates(key)
                   .join(kept, "event_id")
                   .filter((F.col("_sp") != F.col("topic_partition")) | (F.col("_so") != F.col("topic_offset")))
                   .select(*key).distinct().withColumn("_dup", F.lit(True)))
    short = F.greatest(F.col("_s") - F.col("_t"), F.lit(0))
    bronze_rows = F.lit(bronze.count())
    totals = uneven.join(redelivered, key, "left").agg(
        bronze_rows.alias("bronze_rows"), (bronze_rows - F.coalesce(F.sum(short), F.lit(0))).alias("matched"),
        F.sum(short).alias("missing"),
        F.sum(F.greatest(F.col("_t") - F.col("_s"), F.lit(0))).alias("unexpected"),
        F.sum(F.when(F.col("_dup"), short)).alias("duplicates_dropped"))
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["bronze_rows", "matched", "missing", "unexpected", "duplicates_dropped"]])


def layer_reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write bronze, silver and quarantine once and compare the stored tables."""
    lake = run_lake(spark, "reconcile")
    write_table(lake, bronze_clicks(spark, source_dir), "bronze", "click_events")
    bronze = read_table(lake, "bronze", "click_events")
    write_silver(lake, bronze)
    return reconcile(bronze, read_table(lake, "silver", "click_events"), read_table(lake, "silver", "click_quarantine"))


def orphan_references(events: DataFrame, latest: DataFrame, refunds: DataFrame, shoppers: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Six referential checks, one row each: offending rows and distinct offending ids.

    Each check is a left anti join of the referencing ids against the
    distinct referenced keys; all six rows appear even when clean.
    """
    users = shoppers.select(F.col("user_id").alias("_id")).distinct()
    prods = products.select(F.col("product_id").alias("_id")).distinct()
    order_ids = latest.select(F.col("order_id").alias("_id")).distinct()

    def check(source: str, reference: str, ids: DataFrame, keys: DataFrame | None,
              non_null: bool = True) -> DataFrame:
        if non_null:
            ids = ids.filter(F.col("_id").isNotNull())
        bad = ids.join(keys, "_id", "left_anti") if keys is not None else ids
        return bad.agg(F.lit(source).alias("source"), F.lit(reference).alias("reference"),
                       F.count(F.lit(1)).cast("bigint").alias("rows"),
                       F.count_distinct("_id").cast("bigint").alias("distinct_ids"))

    lines = latest.select(F.explode("lines").alias("l")).select(F.col("l.product_id").alias("_id"))
    checks = [
        check("events", "user_id", events.select(F.col("user_id").alias("_id")), users),
        check("events", "product_id", events.select(F.col("product_id").alias("_id")), prods),
        check("events", "order_id", events.select(F.col("order_id").alias("_id")), order_ids),
        check("orders", "user_id", latest.select(F.col("user_id").alias("_id")), users),
        check("orders", "product_id", lines, prods, non_null=False),
        check("refunds", "order_id",
              refunds.filter(~F.col("order_known")).select(F.col("order_id").alias("_id")), None, non_null=False),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references(stored(silver_events(spark, source_dir).select("user_id", "product_id", "order_id"), "references"),
                             order_latest(read_source(spark, source_dir, "shop_orders")),
                             refund_clean(spark, source_dir),
                             read_source(spark, source_dir, "shoppers"), read_source(spark, source_dir, "products"))



# Per enqueue date: valid deliveries and how late they arrived.
LATE_ARRIVAL_PROFILE_SQL = """
WITH c AS (""" + CLICK_CHECKED_SQL + """),
v AS (SELECT CAST(enqueued_at AS DATE) AS enqueue_date,
             (epoch_us(enqueued_at) - epoch_us(ts)) / 1e6 AS late FROM c WHERE valid)
SELECT enqueue_date, COUNT(*) AS messages, COUNT(*) FILTER (WHERE late > 600) AS late_10m,
       COUNT(*) FILTER (WHERE late > 3600) AS late_1h, COUNT(*) FILTER (WHERE late > 86400) AS late_1d,
       COUNT(*) FILTER (WHERE late < 0) AS ahead, CAST(MAX(late) AS DOUBLE) AS max_lateness_seconds,
       (COUNT(*) FILTER (WHERE late > 600)) / COUNT(*) AS share_late_10m
FROM v GROUP BY 1
"""

# Per topic partition: deliveries, events and redeliveries of parsed messages with an event id.
REDELIVERY_REPORT_SQL = """
WITH p AS (""" + CLICK_CHECKED_SQL + """),
e AS (SELECT topic_partition, event_id, COUNT(*) AS n,
             (epoch_us(MAX(enqueued_at)) - epoch_us(MIN(enqueued_at))) / 1e6 AS span
      FROM p WHERE event_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(topic_partition AS INTEGER) AS topic_partition, CAST(SUM(n) AS BIGINT) AS deliveries,
       COUNT(*) AS events, CAST(SUM(n) - COUNT(*) AS BIGINT) AS redeliveries,
       CAST(MAX(span) FILTER (WHERE n > 1) AS DOUBLE) AS max_redelivery_delay_seconds
FROM e GROUP BY 1
"""

# Quarantined messages per enqueue date and broken rule, and once each under 'any'.
QUARANTINE_SUMMARY_SQL = """
WITH q AS (SELECT CAST(enqueued_at AS DATE) AS enqueue_date, reasons FROM (""" + CLICK_CHECKED_SQL + """)
           WHERE NOT valid)
SELECT enqueue_date, reason, COUNT(*) AS rows FROM (
  SELECT enqueue_date, unnest(reasons) AS reason FROM q
  UNION ALL
  SELECT enqueue_date, 'any' FROM q
) GROUP BY 1, 2
"""
