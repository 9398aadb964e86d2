"""Silver clickstream: bronze messages parsed, validated and deduplicated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from brightlake.lake import Lake, read_table, run_lake, write_table
from brightlake.operators.dedup import rank_deliveries
from brightlake.operators.parse import PARSED_COLUMNS, parse_clicks
from brightlake.operators.validate import click_rules, with_reasons
from brightlake.sources.topic import read_messages, to_bronze

VALIDATED_COLUMNS = [
    "topic_partition", "topic_offset", "enqueued_at", "event_id", "event_type", "ts", "user_id",
    "anonymous_id", "value", "valid", "reasons",
]


@dataclass
class SilverClicks:
    """The outputs of one silver run over a bronze table."""

    events: DataFrame
    quarantine: DataFrame
    valid: DataFrame


def checked_clicks(bronze: DataFrame) -> DataFrame:
    """Every bronze message parsed, with ``valid`` and the ``reasons`` why not."""
    return with_reasons(parse_clicks(bronze), click_rules())


def build_silver(bronze: DataFrame) -> SilverClicks:
    """Parse every bronze message, split valid from quarantined, drop redeliveries."""
    return split_deliveries(checked_clicks(bronze))


def split_deliveries(checked: DataFrame) -> SilverClicks:
    """Checked messages as first deliveries of valid events, quarantined messages and all valid deliveries."""
    ranked = rank_deliveries(checked)
    events = ranked.filter(F.col("valid") & (F.col("delivery_rank") == 1)).select(*PARSED_COLUMNS)
    quarantine = ranked.filter(~F.col("valid")).select(*VALIDATED_COLUMNS)
    return SilverClicks(events=events, quarantine=quarantine,
                        valid=ranked.filter(F.col("valid")).select(*PARSED_COLUMNS))


def write_silver(lake: Lake, bronze: DataFrame) -> None:
    """Write ``silver.click_events`` (by event_date) and ``silver.click_quarantine`` from all of ``bronze``.

    Bodies are parsed once; both tables come from the stored outcome.  Every
    message must end up as an event, in quarantine or as a redelivery of an
    event: a RuntimeError tells if the counts differ.  A rerun writes the same
    tables.
    """
    checked = checked_clicks(bronze).persist(StorageLevel.DISK_ONLY)
    try:
        silver = split_deliveries(checked)
        write_table(lake, silver.quarantine, "silver", "click_quarantine")
        write_table(lake, silver.events.repartitionByRange("event_date", "event_id"), "silver", "click_events",
                    partition_by=["event_date"])
        dropped = checked.filter("valid").agg(F.count(F.lit(1)) - F.count_distinct("event_id")).first()[0]
    finally:
        checked.unpersist()
    landed = bronze.count()
    events, bad = (read_table(lake, "silver", t).count() for t in ("click_events", "click_quarantine"))
    if landed != events + bad + dropped:
        raise RuntimeError(f"{landed} bronze messages became {events} events, {bad} quarantined and {dropped} redeliveries")


def bronze_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed topic as bronze rows."""
    return to_bronze(read_messages(spark, source_dir))


def silver_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver events built from the landed topic."""
    return build_silver(bronze_clicks(spark, source_dir)).events


def click_parse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_clicks(bronze_clicks(spark, source_dir)).select(*PARSED_COLUMNS)


def click_validate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every checked message, the invalid ones in a quarantine table as well."""
    lake = run_lake(spark, "validate")
    write_table(lake, checked_clicks(bronze_clicks(spark, source_dir)), "silver", "click_checked")
    checked = read_table(lake, "silver", "click_checked").select(*VALIDATED_COLUMNS)
    write_table(lake, checked.filter("NOT valid"), "silver", "click_quarantine")
    return checked


def click_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_events(spark, source_dir)


def silver_click_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the silver tables of the landed topic and read the events back."""
    lake = run_lake(spark, "silver")
    write_silver(lake, bronze_clicks(spark, source_dir))
    return read_table(lake, "silver", "click_events").select(*PARSED_COLUMNS)


# The typed clickstream stated in SQL over the landed topic: one row per message, fields of the wrong JSON kind null.
CLICK_PARSE_SQL = r"""
WITH m AS (
  SELECT "partition" AS topic_partition, "offset" AS topic_offset, "timestamp" AS enqueued_at,
         try(decode(value)) AS txt
  FROM click_messages
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS b FROM m
), f AS (
  SELECT topic_partition, topic_offset, enqueued_at, b IS NOT NULL AS body_ok, b,
         json_type(b, '$.ts') AS ts_kind, json_extract_string(b, '$.ts') AS ts_text,
         json_type(b, '$.user_id') AS uid_kind, json_extract_string(b, '$.user_id') AS uid_text,
         json_type(b, '$.value') AS val_kind, json_extract_string(b, '$.value') AS val_text
  FROM j
)
SELECT topic_partition, topic_offset, enqueued_at, body_ok,
       CASE WHEN json_type(b, '$.event_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(b, '$.event_id') AS BIGINT) END AS event_id,
       CASE WHEN json_type(b, '$.event_type') = 'VARCHAR' AND lower(trim(json_extract_string(b, '$.event_type'))) <> ''
            THEN lower(trim(json_extract_string(b, '$.event_type'))) END AS event_type,
       CASE WHEN ts_kind = 'VARCHAR'
                 AND regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
            THEN TRY_CAST(ts_text AS TIMESTAMPTZ)
            WHEN ts_kind IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(ts_text AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN CAST(epoch_ms(TRY_CAST(ts_text AS BIGINT)) AS TIMESTAMPTZ) END AS ts,
       CASE WHEN uid_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(uid_text AS BIGINT)
            WHEN uid_kind = 'VARCHAR' AND regexp_matches(uid_text, '^[0-9]+$') THEN TRY_CAST(uid_text AS BIGINT)
       END AS user_id,
       CASE WHEN json_type(b, '$.anonymous_id') = 'VARCHAR' THEN json_extract_string(b, '$.anonymous_id') END
         AS anonymous_id,
       CASE WHEN json_type(b, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(b, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(b, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(b, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN val_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(val_text AS DECIMAL(18, 2))
            WHEN val_kind = 'VARCHAR' THEN TRY_CAST(trim(val_text) AS DECIMAL(18, 2)) END AS value,
       CASE WHEN json_type(b, '$.order_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(b, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(b, '$.search_query') = 'VARCHAR' THEN json_extract_string(b, '$.search_query') END
         AS search_query,
       CASE WHEN json_type(b, '$.utm.source') = 'VARCHAR' THEN json_extract_string(b, '$.utm.source') END
         AS utm_source,
       CASE WHEN json_type(b, '$.utm.campaign') = 'VARCHAR' THEN json_extract_string(b, '$.utm.campaign') END
         AS utm_campaign,
       CASE WHEN json_type(b, '$.device.type') = 'VARCHAR' THEN json_extract_string(b, '$.device.type') END
         AS device_type,
       CASE WHEN json_type(b, '$.device.app_version') = 'VARCHAR'
            THEN json_extract_string(b, '$.device.app_version') END AS app_version
FROM f
"""

_CLICK_PARSED_SQL = "SELECT *, CAST(ts AS DATE) AS event_date FROM (" + CLICK_PARSE_SQL + ")"

# Every parsed message with the rules it breaks.
CLICK_CHECKED_SQL = """
SELECT *, len(reasons) = 0 AS valid FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN NOT coalesce(body_ok, false) THEN 'well_formed' END,
      CASE WHEN event_id IS NULL THEN 'has_id' END,
      CASE WHEN ts IS NULL THEN 'has_ts' END,
      CASE WHEN anonymous_id IS NULL THEN 'has_device' END,
      CASE WHEN NOT coalesce(event_type IN ('page_view', 'search', 'product_view', 'add_to_cart', 'remove_from_cart',
                                            'checkout_start', 'purchase', 'login', 'signup', 'error'), false)
           THEN 'known_type' END,
      CASE WHEN NOT coalesce(value IS NULL OR value >= 0, false) THEN 'non_negative_value' END
  ], lambda r: r IS NOT NULL)) AS reasons
  FROM (""" + _CLICK_PARSED_SQL + """)
)
"""

CLICK_PARSE_RESULT_SQL = "SELECT " + ", ".join(PARSED_COLUMNS) + " FROM (" + _CLICK_PARSED_SQL + ")"
CLICK_VALIDATE_SQL = "SELECT " + ", ".join(VALIDATED_COLUMNS) + " FROM (" + CLICK_CHECKED_SQL + ")"

# Silver events: the first delivery of each valid event.
SILVER_EVENTS_SQL = ("SELECT " + ", ".join(PARSED_COLUMNS) + " FROM (" + CLICK_CHECKED_SQL + ") WHERE valid "
                     "QUALIFY row_number() OVER (PARTITION BY event_id "
                     "ORDER BY enqueued_at, topic_partition, topic_offset) = 1")
