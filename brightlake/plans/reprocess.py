"""Quarantined clickstream messages brought into silver after new event types were approved.

The move touches three tables, and no step spans two of them.  Events are
added to silver first and leave quarantine last, so a run that breaks off
loses none.  Each step can be repeated: events that silver holds already are
not added again, and gold dates are computed anew from silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.lake import Lake, read_table, swap_table, write_table
from brightlake.operators.dedup import first_delivery
from brightlake.operators.parse import PARSED_COLUMNS, parse_clicks
from brightlake.operators.validate import EVENT_TYPES, click_rules, with_reasons
from brightlake.plans.lakehouse import fresh_lake, load_lake, replace_dates
from brightlake.plans.traffic import daily_kpis
from brightlake.session import shared_root
from brightlake.sources.topic import read_messages

#: Event types that producers introduced before silver accepted them.
NEW_TYPES = ("hover", "scroll_depth")
POSITION = ["topic_partition", "topic_offset"]


def repairable_clicks(lake: Lake, new_types: Sequence[str]) -> DataFrame:
    """Quarantined messages whose only fault is an event type of ``new_types``, parsed from bronze.

    Quarantine keeps only some fields of a message; the others come from its
    body, of which only the days with such messages are read.
    """
    held = (read_table(lake, "silver", "click_quarantine")
            .filter((F.col("reasons") == F.array(F.lit("known_type"))) & F.col("event_type").isin(*new_types)))
    days = [r[0] for r in held.select(F.to_date("enqueued_at")).distinct().collect()]
    bodies = (read_table(lake, "bronze", "click_events").filter(F.col("enqueue_date").isin(days))
              .join(held.select(*POSITION), POSITION, "left_semi"))
    # the rule is checked on what was parsed; a filter right on it would parse each body once more
    return with_reasons(parse_clicks(bodies), click_rules([*EVENT_TYPES, *new_types])).checkpoint().filter("valid")


def reprocess_quarantine(lake: Lake, new_types: Sequence[str] = NEW_TYPES) -> DataFrame:
    """Move the messages that ``new_types`` explain from quarantine to silver; returns the events added.

    Of several deliveries the first becomes the event and the others go as
    redeliveries, as do all deliveries of an event that silver has already.
    Gold daily KPIs are rebuilt for every date these events fall on.  A second
    run finds nothing to move.
    """
    shared_root(lake.spark)
    repaired = repairable_clicks(lake, new_types)
    stored = read_table(lake, "silver", "click_events").select("event_id")
    added = first_delivery(repaired.select(*PARSED_COLUMNS)).join(stored, "event_id", "left_anti").select(*PARSED_COLUMNS).checkpoint()
    dates = [r[0] for r in repaired.select("event_date").distinct().collect()]
    if dates:
        write_table(lake, added, "silver", "click_events", mode="append", partition_by=["event_date"])
        events = read_table(lake, "silver", "click_events").filter(F.col("event_date").isin(dates))
        replace_dates(lake, daily_kpis(events), "gold", "daily_kpis", "event_date", dates)
        quarantine = read_table(lake, "silver", "click_quarantine")
        swap_table(lake, quarantine.join(repaired.select(*POSITION), POSITION, "left_anti").select(*quarantine.columns), "silver", "click_quarantine")
    return added


def quarantine_reprocess_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a lake from the landed topic, then approve the new event types."""
    lake = fresh_lake(spark)
    load_lake(lake, read_messages(spark, source_dir))
    return reprocess_quarantine(lake)
