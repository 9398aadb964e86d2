"""Keeping the first delivery of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ["enqueued_at", "topic_partition", "topic_offset"]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first by ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_delivery(events: DataFrame) -> DataFrame:
    """Drop redeliveries: keep the earliest enqueued delivery of each event_id."""
    return first_per_key(events, ["event_id"], DELIVERY_ORDER)


def rank_deliveries(checked: DataFrame) -> DataFrame:
    """Add ``delivery_rank``: 1 for the first valid delivery of each event_id.

    ``checked`` carries ``valid``.  Valid deliveries rank before invalid ones,
    each in delivery order, so ``valid AND delivery_rank = 1`` picks the first
    valid delivery and ``NOT valid`` the quarantine, both as filters above the
    window.  A filter placed straight on parsed columns would be pushed below
    the projection that parses them and parse every body again per rule.
    Rows without an event_id (never valid) are spread by their topic position
    instead of meeting in one task.
    """
    no_id = F.col("event_id").isNull()
    w = Window.partitionBy(
        "event_id", F.when(no_id, F.col("topic_partition")), F.when(no_id, F.col("topic_offset")),
    ).orderBy(F.col("valid").desc(), *DELIVERY_ORDER)
    return checked.withColumn("delivery_rank", F.row_number().over(w))
