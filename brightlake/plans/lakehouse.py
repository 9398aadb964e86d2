"""The lake as a whole: the daily run, gold backfills, erasure and the inventory of what was written.

Tables of the clickstream path:

- ``bronze.click_events``: topic messages, partitioned by enqueue_date;
- ``silver.click_events``: first deliveries of valid events, partitioned by event_date;
- ``silver.click_quarantine``: invalid messages with their reasons;
- ``gold.daily_kpis``: the daily traffic and revenue table, partitioned by event_date.

Every job replaces whole date partitions with dynamic partition overwrite, so
a rerun or a retried task rewrites the same partitions with the same rows.
A partition that must be rebuilt from its own content is checkpointed first,
because Spark never overwrites a folder it is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.lake import LAYERS, Lake, empty_partition, read_table, write_table
from brightlake.operators.parse import PARSED_COLUMNS
from brightlake.plans.silver import checked_clicks, split_deliveries, write_silver
from brightlake.plans.traffic import KPI_COLUMNS, daily_kpis
from brightlake.session import shared_root
from brightlake.sources.topic import BRONZE_COLUMNS, new_commits, to_bronze

BRONZE_GROUP = "bronze-ingest"
GOLD_COLUMNS = ["event_date", *KPI_COLUMNS]


def fresh_lake(spark: SparkSession, env: str = "dev") -> Lake:
    """A lake of environment ``env`` under a new root in the shared folder, with its own catalog namespace."""
    tag = uuid.uuid4().hex[:10]
    return Lake(spark, f"{shared_root(spark)}/brightlake-lakes/{tag}", env, namespace=f"{env}_{tag}")


def replace_dates(lake: Lake, df: DataFrame, layer: str, name: str, date_col: str,
                  dates: Sequence[date] = ()) -> None:
    """Replace the ``date_col`` partitions present in ``df`` and empty those of ``dates`` that are not; others stay."""
    emptied = sorted(set(dates) - set(_dates(df, date_col))) if dates else []
    write_table(lake, df, layer, name, mode="overwrite_partitions", partition_by=[date_col])
    for day in emptied:
        empty_partition(lake, layer, name, date_col, day)


def load_lake(lake: Lake, messages: DataFrame) -> None:
    """One full run over ``messages``: bronze, silver, quarantine and gold, each written once."""
    bronze = to_bronze(messages)
    write_table(lake, bronze.select(*BRONZE_COLUMNS), "bronze", "click_events", partition_by=["enqueue_date"])
    landed = read_table(lake, "bronze", "click_events")
    write_silver(lake, landed)
    write_table(lake, daily_kpis(read_table(lake, "silver", "click_events")), "gold", "daily_kpis",
                partition_by=["event_date"])


def gold_table(lake: Lake) -> DataFrame:
    return read_table(lake, "gold", "daily_kpis").select(*GOLD_COLUMNS)


def backfill_gold(lake: Lake, start: str, end: str) -> None:
    """Recompute gold daily KPIs for ``start`` to ``end`` (inclusive) from silver; replace only those dates.

    The silver read is pruned to the range's partitions.  A date without
    silver events loses its gold row.
    """
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = [first + timedelta(n) for n in range((last - first).days + 1)]
    events = read_table(lake, "silver", "click_events").filter(
        F.col("event_date").between(F.lit(first), F.lit(last)))
    replace_dates(lake, daily_kpis(events), "gold", "daily_kpis", "event_date", days)


def _dates(df: DataFrame, col: str) -> list[date]:
    """The distinct dates of ``df``: one row per date reaches the driver."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


def daily_run(lake: Lake, messages: DataFrame, day: str, group: str = BRONZE_GROUP) -> None:
    """Ingest the messages enqueued on ``day`` and bring silver, quarantine and gold up to date.

    The bronze partition of the day is replaced; quarantine rows not yet
    stored at their topic position are appended (stored rows are read only
    for the day's enqueue times, which Parquet statistics skip to); valid
    events whose event_id is not yet in silver, on whatever date, are appended;
    gold is recomputed for every event date the day's valid messages touch;
    the group's new positions are appended to ``bronze.consumer_offsets``.
    Rerunning a day rewrites the same partitions and appends no event twice.
    """
    the_day = F.to_date(F.lit(day))
    arrived = to_bronze(messages).filter(F.col("enqueue_date") == the_day).select(*BRONZE_COLUMNS)
    replace_dates(lake, arrived, "bronze", "click_events", "enqueue_date")
    landed = read_table(lake, "bronze", "click_events").filter(F.col("enqueue_date") == the_day)
    s = split_deliveries(checked_clicks(landed).checkpoint())
    position = ["topic_partition", "topic_offset"]
    stored_bad = read_table(lake, "silver", "click_quarantine").filter(F.to_date("enqueued_at") == the_day)
    bad = s.quarantine.join(stored_bad.select(*position), position, "left_anti").checkpoint()
    write_table(lake, bad, "silver", "click_quarantine", mode="append")
    firsts = s.events.select(*PARSED_COLUMNS).checkpoint()
    touched = _dates(firsts, "event_date")
    if touched:
        stored = read_table(lake, "silver", "click_events").select("event_id")
        new = firsts.join(stored, "event_id", "left_anti").checkpoint()
        write_table(lake, new, "silver", "click_events", mode="append", partition_by=["event_date"])
        events = read_table(lake, "silver", "click_events").filter(F.col("event_date").isin(touched))
        replace_dates(lake, daily_kpis(events), "gold", "daily_kpis", "event_date", touched)
    commits = new_commits(landed, group, F.current_timestamp())
    write_table(lake, commits, "bronze", "consumer_offsets", mode="append")


def without_users(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` but those of the user ids ``ids``.

    Rows without a user stay out of the join: a shuffle by user would send them all to one task.
    """
    known = rows.filter(F.col("user_id").isNotNull()).join(ids, "user_id", "left_anti")
    return rows.filter(F.col("user_id").isNull()).unionByName(known)


def erase_users(lake: Lake, erased: DataFrame,
                tables: Sequence[tuple[str, str, str]]) -> tuple[DataFrame, dict[tuple[str, str, str], list[date]]]:
    """Remove the rows of ``erased`` user ids from each (layer, table, date column).

    Returns the report and, per table, the dates whose partitions were rewritten.

    Only partitions that hold an erased user's rows are rewritten; one that
    holds no others ends up empty.  The report (one row per erased user, one count column per
    table) is written before anything is removed.
    """
    ids = erased.select("user_id").distinct().persist()
    cached = [ids]
    try:
        ids.count()  # once they are cached, Spark knows how few they are when it plans the joins with them
        report = ids
        hits = {}
        for layer, name, date_col in tables:
            rows = read_table(lake, layer, name).join(ids, "user_id", "left_semi")
            found = rows.groupBy("user_id", date_col).agg(F.count(F.lit(1)).alias("_rows")).persist()
            cached.append(found)
            hits[(layer, name, date_col)] = _dates(found, date_col)
            counts = found.groupBy("user_id").agg(F.sum("_rows").alias(f"{name}_removed"))
            report = report.join(counts, "user_id", "left")
        report = report.fillna(0)
        write_table(lake, report, "gold", "erasure_report")
        for (layer, name, date_col), dates in hits.items():
            if not dates:
                continue
            kept = without_users(read_table(lake, layer, name).filter(F.col(date_col).isin(dates)), ids)
            replace_dates(lake, kept.checkpoint(), layer, name, date_col, dates)
    finally:
        for df in cached:
            df.unpersist()
    return read_table(lake, "gold", "erasure_report"), hits


def inventory(lake: Lake) -> DataFrame:
    """One row per layer, table and column: location relative to the root, rows and nulls.

    Tables come from the catalog schemas of the lake; each table is scanned
    once by one aggregation that counts its rows and every column's nulls.
    """
    spark = lake.spark
    parts = []
    for layer in LAYERS:
        schema = lake.schema(layer)
        if not spark.catalog.databaseExists(schema):
            continue
        for t in spark.catalog.listTables(schema):
            df = spark.table(f"{schema}.{t.name}")
            cols = df.columns
            counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
            pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
            long = counts.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
            parts.append(long.select(F.lit(layer).alias("layer"), F.lit(t.name).alias("table_name"),
                                     "column_name", F.lit(f"{lake.env}/{layer}/{t.name}").alias("location"),
                                     F.col("_rows").cast("bigint").alias("rows"),
                                     F.col("nulls").cast("bigint").alias("nulls")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a fresh dev lake from the landed topic once and list what it holds."""
    from brightlake.sources.topic import read_messages

    lake = fresh_lake(spark, "dev")
    load_lake(lake, read_messages(spark, source_dir))
    return inventory(lake)


def gdpr_erasure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase shoppers whose deletion wins from silver events and sales facts; refresh their gold dates."""
    from brightlake.plans.sales import sales_facts
    from brightlake.plans.shoppers import ShopperTable
    from brightlake.session import read_source
    from brightlake.sources.topic import read_messages

    lake = fresh_lake(spark, "dev")
    load_lake(lake, read_messages(spark, source_dir))
    write_table(lake, sales_facts(spark, source_dir), "silver", "sales", partition_by=["order_date"])
    accounts = ShopperTable(lake)
    accounts.initial_load(read_source(spark, source_dir, "shoppers"))
    accounts.apply(read_source(spark, source_dir, "shopper_cdc"))
    erased = accounts.table.current().filter(F.col("_deleted")).select("user_id")
    events_table = ("silver", "click_events", "event_date")
    report, hits = erase_users(lake, erased, [events_table, ("silver", "sales", "order_date")])
    if hits[events_table]:
        events = read_table(lake, "silver", "click_events").filter(F.col("event_date").isin(hits[events_table]))
        replace_dates(lake, daily_kpis(events).checkpoint(), "gold", "daily_kpis", "event_date", hits[events_table])
    return report.select("user_id", F.col("click_events_removed").cast("bigint").alias("events_removed"),
                         F.col("sales_removed").cast("bigint").alias("lines_removed"))
