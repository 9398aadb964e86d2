"""Erasure rewrites only what it must; the inventory counts rows and nulls per column."""

import datetime as dt

from pyspark.sql import functions as F

from brightlake.lake import read_table, write_table
from brightlake.plans import lakehouse
from brightlake.plans.lakehouse import backfill_gold, erase_users, fresh_lake, gold_table, inventory, without_users
from brightlake.plans.traffic import daily_kpis

D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def test_erasure_removes_only_erased_users(spark):
    lake = fresh_lake(spark, "dev")
    rows = [(1, 10, D1), (2, 20, D1), (2, 21, D2), (None, 22, D2), (3, 30, D3), (1, 11, D3)]
    events = spark.createDataFrame(rows, "user_id BIGINT, event_id BIGINT, event_date DATE")
    write_table(lake, events, "silver", "click_events", partition_by=["event_date"])
    erased = spark.createDataFrame([(2,), (9,)], "user_id BIGINT")
    report, hits = erase_users(lake, erased, [("silver", "click_events", "event_date")])
    assert sorted(tuple(r) for r in report.select("user_id", "click_events_removed").collect()) == [(2, 2), (9, 0)]
    assert sorted(hits[("silver", "click_events", "event_date")]) == [D1, D2]
    left = sorted((r.event_id, r.user_id) for r in read_table(lake, "silver", "click_events").collect())
    assert left == [(10, 1), (11, 1), (22, None), (30, 3)]


def test_a_few_erased_users_do_not_make_spark_shuffle_the_table(spark, monkeypatch):
    """Repeated and null ids erase nothing more, and a null id is reported as 0; rows without a date are counted, and stay."""
    plans = []

    def noted(rows, ids):
        kept = without_users(rows, ids)
        plans.append(kept._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(lakehouse, "without_users", noted)
    lake = fresh_lake(spark, "dev")
    rows = [(1, 10, D1), (2, 20, D1), (2, 21, D1), (None, 22, D1), (2, 23, None), (2, 24, D2)]
    write_table(lake, spark.createDataFrame(rows, "user_id BIGINT, event_id BIGINT, event_date DATE"),
                "silver", "click_events", partition_by=["event_date"])
    erased = spark.createDataFrame([(2,), (2,), (None,), (9,)], "user_id BIGINT")
    report, _ = erase_users(lake, erased, [("silver", "click_events", "event_date")])
    assert {r.user_id: r.click_events_removed for r in report.collect()} == {2: 4, 0: 0, 9: 0}
    assert sorted(r.event_id for r in read_table(lake, "silver", "click_events").collect()) == [10, 22, 23]
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_inventory_counts_rows_and_nulls(spark):
    lake = fresh_lake(spark, "dev")
    df = spark.createDataFrame([(1, None), (2, "a"), (None, None)], "a BIGINT, b STRING")
    write_table(lake, df, "bronze", "t")
    write_table(lake, df.filter(F.col("a") == 1), "gold", "u")
    got = {(r.layer, r.table_name, r.column_name): (r.location, r.rows, r.nulls) for r in inventory(lake).collect()}
    assert got == {
        ("bronze", "t", "a"): ("dev/bronze/t", 3, 1), ("bronze", "t", "b"): ("dev/bronze/t", 3, 2),
        ("gold", "u", "a"): ("dev/gold/u", 1, 0), ("gold", "u", "b"): ("dev/gold/u", 1, 1),
    }


def test_erasure_empties_dates_that_hold_only_erased_users(spark):
    for rows, left in ([(2, 20, D1), (1, 10, D2)], [10]), ([(2, 20, D1), (2, 21, D1)], []):
        lake = fresh_lake(spark, "dev")
        write_table(lake, spark.createDataFrame(rows, "user_id BIGINT, event_id BIGINT, event_date DATE"),
                    "silver", "click_events", partition_by=["event_date"])
        erase_users(lake, spark.createDataFrame([(2,)], "user_id BIGINT"), [("silver", "click_events", "event_date")])
        assert [r.event_id for r in read_table(lake, "silver", "click_events").collect()] == left
        stored = spark.read.schema("event_id BIGINT").option("recursiveFileLookup", "true")
        assert [r.event_id for r in stored.parquet(lake.path("silver", "click_events")).collect()] == left


def test_backfill_removes_gold_rows_without_events(spark):
    lake = fresh_lake(spark, "dev")
    events = spark.createDataFrame(
        [(1, "d", 1, "login", None, D1)],
        "event_id BIGINT, anonymous_id STRING, user_id BIGINT, event_type STRING, value DECIMAL(18,2), event_date DATE")
    write_table(lake, events, "silver", "click_events", partition_by=["event_date"])
    stale = daily_kpis(events.unionByName(events.withColumn("event_date", F.lit(D2)))
                       .unionByName(events.withColumn("event_date", F.lit(D3))))
    write_table(lake, stale, "gold", "daily_kpis", partition_by=["event_date"])
    for _ in range(2):
        backfill_gold(lake, "2026-03-01", "2026-03-02")
        assert sorted(r.event_date for r in gold_table(lake).collect()) == [D1, D3]


def test_rows_without_a_user_do_not_meet_in_one_task(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = spark.range(0, 1000, 1, 4).select(F.col("id").alias("event_id"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("user_id"))
    ids = spark.range(10).select(F.col("id").alias("user_id"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = without_users(rows, ids).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.event_id for r in got) == [i for i in range(1000) if i % 2 or i >= 10]
    assert len({r.task for r in got if r.user_id is None}) == 4
