import pytest
from pyspark.sql import functions as F

from brightlake.operators.enrich import enrich


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle both sides, and partitions stay as they are dealt."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_facts_without_a_key_or_of_a_busy_key_meet_in_no_single_task(spark, shuffled_joins):
    user = F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(3000).select(F.col("id").alias("event_id"), user.alias("user_id"))
    dim = spark.range(1000).select(F.col("id").alias("user_id"), F.concat(F.lit("s"), "id").alias("segment"))
    got = enrich(facts, dim, "user_id", ["segment"], spread_by="event_id").withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.event_id, r.user_id, r.segment, r.matched) for r in got) == [
        (i, u, f"s{u}" if found else None, found) for i in range(3000)
        for u in [(7, i, None)[i % 3]] for found in [u is not None and u < 1000]]
    assert len({r.task for r in got if r.user_id is None}) == 8
    assert len({r.task for r in got if r.user_id == 7}) > 1


def test_a_fact_with_a_key_but_nothing_to_spread_it_by_finds_its_row(spark):
    facts = spark.createDataFrame([(None, 1), (None, None), (5, 1)], "event_id bigint, user_id bigint")
    dim = spark.createDataFrame([(1, "a")], "user_id bigint, segment string")
    got = enrich(facts, dim, "user_id", ["segment"], spread_by="event_id").collect()
    assert sorted((r.event_id or 0, r.user_id or 0, r.segment) for r in got if r.matched) == [(0, 1, "a"), (5, 1, "a")]
    assert len(got) == 3
