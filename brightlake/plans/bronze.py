"""Bronze clickstream: the topic published, landed, resumed and replayed.

Each job writes into a fresh environment of the lake under the session's
shared checkpoint folder and returns what it wrote, read back from storage,
so the result is what a downstream reader of the table would see.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.lake import Lake, read_table, run_lake, write_table
from brightlake.session import read_source, work_dir
from brightlake.sources.topic import (
    BRONZE_COLUMNS,
    TOPIC,
    ingest_topic,
    latest_commits,
    new_commits,
    publish,
    read_messages,
    replay,
    stream_messages,
    to_bronze,
    topic_lag,
    unread_messages,
)

AS_OF = "2026-03-31 00:00:00"
BRONZE_GROUP = "bronze-ingest"


def publish_to_topic(lake: Lake, events: DataFrame, name: str = "clickstream_events") -> DataFrame:
    """Append ``events`` to the topic table ``name`` of bronze and return the messages just added.

    The topic's current last offset per partition is read before writing, so
    a second call continues each partition where the first one stopped.
    """
    path = lake.path("bronze", name)
    try:
        state = lake.spark.read.parquet(path)
        start = state.groupBy("partition").agg(F.max("offset").alias("_last")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # the topic does not exist yet
        state, start = None, []
    messages = publish(events, state)
    write_table(lake, messages, "bronze", name, mode="append")
    added = read_table(lake, "bronze", name)
    if start:
        last = {r["partition"]: r["_last"] for r in start}
        cond = F.lit(False)
        for p, off in last.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") > off))
        cond = cond | ~F.col("partition").isin(list(last))
        added = added.filter(cond)
    return added.select("key", "value", "topic", "partition", "offset", "timestamp")


def topic_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the shop events table to an empty topic."""
    return publish_to_topic(run_lake(spark, "topic"), read_source(spark, source_dir, "events"))


def land_bronze(lake: Lake, messages_stream: DataFrame, checkpoint: str, name: str = "click_messages") -> DataFrame:
    """Run the checkpointed bronze ingest stream to the end of its input and read the table."""
    ingest_topic(messages_stream, lake.path("bronze", name), checkpoint)
    return lake.spark.read.parquet(lake.path("bronze", name)).select(*BRONZE_COLUMNS)


def bronze_click_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed topic into bronze, stop, restart from the checkpoint, read the table.

    The restart finds every input file already committed and adds nothing.
    """
    lake = run_lake(spark, "bronze")
    lake.setup()
    checkpoint = work_dir(spark, "bronze-ingest-checkpoint")
    land_bronze(lake, stream_messages(spark, source_dir), checkpoint)
    return land_bronze(lake, stream_messages(spark, source_dir), checkpoint)


def resume_ingest(lake: Lake, messages: DataFrame, offsets_table: str = "consumer_offsets",
                  group: str = BRONZE_GROUP, name: str = "click_messages") -> DataFrame:
    """Land the messages the group has not read yet and commit its new positions.

    Returns the rows this run added to bronze.  The commits are appended to
    the offsets table only after the bronze write succeeded, and a run is named
    for the offsets it starts from.  A run that died in between is thus simply
    repeated: it replaces its own rows.  A second run finds nothing unread.
    """
    spark = lake.spark
    offsets = read_table(lake, "bronze", offsets_table)
    # one row for each partition of the topic
    starts = sorted(tuple(r) for r in latest_commits(offsets, group=group).select("partition", "committed_offset").collect())
    run = f"from-{uuid.uuid5(uuid.NAMESPACE_OID, repr(starts)).hex}"
    landed = to_bronze(unread_messages(messages.filter(F.col("topic") == TOPIC), offsets, group))
    write_table(lake, landed.withColumn("ingest_run", F.lit(run)), "bronze", name, mode="overwrite_partitions",
                partition_by=["ingest_run", "enqueue_date"])
    added = read_table(lake, "bronze", name).filter(F.col("ingest_run") == run)
    commits = new_commits(added, group, F.current_timestamp())
    write_table(lake, commits, "bronze", offsets_table, mode="append")
    return added.select(*BRONZE_COLUMNS)


def bronze_ingest_resume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume bronze ingestion from the landed consumer commits."""
    lake = run_lake(spark, "resume")
    write_table(lake, read_source(spark, source_dir, "consumer_offsets"), "bronze", "consumer_offsets")
    return resume_ingest(lake, read_messages(spark, source_dir))


def topic_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages still retained on the topic at the end of the span."""
    return replay(read_messages(spark, source_dir), AS_OF)


def topic_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each consumer group trails the topic at the end of the span."""
    return topic_lag(read_messages(spark, source_dir), read_source(spark, source_dir, "consumer_offsets"), AS_OF)


# Consumer lag per group and partition at the end of the span, in SQL over the topic and the commits.
TOPIC_LAG_SQL = """
WITH c AS (
  SELECT consumer_group, partition, committed_offset FROM consumer_offsets
  WHERE topic = 'clickstream-events'
  QUALIFY row_number() OVER (PARTITION BY consumer_group, partition
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), m AS (
  SELECT partition, "offset" AS off, "timestamp" AS ts FROM click_messages WHERE topic = 'clickstream-events'
)
SELECT c.consumer_group, CAST(c.partition AS INTEGER) AS partition, c.committed_offset,
       CAST(COUNT(m.off) AS BIGINT) AS messages, MAX(m.off) AS last_offset,
       CAST(COUNT(m.off) FILTER (WHERE m.off >= c.committed_offset) AS BIGINT) AS pending,
       CAST(COUNT(m.off) FILTER (WHERE m.off >= c.committed_offset
                                   AND m.ts <= TIMESTAMPTZ '2026-03-30 00:00:00+00') AS BIGINT) AS expired,
       MIN(m.ts) FILTER (WHERE m.off >= c.committed_offset) AS pending_since
FROM c LEFT JOIN m ON m.partition = c.partition
GROUP BY c.consumer_group, c.partition, c.committed_offset
"""
