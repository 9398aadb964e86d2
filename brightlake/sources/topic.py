"""The partitioned clickstream topic as seen by producers and consumers.

A topic is a table with the columns of Spark's Kafka source: ``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``.  Here it is
stored as Parquet; the same functions apply to ``spark.readStream.format("kafka")``
output, whose columns are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.session import read_source, utc

TOPIC = "clickstream-events"
PARTITIONS = 4
RETENTION = "1 day"

BRONZE_COLUMNS = [
    "topic_partition", "topic_offset", "enqueued_at", "enqueue_date", "device_key", "body", "raw",
]


def utf8_text(b: Column) -> Column:
    """Bytes decoded as UTF-8, every invalid byte replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def to_bronze(messages: DataFrame) -> DataFrame:
    """Topic messages as bronze rows: position, enqueue time, decoded key and body, raw bytes.

    Nothing is parsed, filtered or deduplicated, so the bronze table is a
    faithful, replayable copy of the topic.
    """
    return messages.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("topic_offset"),
        F.col("timestamp").alias("enqueued_at"),
        F.to_date("timestamp").alias("enqueue_date"),
        utf8_text(F.col("key")).alias("device_key"),
        utf8_text(F.col("value")).alias("body"),
        F.col("value").alias("raw"),
    )


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "click_messages")


def stream_messages(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a stream; each new Parquet file is a new slice of messages.

    The topic is a file or a folder of files.  All files that are there make one
    micro-batch.  A limit on the files of a batch suits only files that landed in
    the order of their messages: a later file with earlier messages would find
    the watermark ahead of them.
    """
    utc(spark)
    landed = f"{source_dir.rstrip('/')}/click_messages*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def ingest_topic(messages_stream: DataFrame, bronze_path: str, checkpoint: str):
    """Stream topic messages into the bronze table, partitioned by enqueue date.

    The file sink commits each micro-batch to its own log and the checkpoint
    records the source offsets, so a stop and restart neither loses nor repeats
    a message.  Runs until the available input is consumed.
    """
    query = (
        to_bronze(messages_stream)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("enqueue_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def replay(messages: DataFrame, as_of: str, retention: str = RETENTION,
           from_offsets: DataFrame | None = None) -> DataFrame:
    """Messages still retained at ``as_of``: ``as_of - retention < timestamp <= as_of``.

    ``from_offsets`` (columns ``partition``, ``start_offset``) optionally sets an
    inclusive start per partition; partitions it does not name are read whole.
    It has one row per topic partition, so it is broadcast.
    """
    end = F.to_timestamp(F.lit(as_of))
    kept = messages.filter((F.col("timestamp") > end - F.expr(f"INTERVAL {retention}")) & (F.col("timestamp") <= end))
    if from_offsets is not None:
        starts = F.broadcast(from_offsets.select("partition", "start_offset"))
        kept = (kept.join(starts, "partition", "left")
                .filter(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
                .drop("start_offset"))
    return to_bronze(kept)


def latest_commits(offsets: DataFrame, topic: str = TOPIC, group: str | None = None) -> DataFrame:
    """The restart point per consumer group and partition: its latest commit."""
    o = offsets.filter(F.col("topic") == topic)
    if group is not None:
        o = o.filter(F.col("consumer_group") == group)
    w = Window.partitionBy("consumer_group", "partition").orderBy(F.col("committed_at").desc(), F.col("committed_offset").desc())
    return (o.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("consumer_group", "partition", "committed_offset", "committed_at"))


def unread_messages(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Messages at or above the group's restart point; uncommitted partitions are read whole."""
    starts = latest_commits(offsets, group=group).select("partition", F.col("committed_offset").alias("_start"))
    return (messages.join(F.broadcast(starts), "partition", "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))


def new_commits(read: DataFrame, group: str, committed_at: Column, topic: str = TOPIC) -> DataFrame:
    """One commit per partition read: one past its highest offset."""
    return (read.groupBy(F.col("topic_partition").alias("partition"))
            .agg((F.max("topic_offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("consumer_group"), F.lit(topic).alias("topic"),
                    F.col("partition").cast("int"), "committed_offset", committed_at.alias("committed_at")))


def topic_lag(messages: DataFrame, offsets: DataFrame, as_of: str, retention: str = RETENTION,
              topic: str = TOPIC) -> DataFrame:
    """Per consumer group and partition: the last commit, pending and expired messages.

    Messages are first reduced to a per-partition summary relative to every
    distinct commit point (a few per partition), so the topic is scanned once
    and never joined row by row.
    """
    commits = latest_commits(offsets, topic=topic)
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {retention}")
    m = messages.filter(F.col("topic") == topic).select("partition", "offset", "timestamp")
    points = commits.select("partition", "committed_offset").distinct()
    totals = m.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset"))
    pending = (m.join(F.broadcast(points), "partition")
               .filter(F.col("offset") >= F.col("committed_offset"))
               .groupBy("partition", "committed_offset")
               .agg(F.count(F.lit(1)).alias("pending"),
                    F.count_if(F.col("timestamp") <= cutoff).alias("expired"),
                    F.min("timestamp").alias("pending_since")))
    return (commits.join(totals, "partition", "left").join(pending, ["partition", "committed_offset"], "left")
            .select("consumer_group", F.col("partition").cast("int"), "committed_offset",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "last_offset",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
                    F.coalesce("expired", F.lit(0)).cast("bigint").alias("expired"), "pending_since"))


def partition_of(key: Column, partitions: int = PARTITIONS) -> Column:
    """Topic partition of a key: first eight hex digits of its MD5, unsigned, modulo ``partitions``.

    A null key goes to partition 0.
    """
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.coalesce(F.pmod(h, F.lit(partitions)), F.lit(0)).cast("int")


def publish(events: DataFrame, topic_state: DataFrame | None, topic: str = TOPIC,
            partitions: int = PARTITIONS) -> DataFrame:
    """Encode shop events as keyed JSON messages, offsets dense per partition.

    ``topic_state`` is the topic as it stands (or None for an empty topic);
    offsets continue after each partition's last one.  Numbering runs per
    (partition, hour of ts) and adds the counts of earlier hours, so no single
    task sorts a whole partition.
    """
    key = F.col("user_id").cast("string")
    body = F.to_json(
        F.struct("event_id", "ts", "user_id", "event_type", "value", "props"),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
         "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
         "ignoreNullFields": "false"},
    )
    msgs = events.select(
        F.encode(key, "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        partition_of(key, partitions).alias("partition"),
        F.col("ts").cast("timestamp").alias("timestamp"),
        F.col("ts").alias("_ts"), F.col("event_id").alias("_eid"),
    ).withColumn("_bucket", F.date_trunc("hour", "_ts"))
    # rows of each (partition, hour) bucket; the running total of earlier buckets gives the base offset
    counts = msgs.groupBy("partition", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy("partition").orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(wb), F.lit(0)))
    if topic_state is not None:
        nxt = topic_state.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
        counts = counts.join(F.broadcast(nxt), "partition", "left")
    else:
        counts = counts.withColumn("_next", F.lit(None).cast("bigint"))
    counts = counts.withColumn("_base", F.col("_base") + F.coalesce("_next", F.lit(0)))
    wr = Window.partitionBy("partition", "_bucket").orderBy(F.col("_ts").asc_nulls_first(), "_eid")
    base = counts.select(F.col("partition").alias("_p"), F.col("_bucket").alias("_b"), "_base")
    out = (msgs.join(base, (msgs.partition == base._p) & msgs._bucket.eqNullSafe(base._b))
           .drop("_p", "_b"))
    out = out.withColumn("offset", (F.col("_base") + F.row_number().over(wr) - 1).cast("bigint"))
    return out.select("key", "value", "topic", "partition", "offset", "timestamp")
