"""Visit numbering: a new session starts after a gap of more than ``gap`` between events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightlake.operators.ordered import BUCKET, with_bucket

GAP_SECONDS = 30 * 60
# one bucket per UTC hour keeps the busiest device's timeline spread over many tasks
BUCKET_SECONDS = 3600


def sessionize(events: DataFrame, key: str = "anonymous_id", gap_seconds: int = GAP_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Tag each event with ``session_number`` (from 1 per key) and ``session_start``.

    Events of a key are ordered by ts, then event_id.  A gap strictly longer
    than ``gap_seconds`` (to the microsecond) opens a new session; sessions
    may cross midnight and bucket edges.  Returns the input columns plus
    ``session_number`` and ``session_start``.
    """
    def opens(ts: str, previous: str) -> Column:
        return F.unix_micros(ts) - F.unix_micros(previous) > F.lit(gap_seconds * 1_000_000)

    in_bucket = Window.partitionBy(key, BUCKET).orderBy("ts", "event_id")
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # whether a bucket's first event opens a session depends on the buckets before it, so it has no _start yet
    e = (with_bucket(events, "ts", bucket_seconds).withColumn("_previous", F.lag("ts").over(in_bucket))
         .withColumn("_start", F.when(opens("ts", "_previous"), F.col("ts"))))

    by_bucket = Window.partitionBy(key).orderBy(BUCKET)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (e.groupBy(key, BUCKET)
               .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count("_start").alias("_starts"), F.max("_start").alias("_latest"))
               .withColumn("_before", F.lag("_last").over(by_bucket))
               .withColumn("_opened", F.when(F.col("_before").isNull() | opens("_first", "_before"), F.col("_first")))
               .withColumn("_sessions", F.col("_starts") + F.col("_opened").isNotNull().cast("int"))
               .select(key, BUCKET,
                       (F.coalesce(F.sum("_sessions").over(earlier), F.lit(0)) + F.col("_opened").isNotNull().cast("int")).alias("_number"),
                       F.coalesce("_opened", F.last(F.coalesce("_latest", "_opened"), ignorenulls=True).over(earlier)).alias("_carried")))
    return (e.withColumn("session_number", F.count("_start").over(so_far))
            .withColumn("session_start", F.last("_start", ignorenulls=True).over(so_far))
            .join(buckets, [key, BUCKET], "left")
            .withColumn("session_number", (F.col("session_number") + F.col("_number")).cast("int"))
            .withColumn("session_start", F.coalesce("session_start", "_carried"))
            .drop("_previous", "_start", "_number", "_carried", BUCKET))
