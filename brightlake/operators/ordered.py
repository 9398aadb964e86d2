"""Ordered per-key scans that stay parallel when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key in one
task; a device that sends a tenth of all traffic would then be one tenth of
the job in a single task.  These helpers split each key's timeline into
time buckets, scan every (key, bucket) on its own, and carry what a scan
needs from earlier buckets (the previous value, the last non-null
value) through a small per-(key, bucket) summary whose own window
holds one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_bucket(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add the time bucket of ``ts``: whole multiples of ``seconds`` since the epoch."""
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint"))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_value(df: DataFrame, key: str, order: Sequence[str], col: str, out: str) -> DataFrame:
    """``out`` = ``col`` of the previous row of the same key in ``order`` (null for the first).

    ``df`` must carry the bucket column; rows are ordered by bucket first.
    """
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    summary = (df.groupBy(key, BUCKET)
               .agg(F.max_by(F.col(col), _order_struct(order)).alias("_bucket_last")))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    summary = summary.withColumn("_carried", F.lag("_bucket_last").over(wb)).drop("_bucket_last")
    return (df.withColumn(out, F.lag(col).over(w))
            .withColumn("_first", F.row_number().over(w) == 1)
            .join(summary, [key, BUCKET], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col(out)))
            .drop("_carried", "_first"))


def running_last(df: DataFrame, key: str, order: Sequence[str], col: str, out: str) -> DataFrame:
    """``out`` = the last non-null ``col`` of the key up to and including this row."""
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # every bucket of the key gets a summary row, null when it holds no value to carry, so a bucket
    # without values still finds the last value of the buckets before it
    summary = (df.groupBy(key, BUCKET)
               .agg(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), _order_struct(order))).alias("_bucket_last")))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carried", F.last("_bucket_last", ignorenulls=True).over(wb)).drop("_bucket_last")
    return (df.withColumn(out, F.last(col, ignorenulls=True).over(w))
            .join(summary, [key, BUCKET], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carried")))
            .drop("_carried"))
