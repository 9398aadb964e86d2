"""Global ranking that stays parallel: no single task sorts the whole table.

``Window.orderBy(...)`` without a partition key moves every row into one
task.  Here the distinct values are cut into value ranges at approximate
quantiles; each range is ranked in its own task, and a range's offset is the
count of rows in all lower ranges, taken from a table with one row per range.
Equal values always fall in the same range, so ties share their rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(key: Column, bounds: list[float]) -> Column:
    """Index of the value range of ``key``: the number of bounds strictly below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < key.cast("double")))


def rank_values(df: DataFrame, value: str, descending: bool = False, ranges: int | None = None) -> DataFrame:
    """Rank table of ``value``: one row per distinct non-null value with ``_rank`` and ``_n_total``.

    ``_rank`` is 1 + the number of rows with a strictly lower value (higher,
    when ``descending``), the rank that ties share; ``_n_total`` is the number
    of rows with a non-null value.  ``ranges`` defaults to the session's number
    of shuffle partitions; only ``ranges - 1`` cut points reach the driver.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_key", -F.col("_v") if descending else F.col("_v")))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(counts.select(F.col("_key").cast("double").alias("_k"))
                        .approxQuantile("_k", probs, 0.001))) if ranges > 1 else []
    counts = counts.withColumn("_range", _range_of(F.col("_key"), bounds))
    within = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_below_in_range", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = counts.groupBy("_range").agg(F.sum("_n").alias("_range_rows"))
    # one row per range: this ordered pass is tiny
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals.withColumn("_offset", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)))
              .withColumn("_n_total", F.sum("_range_rows").over(Window.partitionBy(F.lit(1)))))
    return (ranked.join(F.broadcast(totals.select("_range", "_offset", "_n_total")), "_range")
            .select(F.col("_v").alias(value),
                    (F.col("_offset") + F.col("_below_in_range") + 1).cast("bigint").alias("_rank"),
                    F.col("_n_total").cast("bigint").alias("_n_total")))


def with_rank(df: DataFrame, value: str, out: str, descending: bool = False) -> DataFrame:
    """``df`` with ``out`` = the shared-tie rank of ``value`` and ``<out>_n`` = rows ranked."""
    ranks = rank_values(df, value, descending).withColumnRenamed("_rank", out).withColumnRenamed("_n_total", f"{out}_n")
    return df.join(ranks, value, "left")
