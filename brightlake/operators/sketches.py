"""Small mergeable summaries: distinct-count sketches and frequent items.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which
are binary values that can be stored per group and merged later with
``hll_union_agg`` without rescanning rows.  Frequent items use Misra-Gries
summaries: each task keeps at most ``k`` counters, so memory is bounded
however many items it reads, and summaries add up with a known error.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 14  # 2^14 registers: relative standard error near 0.8%


def distinct_sketch(col: Column | str, lg_k: int = LG_K) -> Column:
    """Aggregate: a HyperLogLog sketch of the distinct non-null values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def merged_estimate(sketch: Column | str) -> Column:
    """Aggregate: the distinct-count estimate of the union of stored sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))


def misra_gries(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per task, a Misra-Gries summary of ``item``: at most ``k`` (item, count) rows plus its row total.

    A stored count is at most the true count of the item in the task and at
    least the true count minus (task rows) / (k + 1).  Rows carry
    ``_task_rows`` (the task's row count) on a row whose item is null.
    """
    schema = f"{item} {df.schema[item].dataType.simpleString()}, count BIGINT, _task_rows BIGINT"

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[item].dropna()
            rows += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                # subtract the (k+1)-th largest count from every counter and drop what falls to zero
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({item: counters.index, "count": counters.values.astype("int64"), "_task_rows": 0})
        total = pd.DataFrame({item: [None], "count": [0], "_task_rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype({"count": "int64", "_task_rows": "int64"})

    return df.select(item).mapInPandas(summarise, schema)


def heavy_hitters(df: DataFrame, item: str, share: float, k: int = 1000) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, with approximate counts.

    Task summaries are added per item (an aggregation over at most ``k`` rows
    per task).  The sum under-counts an item by at most V / (k + 1), V the
    total, so reporting items whose estimate reaches ``share * V - V / (k + 1)``
    finds every item at or above ``share`` and none below
    ``share - 2 / (k + 1)``.
    """
    # stored, so that the items and their total come from one pass over df
    summaries = misra_gries(df, item, k).checkpoint()
    total = summaries.agg(F.sum("_task_rows").alias("_v")).withColumn("_one", F.lit(1))
    counts = (summaries.filter(F.col(item).isNotNull()).groupBy(item).agg(F.sum("count").alias("approx_count"))
              .withColumn("_one", F.lit(1)))
    bound = F.col("_v") * F.lit(share) - F.col("_v") / F.lit(k + 1)
    return (counts.join(F.broadcast(total), "_one")
            .filter(F.col("approx_count") >= bound)
            .select(item, F.col("approx_count").cast("bigint")))
