"""Joining facts to dimensions without losing or repeating a fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts over which a shuffle spreads the facts of one key; each part gets a copy of the dimension's row.
KEY_PARTS = 4


def enrich(facts: DataFrame, dim: DataFrame, on: str, columns: Sequence[str], matched: str = "matched",
           spread_by: str | None = None) -> DataFrame:
    """Left-join ``columns`` of ``dim`` (unique on ``on``) and flag facts that found a row.

    Spark picks the join strategy: a small dimension is broadcast by the
    planner's size estimate, a large one is shuffled; neither is forced.  Facts
    without a key match nothing; with ``spread_by``, a bigint column, a shuffle
    spreads them by its values instead of sending them all to one task, and
    those of a frequent key over ``KEY_PARTS`` parts.
    """
    d = dim.select(F.col(on), *columns, F.lit(True).alias("_found"))
    keys = [on]
    if spread_by:
        part = F.coalesce(F.pmod(F.col(spread_by), F.lit(KEY_PARTS)), F.lit(0))
        facts = facts.withColumn("_spread", F.when(F.col(on).isNull(), F.col(spread_by)).otherwise(part).cast("bigint"))
        # a constant would not do here: Spark takes it out of the join's keys, and then shuffles by ``on`` alone
        d = d.withColumn("_spread", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(KEY_PARTS - 1).cast("bigint"))))
        keys.append("_spread")
    return (facts.join(d, keys, "left").drop("_spread")
            .withColumn(matched, F.coalesce(F.col("_found"), F.lit(False)))
            .drop("_found"))
