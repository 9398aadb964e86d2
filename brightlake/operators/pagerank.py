"""PageRank over a weighted directed graph, iterated with DataFrame joins.

Each round sends every node's score along its out-edges in proportion to
edge weight, adds the mass of nodes without out-edges spread evenly over all
nodes, and mixes in the teleport share.  A round is one join and one
aggregation over the edges; the scores are cached each round and
checkpointed to the session's checkpoint folder every few rounds, so
lineage stays a few rounds long and a lost executor costs at most those.  The driver
only receives two numbers per round: the change in scores and the mass held
by nodes without out-edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.session import shared_root

DAMPING = 0.85
CHECKPOINT_EVERY = 5


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tol: float | None = None) -> DataFrame:
    """Scores summing to 1 for ``nodes`` (column ``node``) over ``edges`` (``src``, ``dst``, ``weight``).

    Stops when the L1 change of a round falls below ``tol``; the L1 error of
    the result is then below ``tol * damping / (1 - damping)``.  The default
    ``1e-4 / n`` keeps that under a hundredth of the smallest possible score
    ``(1 - damping) / n``, so every score is within 1% of the fixed point.
    Each round shrinks the change, at first 2 at most, by ``damping``, which
    bounds the number of rounds.
    """
    shared_root(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    if tol is None:
        tol = 1e-4 / n
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    share = share.checkpoint()
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = _dangling(ranks, has_out)
    for round_no in range(1, math.ceil(math.log(tol / 2, damping)) + 2):
        received = (share.join(ranks.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("_p")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (nodes.select("node").join(received, "node", "left")
               .select("node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")))
        new = new.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else new.persist()
        stats = (new.join(ranks.withColumnRenamed("score", "_old"), "node").join(has_out, "node", "left")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
                      F.sum(F.when(F.col("_has_out").isNull(), F.col("score")).otherwise(0.0)).alias("dangling"))
                 .first())
        ranks.unpersist()
        ranks, dangling = new, stats.dangling or 0.0
        if stats.change < tol:
            break
    return ranks


def _dangling(ranks: DataFrame, has_out: DataFrame) -> float:
    row = ranks.join(has_out, "node", "left").agg(
        F.sum(F.when(F.col("_has_out").isNull(), F.col("score")).otherwise(0.0)).alias("d")).first()
    return row.d or 0.0
