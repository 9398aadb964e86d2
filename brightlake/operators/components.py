"""Connected components by alternating stars.

Each node of an edge points to a smaller one.  A round first lets every node
hand its larger neighbours to the smallest node it knows, and then does the
same with its smaller ones.  Paths shorten by a constant factor each time, so
even a long chain settles in a number of rounds that grows with the logarithm
of its length.  Edges are checkpointed every round: lineage stays short, and a
lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.session import shared_root


def _towards_least(edges: DataFrame) -> DataFrame:
    """For every (node, other): the other one, pointing to the least node that ``node`` knows, itself included."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, the least node that it is connected with.

    ``a`` and ``b`` are columns of one orderable type.  Repeated edges and
    loops are fine; edges with a null end are left out.
    """
    shared_root(edges.sparkSession)
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    loops = pairs.filter("node = other")
    pairs = pairs.filter("node > other")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_towards_least(both).filter("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _towards_least(larger)
        pairs = (smaller.select("node", F.col("least").alias("other"))
                 .unionByName(smaller.filter("other > least").select(F.col("other").alias("node"), F.col("least").alias("other")))
                 .distinct().checkpoint())
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("other").alias("node")).unionByName(loops.select("node")).distinct()
    roots = roots.join(pairs, "node", "left_anti").select("node", F.col("node").alias("component"))
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)


def min_right_label(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per ``left`` node of a two-sided graph: ``label`` = the smallest ``right`` node in its component.

    ``edges`` has columns ``left`` and ``right`` (non-null); duplicates are fine.
    """
    first = edges.groupBy(left).agg(F.min(right).alias("_first"))
    linked = edges.join(first, left).select(right, "_first")
    components = connected_components(linked, right, "_first")
    return (first.join(components, first["_first"] == components["node"])
            .select(left, F.col("component").alias("label")))
