"""Shards of nearly equal size by Karmarkar-Karp differencing.

Equal texts form one group that stays in one shard.  A partial partition is a
list of as many sums as there are shards.  Again and again the two partial
partitions with the largest spread are combined, the largest sum of one with
the smallest of the other, so that their differences cancel.

Groups are differenced in the tasks that hold them.  Each task hands on one
partial partition, a few numbers, and the driver combines these by the same
rule.  A group that is larger than a whole shard is first cut into pieces.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.session import read_source, shared_root

SHARDS = 24
#: Bytes that a row costs besides its text.
ROW_BYTES = 8

#: A sum and the members that make it up, as nested pairs with item numbers at the leaves.
Part = tuple[int, object]


def _combine(a: list[Part], b: list[Part]) -> list[Part]:
    """Two partial partitions, both with their largest sums first, joined in opposite order."""
    joined = [(x + y, m if n is None else n if m is None else (m, n)) for (x, m), (y, n) in zip(a, reversed(b))]
    joined.sort(key=lambda part: part[0], reverse=True)
    return joined


def difference(partitions: list[list[Part]]) -> list[Part]:
    """One partition made of all the given ones, which are lists of equal length with the largest sums first."""
    heap = [(p[-1][0] - p[0][0], i, p) for i, p in enumerate(partitions)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heap[0]
        both = _combine(a, b)
        heapq.heapreplace(heap, (both[-1][0] - both[0][0], i, both))
    return heap[0][2]


def members(part: Part) -> Iterator[object]:
    """The leaves of a part."""
    stack = [part[1]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        elif node is not None:
            yield node


def _single(size: int, item: object, shards: int) -> list[Part]:
    return [(int(size), item)] + [(0, None)] * (shards - 1)


def _difference_batches(shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [0] * shards
        for batch in batches:
            if batch.empty:
                continue
            parts = difference([_single(s, i, shards) for i, s in enumerate(batch["bytes"])])
            slots = [0] * len(batch)
            for part, slot in zip(parts, sorted(range(shards), key=sums.__getitem__)):
                sums[slot] += part[0]
                for item in members(part):
                    slots[item] = slot
            yield batch.assign(slot=slots)
    return run


def assign_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    Shards have nearly the same number of bytes, each row counting its text in
    UTF-8 and ``ROW_BYTES``.  Rows with equal texts share a shard, unless
    together they exceed one shard's share; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0.  Repeated rows are
    placed like any others, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_root(spark)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("group"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    # fewer groups than shards can be larger than a shard's share
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > share)
             # one more piece than fit a share, so that each leaves some room
             .select("group", (F.floor(F.col("bytes") / share) + 1).alias("pieces")))
    rows = (rows.join(F.broadcast(large), "group", "left")
            .withColumn("piece", F.coalesce(F.pmod("row", "pieces"), F.lit(0))).drop("pieces"))
    units = rows.groupBy("group", "piece").agg(F.sum("size").alias("bytes")).withColumn("task", F.spark_partition_id())
    placed = units.mapInPandas(_difference_batches(shards), "group long, piece long, bytes long, task int, slot int").checkpoint()
    rows = rows.join(placed.join(F.broadcast(_shard_of_slots(placed, shards)), ["task", "slot"])
                     .select("group", "piece", "shard"), ["group", "piece"])
    return _numbered(rows).select("doc_id", "size", "text_crc32", "shard", "slot")


def _shard_of_slots(placed: DataFrame, shards: int) -> DataFrame:
    """The shard for each slot of each task, from as many sums as there are tasks times shards."""
    tasks: dict[int, list[Part]] = {}
    for task, slot, total in placed.groupBy("task", "slot").agg(F.sum("bytes")).collect():
        tasks.setdefault(task, []).append((total, (task, slot)))
    found = []
    if tasks:
        padded = [sorted(((s, [m]) for s, m in parts), key=lambda p: p[0], reverse=True) + [(0, None)] * (shards - len(parts))
                  for parts in tasks.values()]
        found = [(*leaf[0], shard) for shard, part in enumerate(difference(padded)) for leaf in members(part)]
    return placed.sparkSession.createDataFrame(found, "task int, slot int, shard int")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, numbering each shard's rows from 0 without bringing a shard together in one task."""
    spans = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("span", F.pmod(F.xxhash64("row"), F.lit(spans)))
    before = Window.partitionBy("shard").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "span").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    number = F.row_number().over(Window.partitionBy("shard", "span").orderBy("doc_id", "row")) - 1
    return rows.withColumn("number", number).join(offsets, ["shard", "span"]).withColumn("slot", F.col("offset") + F.col("number"))


def assign_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in shards of equal bytes."""
    return assign_shards(read_source(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
