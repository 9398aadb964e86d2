"""Keyed upsert with delete tombstones, for tables stored without a transaction log.

Every candidate row of a key (the stored row and each change) carries a
sequence number; the highest sequence wins and the stored row wins ties.  A
winning delete stays stored as a tombstone and is hidden from readers, so a
change older than the delete can never bring the row back, while a newer one
does.  The merge is one aggregation by key (``max_by`` is combined map-side),
so it is commutative and idempotent: batches may be applied in any order and
any number of times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED = "_deleted"
STORED_RANK = "_stored"


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], seq: str,
           deleted: Column | None = None) -> DataFrame:
    """Merge ``changes`` into ``target``; the result keeps tombstones in column ``_deleted``.

    ``target`` and ``changes`` share ``keys``, ``seq`` and the value columns of
    ``target``; ``deleted`` is a boolean expression over the columns of
    ``changes`` that marks a delete.  ``target`` may carry ``_deleted`` from an earlier merge.
    Filter ``NOT _deleted`` (see :func:`visible`) to read the live rows.
    """
    values = [c for c in target.columns if c not in (*keys, seq, DELETED)]
    t = target
    if DELETED not in target.columns:
        t = t.withColumn(DELETED, F.lit(False))
    t = t.withColumn(STORED_RANK, F.lit(1))
    is_delete = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
    ch = changes.select(*keys, seq, *[F.when(~is_delete, F.col(c)).alias(c) for c in values],
                        is_delete.alias(DELETED), F.lit(0).alias(STORED_RANK))
    both = t.select(*keys, seq, *values, DELETED, STORED_RANK).unionByName(ch)
    merged = both.groupBy(*keys).agg(
        F.max_by(F.struct(seq, *values, DELETED), F.struct(seq, STORED_RANK)).alias("_w"))
    return merged.select(*keys, "_w.*")


def visible(table: DataFrame) -> DataFrame:
    """The live rows of an upserted table: tombstones hidden."""
    return table.filter(~F.col(DELETED)).drop(DELETED)
