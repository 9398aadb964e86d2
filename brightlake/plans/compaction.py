"""Merging the many small files that continuous ingestion leaves in a partitioned table.

The rows of a partition are first written to a new folder beside the table,
in few files.  Once they are all there, the catalog entry of the partition
is pointed at that folder, in one step.  A reader thus sees either the old files
or the new ones, and a run that breaks off at any point loses and repeats
nothing: the next one merges what is still in small files.  Old files stay in
storage for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.lake import Lake, point_partition_at, read_table

#: A partition up to the first size belongs in one file; files of larger ones have the second size or more on average.
ONE_FILE, LEAST_FILE = 128 << 20, 64 << 20


def partition_files(lake: Lake, layer: str, name: str, partition: str) -> DataFrame:
    """One row per partition of a table: ``rows``, ``files``, their ``bytes``, and a number that tells sets of files apart.

    Counts what a reader of the table opens; no data column is read.
    """
    file = F.col("_metadata.file_path")
    files = (read_table(lake, layer, name).groupBy(partition, file.alias("file"))
             .agg(F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("bytes")))
    return files.groupBy(partition).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("file")).alias("set"))


def files_needed(files: int, size: int) -> int | None:
    """How many files a partition of ``size`` bytes should be merged into; None if its files are large enough."""
    if files == 1 or (size > ONE_FILE and size >= files * LEAST_FILE):
        return None
    # twice the least size each, as merged files compress better
    return max(1, size // (2 * LEAST_FILE))


def compact_partitions(lake: Lake, layer: str, name: str, partition: str) -> DataFrame:
    """Merge the files of every partition that has too many small ones; rows stay as they are.

    Returns one row per partition: its value, ``rows``, ``files_before`` and
    ``files_after``.  Partitions that received files during the run are left for
    the next one, as are rows without a partition value.
    """
    spark = lake.spark
    # one row for each partition
    before = {r[partition]: r for r in partition_files(lake, layer, name, partition).collect()}
    needed = {value: files_needed(r["files"], r["bytes"]) for value, r in before.items() if value is not None}
    needed = {value: files for value, files in needed.items() if files}
    if needed:
        folder = f"{lake.path(layer, name)}_merged_{uuid.uuid4().hex[:10]}"
        table = read_table(lake, layer, name)
        files = spark.createDataFrame(list(needed.items()), f"`{partition}` {table.schema[partition].dataType.simpleString()}, _files long")
        columns = [F.col(f"`{c}`") for c in table.columns]
        part = F.pmod(F.xxhash64(*[c for c, f in zip(columns, table.schema) if f.dataType.typeName() != "variant"]), "_files").alias("_part")
        (table.filter(F.col(partition).isin(list(needed))).join(F.broadcast(files), partition)
         .select(*columns, part).repartition(partition, "_part").drop("_part")
         .write.partitionBy(partition).parquet(folder))
        merged = spark.read.schema(table.schema).parquet(folder)
        written = {r[0]: r[1] for r in merged.groupBy(partition).agg(F.count(F.lit(1))).collect()}
        now = {r[partition]: r["set"] for r in partition_files(lake, layer, name, partition).collect()}
        for value in needed:
            if now[value] != before[value]["set"]:
                continue
            if written.get(value) != before[value]["rows"]:
                raise RuntimeError(f"{partition} {value}: {written.get(value)} of {before[value]['rows']} rows were merged")
            point_partition_at(lake, layer, name, partition, value, f"{folder}/{partition}={value}")
        spark.catalog.refreshTable(lake.qualified(layer, name))
    old = spark.createDataFrame([(v, r["files"]) for v, r in before.items()],
                                f"`{partition}` {read_table(lake, layer, name).schema[partition].dataType.simpleString()}, files_before long")
    after = partition_files(lake, layer, name, partition).withColumnRenamed("files", "files_after")
    return (after.join(old.withColumnRenamed(partition, "_value"), F.col(partition).eqNullSafe(F.col("_value")), "left")
            .select(partition, "rows", F.coalesce("files_before", F.lit(0)).alias("files_before"), "files_after"))
