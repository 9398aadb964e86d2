"""The lake: bronze, silver and gold layers as folders of Parquet tables.

A ``Lake`` names a root folder and an environment.  Each layer is a schema
``<env>_<layer>`` in the session catalog whose location is
``<root>/<env>/<layer>``; each table is a folder inside it.  Environments
never share a folder, so a test or a second deployment cannot touch another
one's data.  Tables are registered as external tables over explicit paths, so
the catalog is only an index: a table can always be read back by path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brightlake.session import shared_root, utc

LAYERS = ("bronze", "silver", "gold")
LAYER_PURPOSE = {
    "bronze": "Topic messages and report lines as they arrived",
    "silver": "Typed, valid and deduplicated events, orders and accounts",
    "gold": "Daily traffic, sales and customer measures",
}


@dataclass(frozen=True)
class Lake:
    """``roots`` gives layers a root folder of their own, such as another storage container.

    ``namespace`` (default: the environment) prefixes the catalog schemas.

    Give two lakes of one environment under different roots their own
    namespaces when one session uses both: a schema keeps the location it
    was first created with.
    """

    spark: SparkSession
    root: str
    env: str = "dev"
    namespace: str | None = None
    roots: Mapping[str, str] | None = None

    def schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.namespace or self.env}_{layer}"

    def location(self, layer: str) -> str:
        root = (self.roots or {}).get(layer, self.root)
        return f"{root.rstrip('/')}/{self.env}/{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.location(layer)}/{name}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def storage_locations(self) -> dict[str, str]:
        """Where the catalog keeps each layer, by the name ``<layer>_location``."""
        return {f"{layer}_location": self.spark.catalog.getDatabase(self.schema(layer)).locationUri.rstrip("/") for layer in LAYERS}

    def setup(self) -> None:
        """Create the three layer schemas with their locations; a rerun changes nothing.

        A ValueError tells of a layer whose location lies inside another one's.
        """
        folders = sorted(f"{self.location(layer)}/" for layer in LAYERS)
        for outer, inner in zip(folders, folders[1:]):
            if inner.startswith(outer):
                raise ValueError(f"{inner} lies inside {outer}: layers need storage of their own")
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{self.schema(layer)}` "
                f"COMMENT '{LAYER_PURPOSE[layer]}' LOCATION '{self.location(layer)}'"
            )


def run_lake(spark: SparkSession, label: str = "run") -> Lake:
    """A lake in a fresh environment under the session's shared checkpoint folder.

    Jobs that must materialise a layer table (for partition pruning by later
    readers, or to cut a long lineage) write it here.
    """
    utc(spark)
    return Lake(spark, f"{shared_root(spark)}/brightlake-lake", f"{label}_{uuid.uuid4().hex[:10]}")


def write_table(lake: Lake, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as table ``name`` of ``layer`` and register it; returns its path.

    Modes: ``append``, ``overwrite`` (the whole table, which may change its
    columns) and ``overwrite_partitions`` (only the partitions present in
    ``df``; other partitions stay).  A table that exists is extended through the
    catalog, so that rows reach a partition wherever it is stored; ``df`` must
    then have its columns.
    """
    lake.setup()
    path = lake.path(layer, name)
    spark = lake.spark
    if mode == "overwrite_partitions" and not partition_by:
        raise ValueError("overwrite_partitions needs partition_by")
    table = lake.qualified(layer, name)
    known = spark.catalog.tableExists(table)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic" if mode == "overwrite_partitions" else "static")
    try:
        if known and mode != "overwrite":
            columns = spark.table(table).columns
            if set(columns) != set(df.columns):
                raise ValueError(f"{table} has the columns {columns}, not {df.columns}")
            df.select(*[F.col(f"`{c}`") for c in columns]).write.insertInto(table, overwrite=mode == "overwrite_partitions")
        else:
            df.write.mode("append" if mode == "append" else "overwrite").partitionBy(*partition_by).parquet(path)
            if known:
                spark.sql(f"DROP TABLE {table}")
            _register(spark, table, path, df.schema, partition_by)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return path


def _register(spark: SparkSession, table: str, path: str, schema: StructType, partition_by: Sequence[str]) -> None:
    """Enter a written folder in the catalog; its schema is given, since an empty partitioned folder has no files."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)


def swap_table(lake: Lake, df: DataFrame, layer: str, name: str) -> str:
    """Replace all rows of an unpartitioned table in one step; ``df`` may read from that table.

    The rows go to a new folder, and the catalog entry is pointed at it once
    they are written.  Until then, and if the run breaks off, readers see the old rows.
    """
    lake.setup()
    spark, table = lake.spark, lake.qualified(layer, name)
    path = f"{lake.path(layer, name)}_{uuid.uuid4().hex[:10]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        _register(spark, table, path, df.schema, ())
    return path


def point_partition_at(lake: Lake, layer: str, name: str, partition: str, value: object, folder: str) -> None:
    """Let a partition of a table, new or not, be read from ``folder`` from now on."""
    table, which = lake.qualified(layer, name), f"PARTITION (`{partition}` = '{value}')"
    try:
        lake.spark.sql(f"ALTER TABLE {table} {which} SET LOCATION '{folder}'")
    except AnalysisException as error:
        if error.getCondition() != "PARTITIONS_NOT_FOUND":
            raise
        lake.spark.sql(f"ALTER TABLE {table} ADD {which} LOCATION '{folder}'")


def empty_partition(lake: Lake, layer: str, name: str, column: str, value: object) -> None:
    """Replace the partition ``column = value`` of a registered table by no rows."""
    table = lake.qualified(layer, name)
    others = StructType([f for f in lake.spark.table(table).schema if f.name != column])
    lake.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = '{value}') SELECT * FROM {{nothing}}",
                   nothing=lake.spark.createDataFrame([], others))


def read_table(lake: Lake, layer: str, name: str, schema: StructType | None = None,
               stream: bool = False) -> DataFrame:
    """A layer table as a batch or streaming DataFrame.

    Reads through the catalog when the table is registered, else by path.
    Filters on partition columns prune folders in either case.
    """
    spark = lake.spark
    path = lake.path(layer, name)
    if stream:
        if schema is None:
            schema = spark.read.parquet(path).schema
        return spark.readStream.schema(schema).parquet(path)
    table = lake.qualified(layer, name)
    if schema is None and spark.catalog.tableExists(table):
        return spark.table(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class KeyedTable:
    """A table divided by a hash of its key, so that a merge rewrites only the parts its rows fall into.

    A merge writes the new content of these parts to a new folder and points
    the catalog at it part by part.  Readers see each part either before or after.
    If a run breaks off in between, merging the same rows again completes it, so
    merges must give the same result when repeated.  One writer per table.
    """

    PART = "key_part"

    def __init__(self, lake: Lake, layer: str, name: str, key: str, parts: int = 64):
        self.lake, self.layer, self.name, self.key, self.parts = lake, layer, name, key, parts

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.PART, F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def create(self, df: DataFrame) -> None:
        write_table(self.lake, self._with_part(df).repartition(self.PART), self.layer, self.name, partition_by=[self.PART])

    def current(self) -> DataFrame:
        return read_table(self.lake, self.layer, self.name).drop(self.PART)

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the parts that ``changes`` touch by ``merged(their rows, changes)``; returns these parts."""
        parts = sorted(r[0] for r in self._with_part(changes.select(self.key)).select(self.PART).distinct().collect())
        if parts:
            stored = read_table(self.lake, self.layer, self.name)
            columns = stored.drop(self.PART).columns
            rows = merged(stored.filter(F.col(self.PART).isin(parts)).drop(self.PART), changes).select(*columns)
            folder = f"{self.lake.path(self.layer, self.name)}_{uuid.uuid4().hex[:10]}"
            self._with_part(rows).repartition(self.PART).write.partitionBy(self.PART).parquet(folder)
            for part in parts:
                point_partition_at(self.lake, self.layer, self.name, self.PART, part, f"{folder}/{self.PART}={part}")
            self.lake.spark.catalog.refreshTable(self.lake.qualified(self.layer, self.name))
        return parts
