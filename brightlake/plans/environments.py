"""Setting up an environment: its layers in storage locations of their own, filled and verified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.lake import Lake
from brightlake.plans.lakehouse import load_lake
from brightlake.session import work_dir
from brightlake.sources.topic import read_messages

#: The tables that a full run over the clickstream fills.
CLICK_TABLES = [("bronze", "click_events"), ("silver", "click_events"), ("silver", "click_quarantine"), ("gold", "daily_kpis")]


def verify_storage(lake: Lake, tables: list[tuple[str, str]]) -> DataFrame:
    """Per table: its rows by name (``rows``) and in the files below its layer's storage location (``stored_rows``).

    The two differ where a table's files lie elsewhere, or where files are not listed in the catalog.
    """
    spark, locations = lake.spark, lake.storage_locations()
    counts = []
    for layer, name in tables:
        location = f"{layer}_location"
        listed = spark.table(lake.qualified(layer, name)).select(F.lit(1).alias("rows"), F.lit(0).alias("stored_rows"))
        stored = spark.read.parquet(f"{locations[location]}/{name}").select(F.lit(0).alias("rows"), F.lit(1).alias("stored_rows"))
        # a table without rows still gives a row of zeros
        sums = listed.unionByName(stored).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "stored_rows")])
        counts.append(sums.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                  F.lit(location).alias("location_name"), "rows", "stored_rows"))
    return reduce(DataFrame.unionByName, counts)


def lake_setup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a dev environment with one storage root for each layer, fill it from the clickstream and verify it."""
    root = work_dir(spark, "environment")
    lake = Lake(spark, root, "dev", namespace=f"dev_{root.rsplit('-', 1)[1]}",
                roots={layer: f"{root}/{layer}-storage" for layer in ("bronze", "silver", "gold")})
    lake.setup()
    load_lake(lake, read_messages(spark, source_dir))
    return verify_storage(lake, CLICK_TABLES)
