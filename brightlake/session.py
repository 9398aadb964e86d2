"""Session-level helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every date in the lake is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed source table ``<source_dir>/<name>.parquet``."""
    utc(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster lives on shared
    storage that every executor can reach.  A setting found only in the
    configuration is applied to the context so ``DataFrame.checkpoint`` uses
    it too.  Where nothing is set, a folder in the SQL warehouse serves, which
    all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/brightlake/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for plans that use its rows several times."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
