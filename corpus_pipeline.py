"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor never costs more than one
stage.

All stages but the last return the columns they got, whatever their names, and
an empty table stays empty.  A null text counts as empty, which the quality
rules reject.  Rows that repeat id and text are duplicates of each other, and
one of them stays.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm import exact_duplicates, near_duplicates, packing, quality, secret_scan
from brightlake.session import read_source, work_dir


def _of_rows(docs: DataFrame, contents: DataFrame, content: Column, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose ``content`` is listed in ``contents``; with ``once``, one row for each."""
    key = "content"
    while key in docs.columns:
        key += "_"
    listed = contents.select(F.col("content").alias(key)).distinct()
    rows = docs.withColumn(key, content).join(listed, key, "left_semi")
    # with the id, two documents whose contents share a hash both stay
    return (rows.dropDuplicates([key, "doc_id"]) if once else rows).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_documents(docs).filter("kept")
    return _of_rows(docs, judged, quality.row_content("doc_id", "text", "lang", "source"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    content = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text_sha256")
    kept = exact_duplicates.find_exact_duplicates(docs).filter("kept").select(content.alias("content"))
    digest = F.sha2(exact_duplicates.with_single_spaces(F.col("text")), 256)
    return _of_rows(docs, kept, F.xxhash64("doc_id", F.col("doc_id").isNull(), digest), once=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 percent of their five-word shingles."""
    kept = (near_duplicates.find_near_duplicates(docs).filter("kept")
            .groupBy("group").agg(F.min("content").alias("content")))
    return _of_rows(docs, kept, near_duplicates.text_content("doc_id", "text"), once=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mask."""
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    clean = found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secret_spans")))
    changed = F.size("secret_spans") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with their ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, over the documents in ``sf_dir``."""
    docs = read_source(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
