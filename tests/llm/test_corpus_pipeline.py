import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


def test_whole_run(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    pieces = pipeline.run(spark, sf01)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_stages_on_odd_rows(spark):
    dice = np.random.default_rng(1)
    prose = [" ".join(f"word{w}" for w in dice.integers(0, 5000, 80)) for _ in range(6)]
    secret = hashlib.sha256(b"made up").hexdigest()  # a made-up token
    texts = [prose[0], prose[0], prose[0].replace(" ", "  "), prose[0] + " more", prose[1], prose[2] + f" token={secret}", None, "", prose[3]]
    rows = [(i, t, None if i == 4 else "en", None, len(t or ""), "extra") for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose[4], "en", "s", 1, None), (None, prose[5], "en", "s", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `group` string").withColumn("content", F.lit("own"))
    want = [[None, None, 0, 1, 2, 3, 4, 4, 5, 8], [None, None, 0, 3, 4, 5, 8], [None, None, 0, 4, 5, 8], [None, None, 0, 4, 5, 8]]
    for (_, stage), ids in zip(pipeline.STAGES, want):
        kept = stage(spark, docs, "").checkpoint()
        assert kept.columns == docs.columns
        assert sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is not None, i)) == ids
        docs = kept
    assert not docs.filter(F.col("text").contains(secret)).count()
    assert docs.filter("doc_id = 5").first().text.endswith(" [secret]")
    last = pipeline.STAGES[-1][1](spark, docs, "")
    assert last.select("doc_id").distinct().count() == 5
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
