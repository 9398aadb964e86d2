"""A bounded sample of texts for training, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, texts: int, text: str = "text") -> DataFrame:
    """At most ``texts`` distinct non-null texts, those with the smallest hashes, as a table with one column ``text``."""
    hashed = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).filter("text is not null")
    last = hashed.select("hash").distinct().orderBy("hash").limit(texts).agg(F.max("hash")).first()[0]
    return hashed.filter(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash"]).select("text")
