"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed length.  The distinct blocks are sorted and
numbered, so equal blocks, and only those, share an integer name.  Adjacent
names are then paired, and the distinct pairs numbered in the same way, until
one name is left for each document.  Two documents have the same number of
blocks and the same last name exactly when their texts are equal: names stand
for compared values, never for a digest that could collide.

Block hashes only route the work.  A block joins its name by hash where that
hash belongs to one distinct block, and by its characters otherwise.  Thus the
texts are shuffled once, after each task has dropped its own repeats, and a
text that makes up a third of the table costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.session import read_source, shared_root

#: Code points in a block; most documents fit into one.
BLOCK_CHARS = 16_384

#: Every run of white space except a single space, which stays as it is.
_UNEVEN_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def with_single_spaces(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def _blocks(text: Column, block_chars: int) -> Column:
    return (F.when(F.length(text) <= block_chars, F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))))


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """A name for each distinct ``block``: ``hash``, ``name`` and, only where two blocks share a hash, ``block``."""
    same_hash = Window.partitionBy("hash")
    return (blocks.select("hash", "block").distinct()
            .withColumn("_sharing", F.count(F.lit(1)).over(same_hash))
            .sortWithinPartitions("hash", "block")
            .select("hash", F.monotonically_increasing_id().alias("name"),
                    F.when(F.col("_sharing") > 1, F.col("block")).alias("block"))
            .checkpoint())


def _name_pairs(parts: DataFrame) -> DataFrame:
    """One round: ``parts`` (row, pos, name) with adjacent names replaced by the name of their pair."""
    even = F.col("pos") % 2 == 0
    pairs = (parts.groupBy("row", F.floor(F.col("pos") / 2).alias("pos"))
             .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                  F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
    names = (pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
             .withColumn("name", F.monotonically_increasing_id()).checkpoint())
    return pairs.join(names, ["left", "right"]).select("row", "pos", "name").checkpoint()


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after every run of ASCII white space
    has become one space; a null text counts as empty.  In each group of equal
    texts the row with the smallest id is kept; a null id comes last, and of
    rows that repeat the id as well exactly one is kept.  ``text_sha256`` is
    the digest of the text with single spaces.  An empty table gives no rows,
    and other columns of ``docs`` are not read.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), with_single_spaces(F.col(text)).alias("text"))
    cut = texts.select("doc_id", "text", _blocks(F.col("text"), block_chars).alias("blocks"))
    blocks = cut.select(F.explode("blocks").alias("block")).select(F.xxhash64("block").alias("hash"), "block")
    rows = cut.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                      F.sha2("text", 256).alias("text_sha256"),
                      F.transform("blocks", lambda b: F.xxhash64(b)).alias("hashes")).checkpoint()
    names = _name_blocks(blocks)
    places = rows.select("row", F.posexplode("hashes").alias("pos", "hash"))
    parts = places.join(names.filter(F.col("block").isNull()).drop("block"), "hash").select("row", "pos", "name")
    if not names.filter(F.col("block").isNotNull()).isEmpty():
        parts = parts.unionByName(_parts_by_content(texts, names, block_chars, rows))
    last = _last_names(rows, parts)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = (last.groupBy("n_blocks", "name")
              .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")).checkpoint())
    return (last.join(groups, ["n_blocks", "name"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def _parts_by_content(texts: DataFrame, names: DataFrame, block_chars: int, rows: DataFrame) -> DataFrame:
    """Named parts of those blocks whose hash belongs to several distinct blocks, joined by their characters."""
    shared = names.filter(F.col("block").isNotNull())
    # a document is found again by its digest: equal digests have the same blocks
    found = (texts.select(F.sha2("text", 256).alias("text_sha256"),
                          F.posexplode(_blocks(F.col("text"), block_chars)).alias("pos", "block"))
             .withColumn("hash", F.xxhash64("block")).join(shared, ["hash", "block"])
             .select("text_sha256", "pos", "name").distinct())
    return rows.select("row", "text_sha256").join(found, "text_sha256").select("row", "pos", "name")


def _last_names(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the number of blocks and the one name that is left after pairing."""
    sized = rows.select("row", "doc_id", "text_sha256", F.size("hashes").alias("n_blocks"))
    parts = parts.join(sized.select("row", "n_blocks"), "row").checkpoint()
    named = parts.filter(F.col("n_blocks") == 1).select("row", "name")
    parts = parts.filter(F.col("n_blocks") > 1).select("row", "pos", "name")
    most = sized.agg(F.max("n_blocks")).first()[0] or 1
    for _ in range((most - 1).bit_length()):
        parts = _name_pairs(parts)
    return sized.join(named.unionByName(parts.select("row", "name")), "row")


def find_exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_exact_duplicates(read_source(spark, source_dir, "documents"))
