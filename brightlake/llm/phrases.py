"""Phrases whose words stand together more often than chance would have it.

Adjacent words are counted by direct addresses.  The most frequent words are
numbered by frequency, which gathers their pairs in few square tiles of the
table of all pairs.  A tile that a part of the corpus fills well is counted as
a dense array, all other pairs as sorted coordinates.  Frequent pairs then are
numbered in their turn, and each with the word after it is counted the same
way, which gives the phrases of three words.

A phrase is at most as frequent as its parts.  A fixed number of bits, set for
every frequent word or pair, tells which phrases need no count.  With a larger
vocabulary more of the rare ones pass, and are dropped once they are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.llm.hashing import BYTE_VALUES, mixed
from brightlake.llm.words import Words, slabs
from brightlake.session import read_source, work_dir

#: Occurrences that make a phrase a candidate, and the share of them, in percent, in a longer one that makes it a mere part of that.
LEAST, PART = 10, 50
#: Phrases listed for each language.
LISTED = 2000
#: Words or pairs that are numbered by frequency, and the side of a tile.
RANKS, TILE = 1 << 14, 1 << 8
#: Bits that tell frequent words and pairs: 2 to this power.
_BITS = 25
_SLAB = 1 << 23

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(_PIECE_ENDS))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Pieces:
    """The lower-cased words of some texts; ``letters`` tells words apart, for each language anew."""

    def __init__(self, langs: list[str], texts: list[bytes]) -> None:
        self.words = Words(texts, b" \t" + _PIECE_ENDS)
        salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        salt = np.array([salts[lang] for lang in langs], np.uint64)
        self.letters = mixed(self.words.hashes(BYTE_VALUES[_LOWER]) + salt[self.words.text])
        self.piece = np.cumsum(_ENDS_PIECE[self.words.data])[self.words.starts]


def _slots(first, second):
    """The bit of a pair, or of a word and zero, by numbers or by columns of a table."""
    if isinstance(first, Column):
        return (F.shiftrightunsigned(first, 10).bitwiseXOR(F.shiftrightunsigned(second, 30))).bitwiseAND(F.lit((1 << _BITS) - 1))
    return (first >> np.uint64(10) ^ second >> np.uint64(30)) & np.uint64((1 << _BITS) - 1)


def _filter_of(frequent: DataFrame, first: Column, second: Column) -> np.ndarray:
    """The bits of all rows of ``frequent``; its size doesn't depend on them."""
    slot = _slots(first, second)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = frequent.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << _BITS - 6, np.uint64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


class Ranks:
    """Numbers by frequency for a bounded list of names."""

    def __init__(self, names: np.ndarray) -> None:
        self.order = np.argsort(names)
        self.names = names[self.order]

    def __call__(self, names: np.ndarray) -> np.ndarray:
        """The rank of each name, or -1."""
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, self.order[at], -1)


def tally(left: np.ndarray, right: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct pair and how often it occurs, given the ranks of its parts and its name at every place."""
    tiles = RANKS // TILE
    tile = np.where((left >= 0) & (right >= 0), left // TILE * tiles + right // TILE, tiles * tiles)
    dense = np.bincount(tile, minlength=tiles * tiles + 1) >= TILE * TILE // 4
    dense[-1] = False
    direct = dense[tile]
    at, rest = np.flatnonzero(direct), np.flatnonzero(~direct)
    address = (np.cumsum(dense) - 1)[tile[at]] * TILE ** 2 + left[at] % TILE * TILE + right[at] % TILE
    counts = np.bincount(address)
    place = np.zeros(len(counts), np.int64)
    place[address] = at
    cells = np.flatnonzero(counts)
    rest = rest[np.argsort(names[rest])]
    new = np.flatnonzero(np.append(True, np.diff(names[rest]) != 0)[:len(rest)])
    return np.append(place[cells], rest[new]), np.append(counts[cells], np.diff(np.append(new, len(rest))))


def _in_slabs(count: Callable[[list[str], Pieces], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in slabs(batches, _SLAB):
            langs = rows["lang"].tolist()
            yield count(langs, Pieces(langs, texts))
    return run


def _count_words(langs: list[str], pieces: Pieces) -> pd.DataFrame:
    names, at, times = np.unique(pieces.letters, return_index=True, return_counts=True)
    words = pieces.words
    text = _LOWER[words.data].tobytes()
    return pd.DataFrame({
        "lang": [langs[i] for i in words.text[at].tolist()],
        "word": [text[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.stops[at].tolist())],
        "name": names.view(np.int64), "times": times})


def _name(part: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A name for each part of a phrase followed by a word."""
    return mixed(part + mixed(word))


def _count_phrases(length: int, parts: Ranks, last: Ranks, bits: np.ndarray) -> Callable[[list[str], Pieces], pd.DataFrame]:
    """Counts phrases of ``length`` words, 2 or 3, each as a frequent part and a last word."""
    def count(langs: list[str], pieces: Pieces) -> pd.DataFrame:
        letters = pieces.letters
        if length == 2:
            part, slots = letters, _slots(letters, np.uint64(0))
        else:
            part, slots = _name(letters[:-1], letters[1:]), _slots(letters[:-1], letters[1:])
        frequent = _passes(bits, slots)
        whole = pieces.piece[length - 1:] == pieces.piece[:max(len(letters) - length + 1, 0)]
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & whole) if len(whole) else np.zeros(0, np.int64)
        word = letters[at + length - 1]
        place, times = tally(parts(part[at]), last(word), _name(part[at], word))
        return pd.DataFrame({f"w{i + 1}": letters[at[place] + i].view(np.int64) for i in range(length)} | {"times": times})
    return count


def _top(counted: DataFrame, *names: str) -> list[np.ndarray]:
    """The names of the most frequent rows, a bounded number of them, by frequency."""
    rows = counted.orderBy(F.desc("times"), *names).limit(RANKS).select(*names).toPandas()
    return [rows[name].to_numpy(np.int64).view(np.uint64) for name in names]


def _score(left: str, right: str) -> Column:
    """1,000,000 a^2 / (left * right), rounded down, in integers of up to 38 digits."""
    return F.expr(f"(CAST(a AS DECIMAL(19,0)) * CAST(a AS DECIMAL(19,0)) * 1000000BD) "
                  f"div (CAST({left} AS DECIMAL(19,0)) * CAST({right} AS DECIMAL(19,0)))")


def score_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Frequent phrases with ``a, l, r`` and ``score``, without mere parts of longer ones.

    ``words`` has ``lang, word, name, times``; the others name their words ``w1, w2`` and ``w3``.
    """
    named = lambda i: words.select(F.col("name").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("times").alias(f"f{i}"))
    first = words.select("lang", F.col("name").alias("w1"), F.col("word").alias("word1"), F.col("times").alias("f1"))
    inside = (triples.select("w1", "w2", "times").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "times"))
              .groupBy("w1", "w2").agg(F.max("times").alias("longer")))
    two = (pairs.withColumnRenamed("times", "a").join(inside, ["w1", "w2"], "left")
           .filter(F.col("longer").isNull() | (100 * F.col("longer") < PART * F.col("a")))
           .join(first, "w1").join(named(2), "w2")
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), _score("f1", "f2").alias("score")))
    three = (triples.withColumnRenamed("times", "a")
             .join(pairs.withColumnRenamed("times", "f12"), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("times").alias("f23")), ["w2", "w3"])
             .join(first, "w1").join(named(2), "w2").join(named(3), "w3")
             .withColumn("s1", _score("f1", "f23")).withColumn("s2", _score("f12", "f3")))
    early = F.col("s1") <= F.col("s2")
    three = three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                         F.when(early, F.col("f1")).otherwise(F.col("f12")).alias("l"),
                         F.when(early, F.col("f23")).otherwise(F.col("f3")).alias("r"), F.least("s1", "s2").alias("score"))
    return two.unionByName(three)


def rank_phrases(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``LISTED`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) and separated by spaces and tabs; punctuation
    and line ends break a text into pieces that no phrase crosses.  A phrase has
    two or three words and occurs ``a`` times, at least ``LEAST``.  It is cut
    into two parts, found ``l`` and ``r`` times, so that its score a^2 / (l r), in
    millionths, is least.  Phrases with at least ``PART`` percent of their
    occurrences inside one longer candidate are left out.  ``n`` counts the words
    of the language; ties go to the more frequent phrase, then by its bytes.

    Null languages count as ``und``, null texts as empty; repeated rows count
    each time, other columns don't matter, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))

    def kept(counted: DataFrame, name: str) -> DataFrame:
        by = [c for c in counted.columns if c != "times"]
        counted.groupBy(*by).agg(F.sum("times").alias("times")).filter(F.col("times") >= (1 if name == "words" else LEAST)).write.parquet(f"{folder}/{name}")
        return spark.read.schema(counted.schema).parquet(f"{folder}/{name}")

    counts = kept(rows.mapInPandas(_in_slabs(_count_words), "lang string, word string, name long, times long"), "words")
    words = counts.filter(F.col("times") >= LEAST)
    ranks = Ranks(*_top(words, "name"))
    count = _count_phrases(2, ranks, ranks, _filter_of(words, F.col("name"), F.lit(0)))
    pairs = kept(rows.mapInPandas(_in_slabs(count), "w1 long, w2 long, times long"), "pairs")
    count = _count_phrases(3, Ranks(_name(*_top(pairs, "w1", "w2"))), ranks, _filter_of(pairs, F.col("w1"), F.col("w2")))
    triples = kept(rows.mapInPandas(_in_slabs(count), "w1 long, w2 long, w3 long, times long"), "triples")

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    listed = score_phrases(words, pairs, triples).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= LISTED)
    sizes = counts.groupBy("lang").agg(F.sum("times").alias("n"))
    return listed.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def rank_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return rank_phrases(read_source(spark, source_dir, "documents"))
