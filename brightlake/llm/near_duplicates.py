"""Near duplicates by MinHash with tensored banding, verified on full shingle sets.

A text is the set of its runs of a few adjacent words.  Two small collections
of hashes are taken of each set, each hash joining two minima.  A table key is
a pair with one hash from either collection, so 48 minima give 144 keys, for
which plain bands would take 576.  Tables are kept by their first hash alone,
and the second is compared among the texts that share the first.

Texts that meet under some key and whose minima agree often enough are joined
into families.  Within a family all sets are compared exactly.  This follows
links from text to text and compares each text only with those not yet reached,
so close copies cost little and no link within a family is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.hashing import BYTE_VALUES, SpanHashes, mixed
from brightlake.operators.components import connected_components
from brightlake.session import read_source, shared_root

#: Hashes in each of the two collections, and minima in each hash.
HASHES, MINIMA = 12, 2
#: How far the share of agreeing minima may lie below the similarity: five standard deviations.
SLACK = 0.27
#: Texts under one hash, and shingles in one family, that one task compares at a time.
BUCKET_ROWS, FAMILY_SHINGLES = 4096, 2_000_000

_SEEDS = np.random.default_rng(7).integers(1, 2 ** 63, 2 * HASHES * MINIMA, dtype=np.uint64) | np.uint64(1)
#: Capital letters count as small ones.
_BYTE_VALUES = BYTE_VALUES.copy()
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed at a time.
_SLAB = 1 << 21


def _word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in ``joined``, and where the words start.  A-Z count as a-z."""
    data = np.frombuffer(joined, np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, stops = edges[::2], edges[1::2]
    return SpanHashes(data, _BYTE_VALUES).spans(starts, stops), starts


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, all of them, and one without words has none.
    """
    sets: list[np.ndarray] = []
    encoded = [(t or "").encode() for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (size == 0 or size + len(encoded[last]) <= _SLAB):
            size += len(encoded[last]) + 1
            last += 1
        slab = encoded[first:last]
        hashes, starts = _word_hashes(b" ".join(slab))
        bounds = np.searchsorted(starts, np.cumsum([0, *[len(x) + 1 for x in slab]]))
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for j in range(words):
            runs = runs * _STEP + hashes[j:len(runs) + j]
        runs = mixed(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                sets.append(np.unique(runs[a:b - words + 1]))
            else:
                whole = blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
                sets.append(np.frombuffer(whole, np.uint64) if b > a else np.zeros(0, np.uint64))
        first = last
    return sets


SKETCH = "n_shingles long, set_key binary, tables array<long>, minima binary"


def _sketches(words: int):
    @F.pandas_udf(SKETCH)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for at in range(0, len(texts), 512):
                sets = shingle_sets(list(texts[at:at + 512]), words)
                full = [s for s in sets if len(s)]
                if full:
                    joined, starts = np.concatenate(full), np.cumsum([0, *[len(s) for s in full[:-1]]])
                    minima = np.stack([np.minimum.reduceat(joined * seed, starts) for seed in _SEEDS], 1)
                    numbers = np.arange(HASHES, dtype=np.uint64)
                    tables = mixed(mixed(minima[:, :HASHES] + numbers) + minima[:, HASHES:2 * HASHES]).view(np.int64)
                    low = mixed(minima).astype(np.uint8)
                found = 0
                for s in sets:
                    if len(s):
                        out.append((len(s), blake2b(s.tobytes(), digest_size=16).digest(), tables[found], low[found].tobytes()))
                        found += 1
                    else:
                        out.append((0, None, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "set_key", "tables", "minima"])
    return run


def spanning_edges(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all of ``size`` items that are connected; ``near(i, rest)`` tells which of ``rest`` link with i."""
    edges: list[tuple[int, int]] = []
    rest, reached = np.arange(size), []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
        hit = near(i, rest)
        new = rest[hit].tolist()
        edges += [(i, j) for j in new]
        reached += new
        rest = rest[~hit]
    return edges


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each ``block`` together, from batches in which blocks follow each other."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        cuts = [0, *(np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.iloc[a:b]
            if held and held[-1]["block"].iat[0] != part["block"].iat[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _edges_in_groups(near_in: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a: list[int] = []
        b: list[int] = []
        for group in whole_groups(batches):
            if len(group) > 1:
                rows = group["row"].to_numpy()
                for i, j in spanning_edges(len(group), near_in(group)):
                    a.append(rows[i])
                    b.append(rows[j])
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b}, dtype="int64")
    return run


def _alike(least_agreement: float):
    """Texts under one hash that also share a hash of the other collection and agree in enough minima."""
    def near_in(group: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        minima = np.frombuffer(b"".join(group["minima"]), np.uint8).reshape(len(group), -1)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            same = minima[rest] == minima[i]
            second = same[:, 2 * HASHES:3 * HASHES] & same[:, 3 * HASHES:]
            return (same.mean(1) >= least_agreement) & second.any(1)
        return near
    return near_in


def _similar(words: int, percent: int):
    """Texts whose full shingle sets are similar enough."""
    def near_in(group: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = shingle_sets(list(group["text"]), words)
        sizes = np.array([len(s) for s in sets])
        # shingles of one text alone cannot be shared, the others get a bit each
        _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        bit = np.cumsum(counts > 1) - 1
        width = -(-int(bit[-1] + 1) // 64) * 8
        bits, at = np.zeros((len(sets), width), np.uint8), 0
        for row, size in zip(bits, sizes.tolist()):
            own = places[at:at + size]
            flags = np.zeros(width * 8, bool)
            flags[bit[own[counts[own] > 1]]] = True
            row[:] = np.packbits(flags)
            at += size
        bits = bits.view(np.uint64)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            near = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
            some = rest[near]
            shared = np.bitwise_count(bits[some] & bits[i]).sum(1, dtype=np.int64)
            near[near] = 100 * shared >= percent * (sizes[some] + sizes[i] - shared)
            return near
        return near
    return near_in


def _in_blocks(rows: DataFrame, key: str, weight: Column, limit: int) -> DataFrame:
    """``rows`` with ``block``, so that each two rows with one ``key`` meet in a block of limited weight.

    A key that is too heavy is dealt into parts, and every two parts make a
    block.  Rows of a light key, the usual case, stay single.
    """
    parts = (rows.groupBy(key).agg(F.sum(weight).alias("_weight"), F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
             .select(key, F.ceil(F.col("_weight") / limit).cast("int").alias("_parts")))
    part = F.pmod(F.xxhash64("row"), F.col("_parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (rows.join(parts, key).withColumn("_part", part).withColumn("_other", others)
            .withColumn("block", F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other")))
            .drop("_parts", "_part", "_other"))


def _linked(blocks: DataFrame, near_in: Callable) -> DataFrame:
    return blocks.repartition("block").sortWithinPartitions("block").mapInPandas(_edges_in_groups(near_in), "a long, b long")


def text_content(doc_id: str, text: str) -> Column:
    """A 64-bit hash of a row's id and text, by which rows can be found again."""
    return F.xxhash64(F.col(doc_id), F.col(doc_id).isNull(), F.col(text))


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept, group, content``.

    Texts are linked when their sets of ``words``-word shingles share at least
    ``percent`` percent of their union.  A-Z count as a-z, and words are what
    lies between ASCII white space.  ``component_id`` is the smallest id that
    can be reached over links, and the row with that id is kept.  A text
    without words, or a null one, is linked with nothing.  Null ids count only
    where no text of a group has another; repeated rows share their result, and
    an empty table gives no rows.  ``group`` is a number of the component that
    null ids do not blur, and ``content`` is that of ``text_content``.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        text_content(doc_id, text).alias("content"))
    rows = (texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "content", _sketches(words)("text").alias("s"))
            .select("row", "doc_id", "content", "s.*").checkpoint())
    # texts with the same set are one from here on
    sets = rows.filter("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("row")).checkpoint()
    firsts = rows.join(sets.select("row"), "row")
    tables = firsts.select("row", "minima", F.explode("tables").alias("table"))
    met = _linked(_in_blocks(tables, "table", F.lit(1), BUCKET_ROWS), _alike(percent / 100 - SLACK))
    families = connected_components(met, "a", "b").select(F.col("node").alias("row"), F.col("component").alias("family"))
    members = firsts.select("row", "content", "n_shingles").join(families, "row")
    members = _in_blocks(members, "family", F.col("n_shingles") + 500, FAMILY_SHINGLES).select("row", "content", "block")
    links = _linked(members.join(texts.select("content", "text"), "content").drop("content"), _similar(words, percent))
    components = connected_components(links, "a", "b").withColumnRenamed("node", "row")
    groups = sets.join(components, "row", "left").select("set_key", F.coalesce("component", "row").alias("group"))
    placed = rows.join(groups, "set_key", "left").select("doc_id", "n_shingles", "content", F.coalesce("group", "row").alias("group"))
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "group").select("doc_id", "n_shingles", "component_id",
                                              F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "group", "content")


def find_near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 percent in common."""
    return find_near_duplicates(read_source(spark, source_dir, "documents"), words=3, percent=85).drop("group", "content")
