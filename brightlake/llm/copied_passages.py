"""Passages copied from earlier documents, found by parsing every document relative to the others.

A relative Lempel-Ziv parse reads a text from the left as a chain of factors.
Each factor is copied from a reference text, and runs on for as long as the
reference does.  Here the reference is the whole corpus.  It is indexed by
its windows of ``LENGTH`` adjacent words, each with the earliest document that
holds it and its place there.  The index is dealt out in blocks by a hash of
the window, so that a common passage burdens no block more than a rare one.

Documents are kept in chunks.  A chunk asks every block about its distinct
windows and learns where earlier documents have them.  Then it parses its
documents: a factor starts at the first window with a source, and grows word
by word while the next window continues in the same source.  Where a factor
ends, the windows across its end have been looked up like all others, so no copy
is lost that two factors share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.near_duplicates import whole_groups
from brightlake.llm.words import Words, slabs, windows
from brightlake.session import read_source, work_dir

#: Words in the shortest factor.
LENGTH = 13
#: Bytes of text in a chunk, and for each block of the index.
CHUNK_BYTES, BLOCK_BYTES = 6 << 20, 4 << 20
#: Documents without an id count as later than all others.
_NO_ID = 2 ** 63 - 1

CHUNKS = "chunk long, ids array<long>, lengths array<long>, data binary"
ENTRIES = "block long, chunk long, windows binary, ids binary, places binary"
SOURCES = "block long, chunk long, entries binary, ids binary, places binary"
RESULT = ("doc_id long, n_words long, n_removed long, "
          "factors array<struct<start:bigint,length:bigint,source_id:bigint>>, kept string")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers that mostly rise in small steps, as their steps, all lowest bytes first."""
    steps = np.diff(numbers.astype("<i8"), prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8")[:, 0])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts in chunks, in each chunk by id."""
    number = TaskContext.get().partitionId() << 33
    for rows, texts in slabs(batches, CHUNK_BYTES):
        ids = rows["doc_id"].to_numpy(np.int64)
        order = np.argsort(ids, kind="stable")
        texts = [texts[i] for i in order]
        yield pd.DataFrame({"chunk": [number], "ids": [ids[order]], "lengths": [[len(t) for t in texts]],
                            "data": [zstandard.compress(b"".join(texts), 6)]})
        number += 1


class Chunk:
    """The words of a chunk and its distinct windows, in the order of the blocks that index them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, data: bytes, blocks: int) -> None:
        text = zstandard.decompress(data)
        ends = np.cumsum(lengths).tolist()
        self.ids = ids
        self.words = words = Words([text[a:b] for a, b in zip([0, *ends], ends)])
        letters = words.hashes()
        #: Where a window starts: all of it lies in one text.
        self.at = np.flatnonzero(words.text[LENGTH - 1:] == words.text[:max(len(words) - LENGTH + 1, 0)])
        names = windows(letters, LENGTH)[self.at]
        order = np.argsort(names, kind="stable")
        new = np.append(True, np.diff(names[order]) != 0)[:len(order)]
        # texts follow each other by id, so the first of equal windows is the earliest
        first = order[new]
        block = (windows(letters, LENGTH, other=True)[self.at[first]] % np.uint64(blocks)).astype(np.int64)
        by_block = np.lexsort((first, block))
        place = np.empty(len(first), np.int64)
        place[by_block] = np.arange(len(first))
        #: For each window, its number among the distinct ones.
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = place[np.cumsum(new) - 1]
        first = first[by_block]
        self.blocks, self.windows = block[by_block], names[first]
        #: The earliest document known to hold each window, and where, counted in words of the chunk that keeps it.
        self.places = self.at[first]
        self.sources = ids[words.text[self.places]]

    def parts(self) -> Iterator[tuple[int, slice]]:
        cuts = np.flatnonzero(np.diff(self.blocks, prepend=-1, append=-1)).tolist() if len(self.blocks) else []
        for a, b in zip(cuts, cuts[1:]):
            yield int(self.blocks[a]), slice(a, b)

    def learn(self, block: int, entries: np.ndarray, ids: np.ndarray, places: np.ndarray) -> None:
        at = np.searchsorted(self.blocks, block) + entries
        self.sources[at], self.places[at] = ids, places

    def factors(self) -> tuple[np.ndarray, ...]:
        """For each factor: the first of its words, their number and the id of its source."""
        source, place = self.sources[self.entry], self.places[self.entry]
        text = self.words.text[self.at]
        at = np.flatnonzero(source < self.ids[text])
        goes_on = ((np.diff(at) == 1) & (np.diff(text[at]) == 0) & (np.diff(source[at]) == 0) & (np.diff(place[at]) == 1))
        first = np.flatnonzero(np.append(True, ~goes_on)[:len(at)])
        last = np.append(first[1:], len(at))[:len(first)] - 1
        return self.at[at[first]], self.at[at[last]] - self.at[at[first]] + LENGTH, source[at[first]]


def _ask(blocks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, ids, lengths, data in zip(*[batch[c] for c in ("chunk", "ids", "lengths", "data")]):
                chunk = Chunk(ids, lengths, data, blocks)
                yield pd.DataFrame([(block, number, chunk.windows[part].tobytes(), _packed(chunk.sources[part]), _packed(chunk.places[part]))
                                    for block, part in chunk.parts()], columns=["block", "chunk", "windows", "ids", "places"])
    return run


def earliest(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries whose window a smaller id has as well, and for each of them the entry with the smallest."""
    order = np.argsort(names)
    same = np.diff(names[order]) == 0
    order = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
    order = order[np.lexsort((ids[order], names[order]))]
    new = np.append(True, np.diff(names[order]) != 0)[:len(order)]
    source = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = ids[source] < ids[order]
    return order[later], source[later]


def _answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk, the earliest place of its windows wherever another chunk has an earlier one."""
    for group in whole_groups(batches):
        names = [np.frombuffer(w, np.uint64) for w in group["windows"]]
        ids, places = (np.concatenate([_unpacked(x) for x in group[c]]) for c in ("ids", "places"))
        entry, source = earliest(np.concatenate(names), ids)
        order = np.argsort(entry)
        entry, source = entry[order], source[order]
        ends = np.cumsum([len(n) for n in names])
        rows = []
        for block, chunk, a, b in zip(group["block"], group["chunk"], np.append(0, ends), ends):
            low, high = np.searchsorted(entry, [a, b])
            if low < high:
                rows.append((block, chunk, _packed(entry[low:high] - a), _packed(ids[source[low:high]]), _packed(places[source[low:high]])))
        yield pd.DataFrame(rows, columns=["block", "chunk", "entries", "ids", "places"])


def _parse(blocks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, lengths, data, told in zip(*[batch[c] for c in ("ids", "lengths", "data", "told")]):
                chunk = Chunk(ids, lengths, data, blocks)
                for t in told if told is not None else ():
                    chunk.learn(t["block"], _unpacked(t["entries"]), _unpacked(t["ids"]), _unpacked(t["places"]))
                yield _parsed(chunk)
    return run


def _parsed(chunk: Chunk) -> pd.DataFrame:
    words = chunk.words
    start, length, source = chunk.factors()
    depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    gone = np.cumsum(depth)[:-1] > 0
    factors: list[list[tuple[int, ...]]] = [[] for _ in chunk.ids]
    text = words.text[start]
    for t, *factor in zip(text.tolist(), (start - words.bounds[text]).tolist(), length.tolist(), source.tolist()):
        factors[t].append(tuple(factor))
    removed = np.append(0, np.cumsum(gone))[words.bounds]
    return pd.DataFrame({
        "doc_id": pd.Series(chunk.ids).astype("Int64").mask(chunk.ids == _NO_ID), "n_words": np.diff(words.bounds),
        "n_removed": np.diff(removed), "factors": factors, "kept": [t.decode() for t in words.joined(~gone)]})


def remove_copied_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, factors, kept``.

    Words are separated by ASCII white space.  A word goes if it lies in
    ``LENGTH`` adjacent words that also stand, in this order, in a document
    with a smaller id; texts are compared as they came, not as they are left.
    ``factors`` tells where each copied passage starts, how long it is and
    which document it is copied from; factors may overlap.  ``kept`` holds the
    other words joined by one space.

    A null text is empty.  Rows without an id come after all others; rows with
    the same id do not affect each other.  Other columns don't matter.  An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "copied-passages")
    named = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    named.mapInPandas(_chunks, CHUNKS).write.option("compression", "none").parquet(folder)
    chunks = spark.read.schema(CHUNKS).parquet(folder)
    size = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    entries = chunks.mapInPandas(_ask(blocks), ENTRIES).repartition("block").sortWithinPartitions("block")
    told = (entries.mapInPandas(_answer, SOURCES)
            .groupBy("chunk").agg(F.collect_list(F.struct("block", "entries", "ids", "places")).alias("told")))
    return chunks.join(told, "chunk", "left").mapInPandas(_parse(blocks), RESULT)


def remove_copied_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages of 13 words and more that earlier documents hold."""
    return remove_copied_passages(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
