"""Repeated passages removed by longest previous factors in suffix order.

The longest previous factor of a position is the longest string there that
also starts in an earlier document.  Among suffixes in lexicographic order it
is shared with the nearest one before or after that belongs to an earlier
document.  Where it reaches the least length of a passage, the passage goes;
the first document that holds it keeps it.

Only the first ``LENGTH`` bytes of a suffix matter, so suffixes can be sorted
in blocks, by a value that equal beginnings share: the least hash of the short
strings in them.  Documents are kept in chunks.  Each chunk first tells which of
these values it holds, and learns which others hold them too.  Only suffixes
with shared values are then sent on and sorted.  A chunk sends equal stretches
of text once, for its earliest document, so that a passage that all documents
share reaches the sorting task once for each chunk.  Next to such a passage each
document has a stretch of its own under the same value.  Suffixes of values that
frequent are sent one by one, each to the block that a hash of its first
``LENGTH`` bytes names, and so spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.hashing import SpanHashes
from brightlake.llm.near_duplicates import whole_groups
from brightlake.session import read_source, work_dir

#: Bytes in the shortest passage, and in the strings whose hashes are compared.
LENGTH, GRAM = 50, 26
#: Bytes of text in a chunk, and for each task that sorts suffixes.
CHUNK_BYTES, BLOCK_BYTES = 4 << 20, 8 << 20
#: Where the words of eight bytes start that cover a suffix's first ``LENGTH`` bytes; the last two may overlap.
WORD_OFFSETS = [*range(0, LENGTH - 8, 8), LENGTH - 8]
_NO_ID = np.iinfo(np.int64).max
_BYTE_BOUNDS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)

CHUNKS = "chunk long, doc_ids array<long>, lengths array<long>, data binary"
#: ``data`` is compressed here and in stretches, as it is shuffled several times.
#: Stretches of text: where each starts in its chunk, how many suffixes it holds, and their documents' ids.
STRETCHES = "block long, chunk long, starts binary, counts binary, ids binary, data binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 33
    ids: list[int | None] = []
    texts: list[bytes] = []
    size = 0

    def chunk() -> pd.DataFrame:
        return pd.DataFrame({"chunk": [number], "doc_ids": [ids], "lengths": [[len(t) for t in texts]], "data": [zstandard.compress(b"".join(texts))]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(None if pd.isna(doc_id) else int(doc_id))
            texts.append((text or "").encode())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield chunk()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield chunk()


class Stretches:
    """The suffixes of a chunk that are long enough, in runs whose beginnings share their least hash."""

    def __init__(self, lengths: np.ndarray, data: bytes) -> None:
        text = np.frombuffer(data, np.uint8)
        n = len(text) - LENGTH + 1
        self.starts = self.counts = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.uint64)
        if n < 1:
            return
        self.hashes = SpanHashes(text)
        least, width = self.hashes.every(GRAM), 1
        while 2 * width <= LENGTH - GRAM + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = LENGTH - GRAM + 1 - width
        least = np.minimum(least[:-rest], least[rest:]) if rest else least
        fits = np.arange(n) + LENGTH <= np.repeat(np.cumsum(lengths), lengths)[:n]
        joins = fits[1:] & fits[:-1] & (least[1:] == least[:-1])
        self.starts = np.flatnonzero(fits & ~np.concatenate([[False], joins]))
        self.counts = np.flatnonzero(fits & ~np.concatenate([joins, [False]])) + 1 - self.starts
        self.values = least[self.starts]

    def blocks(self, blocks: int) -> np.ndarray:
        return (self.values % np.uint64(blocks)).astype(np.int64)


def _by_block(order: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The parts of ``order`` for each block; ``blocks`` rise along it."""
    for part in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(order) else []:
        yield int(blocks[part[0]]), part


def _tell_values(blocks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, lengths, data in zip(batch["chunk"], batch["lengths"], batch["data"]):
                found = Stretches(np.asarray(lengths, np.int64), zstandard.decompress(data))
                _, first, counts = np.unique(found.values, return_index=True, return_counts=True)
                of = found.blocks(blocks)
                short = (found.values >> np.uint64(32)).astype(np.uint32)
                order = np.argsort(of[first], kind="stable")
                first, counts, at, rows = first[order], counts[order].astype(np.uint32), 0, []
                for block, part in _by_block(first, of):
                    rows.append((block, chunk, short[part].tobytes(), counts[at:at + len(part)].tobytes()))
                    at += len(part)
                yield pd.DataFrame(rows, columns=["block", "chunk", "values", "counts"])
    return run


def _shared_values(frequent: int):
    """For each block and chunk, the values that other chunks hold as well, and which of them start over ``frequent`` stretches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches):
            told = [np.frombuffer(v, np.uint32) for v in group["values"]]
            parts = [np.unique(v) for v in told]
            values, chunks = np.unique(np.concatenate(parts), return_counts=True)
            told, counts = np.concatenate(told), np.frombuffer(b"".join(group["counts"]), np.uint32)
            several = counts > 1
            stretches = chunks + np.bincount(np.searchsorted(values, told[several]), counts[several] - 1, len(values))
            shared, heavy = values[chunks > 1], values[(chunks > 1) & (stretches > frequent)]
            within = lambda some: [np.intersect1d(p, some, assume_unique=True).tobytes() for p in parts]
            yield pd.DataFrame({"chunk": group["chunk"].to_numpy(), "block": group["block"].to_numpy(),
                                "values": within(shared), "frequent": within(heavy)})
    return run


def _packed(ranges: np.ndarray) -> bytes:
    return ranges.astype("<i8").tobytes()


def _places_within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _told(key: np.ndarray, told: list[dict], which: str) -> np.ndarray:
    """Which of ``key`` are among the values that a chunk was told of."""
    known = [np.frombuffer(t[which], np.uint32).astype(np.uint64) | np.uint64(t["block"]) << np.uint64(32) for t in told]
    return np.isin(key, np.concatenate(known)) if known else np.zeros(len(key), bool)


def _send_stretches(blocks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, ids, lengths, data, told in zip(*[batch[c] for c in ("chunk", "doc_ids", "lengths", "data", "told")]):
                data = zstandard.decompress(data)
                found = Stretches(np.asarray(lengths, np.int64), data)
                if not len(found.values):
                    continue
                ids = np.array([_NO_ID if pd.isna(i) else i for i in ids], np.int64)
                ids = ids[np.searchsorted(np.cumsum(lengths), found.starts, side="right")]
                of = found.blocks(blocks)
                key = of.astype(np.uint64) << np.uint64(32) | found.values >> np.uint64(32)
                shared, frequent = _told(key, told, "values"), _told(key, told, "frequent")
                # values that several documents of this chunk hold
                order = np.lexsort((ids, key))
                new = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) > 0]))
                several = ids[order[new]] != ids[order[np.append(new[1:], len(order)) - 1]]
                shared[order] |= np.repeat(several, np.diff(np.append(new, len(order))))
                at = np.flatnonzero(shared)
                if not len(at):
                    continue
                starts, counts, ids, of, frequent = found.starts[at], found.counts[at], ids[at], of[at], frequent[at]
                if frequent.any():
                    single = np.repeat(starts[frequent], counts[frequent]) + _places_within(counts[frequent])
                    ids = np.concatenate([ids[~frequent], np.repeat(ids[frequent], counts[frequent])])
                    named = found.hashes.spans(single, single + LENGTH) % np.uint64(blocks)
                    of = np.concatenate([of[~frequent], named.astype(np.int64)])
                    starts = np.concatenate([starts[~frequent], single])
                    counts = np.concatenate([counts[~frequent], np.ones(len(single), np.int64)])
                # of equal stretches the one in the earliest document is sent, the later ones go right here
                stops = starts + counts + LENGTH - 1
                same = found.hashes.spans(starts, stops)
                order = np.lexsort((ids, same))
                new = np.concatenate([[True], np.diff(same[order]) > 0])
                later = np.zeros(len(order), bool)
                later[order] = ids[order] > ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
                gone = np.stack([starts[later], stops[later]], 1)
                sent = np.flatnonzero(~later)
                rows = [(chunk % blocks, chunk, _packed(gone), None, None, None)]
                text = np.frombuffer(data, np.uint8)
                for block, part in _by_block(sent[np.argsort(of[sent], kind="stable")], of):
                    pieces = b"".join([text[a:b].tobytes() for a, b in zip(starts[part].tolist(), stops[part].tolist())])
                    rows.append((block, chunk, _packed(starts[part]), _packed(counts[part]), _packed(ids[part]), zstandard.compress(pieces)))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in STRETCHES.split(", ")])
    return run


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1.

    All places climb a tree of minima together until a part to their left holds
    a smaller value, and go down to the last such value in it.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        if len(tree[-1]) % 2:
            tree[-1] = np.append(tree[-1], _NO_ID)
        tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
    nearest = np.full(len(values), -1)
    places = node = np.arange(len(values))
    for height, level in enumerate(tree[:-1]):
        ends = (node % 2 == 1) & (level[node - 1] < values[places])
        at, own = node[ends] - 1, values[places[ends]]
        for lower in reversed(tree[:height]):
            at = 2 * at + 1
            at -= lower[at] >= own
        nearest[places[ends]] = at
        places, node = places[~ends], node[~ends] // 2
    return nearest


def _in_suffix_order(words: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The lexicographic order of ``suffixes`` that differ in their first ``LENGTH`` bytes; ``words`` has the eight bytes at each place."""
    key = words[suffixes].astype(np.uint64)
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    for offset in WORD_OFFSETS[1:]:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        key = words[suffixes[order[tied]] + offset].astype(np.uint64)
        again = np.lexsort((key, np.cumsum(new[tied])))
        order[tied] = order[tied[again]]
        new[tied[1:]] |= np.diff(key[again]) != 0
    return order


def _common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes ``a`` and ``b`` have in common at their start, up to ``LENGTH``."""
    lengths, equal = np.full(len(a), LENGTH), np.arange(len(a))
    for offset in WORD_OFFSETS:
        apart = words[a[equal] + offset].astype(np.uint64) ^ words[b[equal] + offset].astype(np.uint64)
        ends = apart != 0
        lengths[equal[ends]] = offset + 8 - np.searchsorted(_BYTE_BOUNDS, apart[ends], side="right")
        equal = equal[~ends]
    return lengths


def previous_factors(data: bytes, suffixes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The longest previous factor of each of ``suffixes``, given their documents' ids; lengths end at ``LENGTH``.

    Suffixes with equal beginnings take one place in suffix order, with the
    least of their ids.  Later documents there have a factor of full length.
    The earliest one shares its factor with the nearest place before or after
    that has a smaller id.
    """
    if not len(suffixes):
        return np.zeros(0, np.int64)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    whole = SpanHashes(np.frombuffer(data, np.uint8)).every(LENGTH)[suffixes]
    by_hash = np.argsort(whole)
    first = np.flatnonzero(np.append(True, np.diff(whole[by_hash]) != 0))
    least, string = np.minimum.reduceat(ids[by_hash], first), suffixes[by_hash[first]]
    order = _in_suffix_order(words, string)
    string, ranked = string[order], least[order]
    factors = np.zeros(len(order), np.int64)
    for near in nearest_smaller(ranked), len(order) - 1 - nearest_smaller(ranked[::-1])[::-1]:
        some = np.flatnonzero((near >= 0) & (near < len(order)))
        factors[some] = np.maximum(factors[some], _common_prefix(words, string[some], string[near[some]]))
    of_string = np.empty_like(factors)
    of_string[order] = factors
    sizes = np.diff(np.append(first, len(by_hash)))
    lengths = np.empty(len(by_hash), np.int64)
    lengths[by_hash] = np.where(ids[by_hash] > np.repeat(least, sizes), LENGTH, np.repeat(of_string, sizes))
    return lengths


def _find_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte ranges of each chunk that repeat earlier documents."""
    for group in whole_groups(batches):
        ready = group["data"].isna()
        chunks, ranges = group["chunk"][ready].tolist(), group["starts"][ready].tolist()
        group = group[~ready]
        if len(group):
            numbers = lambda column: [np.frombuffer(x, "<i8") for x in group[column]]
            starts, counts, ids = numbers("starts"), numbers("counts"), numbers("ids")
            sizes = [int(c.sum()) for c in counts]
            counts_all = np.concatenate(counts)
            within = _places_within(counts_all)
            offsets = np.cumsum(counts_all + LENGTH - 1) - (counts_all + LENGTH - 1)
            found = previous_factors(b"".join(map(zstandard.decompress, group["data"])), np.repeat(offsets, counts_all) + within,
                                     np.repeat(np.concatenate(ids), counts_all)) >= LENGTH
            places = np.repeat(np.concatenate(starts), counts_all) + within
            for chunk, a, b in zip(group["chunk"].tolist(), np.cumsum(sizes) - sizes, np.cumsum(sizes)):
                hits = np.sort(places[a:b][found[a:b]])
                if len(hits):
                    gaps = np.flatnonzero(np.diff(hits) > 1)
                    chunks.append(chunk)
                    ranges.append(_packed(np.stack([hits[np.append(0, gaps + 1)], hits[np.append(gaps, len(hits) - 1)] + LENGTH], 1)))
        yield pd.DataFrame({"chunk": chunks, "ranges": ranges}).astype({"chunk": "int64"})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, lengths, data, told in zip(*[batch[c] for c in ("doc_ids", "lengths", "data", "told")]):
            text = np.frombuffer(zstandard.decompress(data), np.uint8)
            ranges = np.concatenate([np.frombuffer(r, "<i8") for r in told] or [np.zeros(0, np.int64)]).reshape(-1, 2)
            depth = np.bincount(ranges[:, 0], minlength=len(text) + 1) - np.bincount(ranges[:, 1], minlength=len(text) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            rows, at = [], 0
            for doc_id, length in zip(ids, lengths):
                own = gone[at:at + length]
                removed = int(own.sum())
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0
                kept = text[at:at + length]
                rows.append((None if pd.isna(doc_id) else int(doc_id), length, removed, spans, (kept[~own] if removed else kept).tobytes()))
                at += length
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield frame.astype({"doc_id": "Int64"})


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Every byte goes that is covered by a string of ``LENGTH`` bytes which also
    starts in a document with a smaller id.  Texts are taken as UTF-8, ``kept``
    holds the bytes that are left, which may cut a character, and ``n_spans``
    counts the removed runs.  A null text is empty.  Null ids come after all
    others; rows with the same id do not affect each other.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named.mapInPandas(_chunks, CHUNKS).write.option("compression", "zstd").parquet(folder)
    chunks = spark.read.parquet(folder)
    size = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    blocks = 1 << (size // BLOCK_BYTES).bit_length()
    together = lambda rows: rows.repartition("block").sortWithinPartitions("block")
    values = together(chunks.select("chunk", "lengths", "data").mapInPandas(_tell_values(blocks), "block long, chunk long, values binary, counts binary"))
    shared = values.mapInPandas(_shared_values(BLOCK_BYTES // (16 * LENGTH)), "chunk long, block long, values binary, frequent binary")
    told = shared.groupBy("chunk").agg(F.collect_list(F.struct("block", "values", "frequent")).alias("told"))
    none = lambda kind: F.coalesce("told", F.array().cast(kind))
    stretches = (chunks.join(told, "chunk", "left").withColumn("told", none("array<struct<block:bigint,values:binary,frequent:binary>>"))
                 .mapInPandas(_send_stretches(blocks), STRETCHES))
    found = together(stretches).mapInPandas(_find_passages, "chunk long, ranges binary")
    ranges = found.groupBy("chunk").agg(F.collect_list("ranges").alias("told"))
    return (chunks.join(ranges, "chunk", "left").withColumn("told", none("array<binary>")).mapInPandas(_remove, RESULT))


def remove_repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 bytes and more removed from all documents but the first that holds them."""
    return remove_repeated_passages(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
