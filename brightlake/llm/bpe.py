"""Byte-level BPE encoding and decoding.

A text is split by a fixed pattern, and in each piece the adjacent pair of
lowest merge rank is joined until no pair has a rank.  The next pair comes from
a rank queue: one bucket for each rank holds the places of its pairs, and a
two-level bitmap of the ranks in use gives the lowest one by finding its first
set bit.  Places that an earlier merge has changed are skipped when met.  Every
step thus costs the same however long a piece is.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.session import read_source

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One bit of the upper bitmap stands for a block of 256 ranks.
_BLOCK_BITS, _IN_BLOCK = 8, 255
#: Pieces whose ids a worker remembers, and the longest that it does.
_REMEMBERED, _REMEMBERED_CHARS = 800_000, 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    rank_of = ranks.get
    end = len(piece)
    # a linked list of tokens: each place knows where its token ends and where the one before it starts
    stop, before = list(range(1, end + 1)), list(range(-1, end - 1))
    # the rank queue: places for each rank, a bitmap of the ranks in use for each block, and one of the blocks in use
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}
    top = 0
    fresh = [(rank, i) for i in range(end - 1) if (rank := rank_of(piece[i:i + 2])) is not None]
    while True:
        for rank, i in fresh:
            if rank in buckets:
                heapq.heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                block = rank >> _BLOCK_BITS
                blocks[block] = blocks.get(block, 0) | 1 << (rank & _IN_BLOCK)
                top |= 1 << block
        if not top:
            break
        block = (top & -top).bit_length() - 1
        bits = blocks[block]
        rank = (block << _BLOCK_BITS) + (bits & -bits).bit_length() - 1
        places = buckets[rank]
        i = heapq.heappop(places)
        if not places:
            del buckets[rank]
            blocks[block] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        fresh = []
        middle = stop[i]
        if not middle or middle >= end or rank_of(piece[i:stop[middle]]) != rank:
            continue  # an earlier merge has taken or changed this pair
        after = stop[i] = stop[middle]
        stop[middle] = 0
        if after < end:
            before[after] = i
            if (rank := rank_of(piece[i:stop[after]])) is not None:
                fresh.append((rank, i))
        left = before[i]
        if left >= 0 and (rank := rank_of(piece[left:after])) is not None:
            fresh.append((rank, left))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[piece[i:stop[i]]])
        i = stop[i]
    return ids


class Encoder:
    """Encodes texts to packed ids, remembering the ids of frequent pieces."""

    def __init__(self, content: bytes, pattern: str = PATTERN) -> None:
        self.ranks = read_ranks(content)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        known = self._known
        pieces = self._split(text)
        packed = list(map(known.get, pieces))
        if None in packed:
            if len(known) > _REMEMBERED:
                known.clear()
            for i, ids in enumerate(packed):
                if ids is None:
                    piece = pieces[i]
                    ids = known.get(piece)
                    if ids is None:
                        tokens = merge(piece.encode(), self.ranks)
                        ids = pack(f"<{len(tokens)}I", *tokens)
                    packed[i] = ids
                    if len(piece) <= _REMEMBERED_CHARS:
                        known[piece] = ids
        return b"".join(packed)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(content)


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` instead of the text.

    ``ids`` packs a text's ids as little-endian unsigned 32-bit integers, and
    ``decoded`` holds the bytes that these ids stand for.  A null text has no
    ids, and no special tokens are used.  The rank file, about a megabyte, is
    read where this is called and broadcast.  Every row gives one row, repeated
    ones too, and an empty table gives none.  Other columns stay; those named
    ``ids`` and ``decoded`` are replaced.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    # one function for both ways: a second would keep another Python worker and its memory for every task
    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(content.value)
        for texts in batches:
            ids = [encoder.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]}, dtype=object)

    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]
    coded = "coded"
    while coded in others:
        coded += "_"
    return docs.select(*others, code(F.col(text)).alias(coded)).select(*others, f"{coded}.ids", f"{coded}.decoded")


def n_tokens(ids: Column) -> Column:
    """How many ids a packed value holds."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of the ids and of the decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", n_tokens(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
