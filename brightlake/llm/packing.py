"""Documents packed into training sequences of bounded length, in their own order.

The documents' tokens form one stream, which is cut into windows.  A cut may
fall behind a document, behind a sentence, or, where a sentence is longer than
half a window, anywhere in it.  Dynamic programming over these places finds the cuts
with the least cost, that is, padding plus a penalty for each document that is
cut in two.  The best last cut before a place is the minimum over a sliding
window, which a monotone queue keeps at hand, so a place takes constant time.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.bpe import PATTERN, read_ranks
from brightlake.session import read_source

WINDOW = 2048
#: The id that ends every document.
END = 1
#: Cost of a cut behind a sentence and of one within a sentence, in tokens of padding.
SENTENCE_CUT, WORD_CUT = 16, 64
#: Tokens that are laid out together; only the last window waits for what follows.
BLOCK = 1 << 20

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Which ``places`` to cut at so that windows hold at most ``window`` tokens at the least cost.

    ``places`` rise from 0 by at most ``window`` at a time, and the last is
    always a cut.  The result holds positions in ``places``, from 0 to the last.
    """
    at, extra = places.tolist(), penalties.tolist()
    cost, last = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # places that may precede, with cost plus place rising
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0][1]] > window:
            queue.popleft()
        least, last[j] = queue[0]
        cost[j] = least + window - here + extra[j]
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(last[cuts[-1]])
    return cuts[::-1]


@dataclass
class Tail:
    """What is left of a document: its ids from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def _places(tails: list[Tail], ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the joined ids of ``tails`` may be cut, and the penalty of each."""
    ids = np.concatenate([t.ids for t in tails])
    penalty = np.where(ends_sentence[ids], SENTENCE_CUT, -1)
    penalty[np.cumsum([len(t.ids) for t in tails]) - 1] = 0
    places = np.concatenate([[0], np.flatnonzero(penalty >= 0) + 1])
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > window // 2)
    # a sentence that fills most of a window may be cut anywhere
    inner = [np.arange(places[i] + 1, places[i + 1]) for i in long]
    penalty[penalty < 0] = WORD_CUT
    places = np.sort(np.concatenate([places, *inner])) if inner else places
    return places, np.concatenate([[0], penalty])[places]


def lay_out(tails: list[Tail], ends_sentence: np.ndarray, window: int = WINDOW) -> list[list[Tail]]:
    """The windows for ``tails``, each a list of pieces in order."""
    places, penalties = _places(tails, ends_sentence, window)
    cuts = places[best_cuts(places, penalties, window)].tolist()
    windows: list[list[Tail]] = []
    waiting = deque(tails)
    for length in np.diff(cuts).tolist():
        pieces = []
        while length:
            tail = waiting.popleft()
            taken = min(length, len(tail.ids))
            pieces.append(Tail(tail.doc_id, tail.start, tail.ids[:taken], tail.doc_tokens))
            if taken < len(tail.ids):
                waiting.appendleft(Tail(tail.doc_id, tail.start + taken, tail.ids[taken:], tail.doc_tokens))
            length -= taken
        windows.append(pieces)
    return windows


@lru_cache(maxsize=1)
def _tokenizer(content: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = read_ranks(content)
    ends = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        ends[rank] = re.search(rb"[.!?\n][\"')\]]*\s*$", token) is not None
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), ends


def _pack_partition(content, window: int, block: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, ends_sentence = _tokenizer(content.value)
        sequence = TaskContext.get().partitionId() << 33

        def rows(windows: list[list[Tail]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for p in pieces:
                    out.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
            return frame.astype({"doc_id": "Int64"})

        tails: list[Tail] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode_to_numpy(text, disallowed_special=()), END).astype("<u4")
                tails.append(Tail(None if pd.isna(doc_id) else int(doc_id), 0, ids, len(ids)))
                held += len(ids)
                if held >= block:
                    *done, tails = lay_out(tails, ends_sentence, window)
                    held = sum(len(t.ids) for t in tails)
                    yield rows(done)
        if tails:
            yield rows(lay_out(tails, ends_sentence, window))
    return run


def pack_documents(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   block: int = BLOCK) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most ``window`` tokens (columns of ``PIECES``).

    A document is the ids of its text by the vocabulary in ``rank_file``, without
    special tokens, and then ``END``; a null or empty text is that id alone.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` counts its document's ids before it, and ``offset`` the ids before
    it in its sequence.  Documents follow each other by id, nulls first;
    repeated rows are packed one by one, and an empty table gives no rows.
    """
    with open(rank_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # the hash lets many rows with one id spread over several tasks
    texts = texts.withColumn("hash", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").select("doc_id", "text")
    return ordered.mapInPandas(_pack_partition(content, window, block), PIECES)


def pack_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of the ids of each piece."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_source(spark, source_dir, "documents"), rank_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
