"""Passages that repeat a pattern of words over and over, found in a grammar of the texts.

The words of many texts are compressed by Re-Pair: neighbours that occur
together most often become one symbol, until no two neighbours repeat.  What
is left of each text is then joined pairwise, so that every text ends as one
binary tree.  A run lies across the middle of the lowest symbol that holds it
whole.  It is thus enough to look for runs across the middle of every symbol,
once for all places where that symbol stands, and to carry them over to these
places.  Where a symbol cuts a run short, a larger one holds all of it, and
joining overlapping intervals of one period leaves only the whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.llm.hashing import SpanHashes, mixed
from brightlake.llm.words import Words, slabs, windows

#: Words in the shortest run, and how often its pattern fits into it.
LENGTH, TIMES = 24, 3
#: Any run crosses a middle so that this many words before or after it come again one period away.
_TRACE = 4
#: Bytes of text that share a grammar, and pairs of a symbol and a period that are tried at a time.
_SLAB, _STEP = 1 << 22, 1 << 21
_SLOTS = 20

Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _pair_rounds(symbols: np.ndarray, text: np.ndarray) -> Iterator[tuple[str, Nodes]]:
    """Re-Pair, many pairs at a time.

    In a round, a pair gives way to a neighbouring pair that overlaps it and is
    more frequent, by powers of two; chance decides between equals, which keeps
    the trees shallow.  A pair has one name wherever it is formed.  Yields
    ``("formed", (symbols, starts, middles, stops))`` in each round, and what
    is no part of a repeated pair any more as ``("left", ...)``.
    """
    starts = np.arange(len(symbols))
    stops = starts + 1
    joins = np.append(text[1:] == text[:-1], False)[:len(symbols)]
    while len(symbols):
        pairs = np.append(mixed(symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + mixed(symbols[1:])), np.uint64(0))
        slots = (pairs >> np.uint64(64 - _SLOTS)).astype(np.int64)
        times = np.bincount(slots[joins], minlength=1 << _SLOTS)[slots]
        # a pair that stands alone never comes to repeat later on
        joins &= times > 1
        open_ = joins | np.append(False, joins[:-1])
        done = ~open_
        yield "left", (symbols[done], starts[done], starts[done], stops[done])
        symbols, starts, stops, joins, pairs, times = (x[open_] for x in (symbols, starts, stops, joins, pairs, times))
        if not len(symbols):
            return
        rank = np.frexp(times.astype(np.float64))[1].astype(np.uint64) << np.uint64(56) | pairs >> np.uint64(8)
        rank[~joins] = 0
        # of a stretch of equal symbols, every other pair may be taken
        same = np.append(False, joins[:-1] & (symbols[1:] == symbols[:-1]))
        index = np.arange(len(symbols))
        offset = index - np.maximum.accumulate(np.where(same, 0, index))
        rank[(offset % 2 == 1) & np.append(same[1:], False)] = 0
        taken = (rank > np.append(np.uint64(0), rank[:-1])) & (rank >= np.append(rank[1:], np.uint64(0)))
        at = np.flatnonzero(taken)
        yield "formed", (pairs[at], starts[at], stops[at], stops[at + 1])
        symbols[at], stops[at], joins[at] = pairs[at], stops[at + 1], joins[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, starts, stops, joins = (x[keep] for x in (symbols, starts, stops, joins))


def grammar(letters: np.ndarray, text: np.ndarray) -> Nodes:
    """Symbols of at least ``LENGTH`` letters in the trees of all texts, at every place: name, start, middle and stop."""
    formed: list[Nodes] = []
    left: list[Nodes] = []
    for kind, nodes in _pair_rounds(letters.copy(), text):
        if kind == "formed":
            long = nodes[3] - nodes[1] >= LENGTH
            formed.append(tuple(x[long] for x in nodes))
        else:
            left.append(nodes)
    _, starts, _, stops = (np.concatenate(x) for x in zip(*left)) if left else (np.zeros(0, np.int64),) * 4
    order = np.argsort(starts)
    starts, stops = starts[order], stops[order]
    while True:
        of = text[starts]
        first = np.append(True, of[1:] != of[:-1])[:len(of)]
        index = np.arange(len(of))
        number = index - np.maximum.accumulate(np.where(first, index, 0)) if len(of) else index
        at = np.flatnonzero((number % 2 == 0) & np.append(~first[1:], False)[:len(of)])
        if not len(at):
            break
        long = at[stops[at + 1] - starts[at] >= LENGTH]
        names = mixed(starts[long].astype(np.uint64) << np.uint64(32) ^ stops[long + 1].astype(np.uint64))
        formed.append((names, starts[long], stops[long], stops[long + 1]))
        stops[at] = stops[at + 1]
        starts, stops = np.delete(starts, at + 1), np.delete(stops, at + 1)
    return tuple(np.concatenate(x) for x in zip(*formed)) if formed else (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3


def _agreeing(spans, most: np.ndarray) -> np.ndarray:
    """The largest lengths up to ``most`` for which ``spans(lengths)`` holds; it holds for all shorter ones."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        fits = spans(half)
        low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
    return low


def runs_across(letters: np.ndarray, starts: np.ndarray, middles: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within [start, stop) that cross the middle: which one, start, stop and smallest period."""
    hashes = SpanHashes(np.arange(len(letters)), letters)
    edge = np.arange(_TRACE, dtype=np.uint64)
    # the letters after and before each place, as one number
    traces = np.concatenate([edge, windows(letters, _TRACE), edge + np.uint64(_TRACE)])
    after, before = traces[_TRACE:], traces
    periods = (stops - starts) // TIMES
    ends = np.cumsum(periods)
    found = []
    for low in range(0, int(ends[-1]) if len(ends) else 0, _STEP):
        flat = np.arange(low, min(low + _STEP, ends[-1]))
        which = np.searchsorted(ends, flat, side="right")
        period = flat - (ends - periods)[which] + 1
        middle = middles[which]
        ahead = after[middle] == after[np.minimum(middle + period, len(letters))]
        behind = before[middle] == before[np.maximum(middle - period, 0)]
        for hits, shift in ((np.flatnonzero(ahead), 0), (np.flatnonzero(behind), 1)):
            node, q = which[hits], period[hits]
            x = middles[node] - shift * q
            inside = (x >= starts[node]) & (x + q <= stops[node])
            node, q, x = node[inside], q[inside], x[inside]
            onward = _agreeing(lambda n: hashes.spans(x, x + n) == hashes.spans(x + q, x + q + n), stops[node] - x - q)
            back = _agreeing(lambda n: hashes.spans(x - n, x) == hashes.spans(x + q - n, x + q), x - starts[node])
            long = onward + back + q >= np.maximum(LENGTH, TIMES * q)
            found.append([a[long] for a in (node, x - back, x + q + onward, q)])
    if not found:
        return (np.zeros(0, np.int64),) * 4
    node, start, stop, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, stop, start, node))
    node, start, stop, period = (x[order] for x in (node, start, stop, period))
    # the same stretch also repeats with multiples of its period
    least = np.append(True, (np.diff(node) != 0) | (np.diff(start) != 0) | (np.diff(stop) != 0))[:len(node)]
    return node[least], start[least], stop[least], period[least]


def find_runs(letters: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in ``letters``, whose texts are told apart by ``text``: start, stop and period, in this order."""
    names, starts, middles, stops = grammar(letters, text)
    _, once, name = np.unique(names, return_index=True, return_inverse=True)
    node, start, stop, period = runs_across(letters, starts[once], middles[once], stops[once])
    # from the place where a symbol was searched to all places where it stands
    places = np.argsort(name, kind="stable")
    counts = np.bincount(name, minlength=len(once))
    firsts = np.cumsum(counts) - counts
    times = counts[node]
    row = np.repeat(np.arange(len(node)), times)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    moved = starts[places[firsts[node[row]] + nth]] - starts[once[node[row]]]
    start, stop, period = start[row] + moved, stop[row] + moved, period[row]
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    group = np.cumsum(np.append(False, np.diff(period) != 0))[:len(period)] * (len(letters) + 1)
    reach = np.maximum.accumulate(stop + group) - group if len(stop) else stop
    new = np.append(True, (np.diff(period) != 0) | (start[1:] > reach[:-1] - period[1:]))[:len(start)]
    lasts = np.append(np.flatnonzero(new)[1:], len(start))[:int(new.sum())] - 1
    start, stop, period = start[new], reach[lasts], period[new]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, texts in slabs(batches, _SLAB, "_text"):
        words = Words(texts)
        start, stop, period = find_runs(words.hashes(), words.text)
        depth = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        text = words.text[start]
        for t, a, n, q in zip(text.tolist(), (start - words.bounds[text]).tolist(), (stop - start).tolist(), period.tolist()):
            runs[t].append((a, n, q))
        yield rows.drop(columns="_text").assign(
            runs=runs, collapsed=[t.decode() for t in words.joined(np.cumsum(depth)[:-1] == 0)])


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of consecutive words, separated by ASCII white space, in
    which all words one period apart are equal.  It has at least ``LENGTH`` words
    and holds its smallest period at least ``TIMES`` times, and no neighbouring
    word continues it.  ``runs`` lists start (counted in words from 0), length
    and period by start, then period.  ``collapsed`` is the text with only the
    first period of each run, its words joined by one space.

    Each text is looked at by itself: repeated rows and ids give equal rows, and
    other columns don't matter.  A null or empty text has no runs and collapses
    to an empty string; an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(_describe, f"doc_id {kind}, {RUNS}")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`find_periodic_runs`: the number of runs, the one that repeats most often, and digests.

    The run with the greatest exact length / period is described by ``start``,
    ``length``, ``period`` and ``exponent_milli``, the thousandfold of that
    ratio rounded down; the earlier run wins ties, then the shorter period.
    """
    better = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    first = lambda x, y: (F.when(better(x, y) != 0, -F.signum(better(x, y))).when(x["start"] != y["start"], F.signum(x["start"] - y["start"]))
                          .otherwise(F.signum(x["period"] - y["period"])).cast("int"))
    best = F.get(F.array_sort("runs", first), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
