"""Runs compared with a search of every period at every place, on made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from brightlake.llm.periodic_runs import LENGTH, TIMES, find_periodic_runs, find_runs, run_digests


def runs_of(words):
    """Maximal stretches for every period, each with its smallest period only."""
    found = {}
    for q in range(1, len(words) // TIMES + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(LENGTH, TIMES * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((i, j - i, q) for (i, j), q in found.items())


def made_up_text(rng):
    words = []
    while len(words) < rng.randrange(400):
        pattern = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30, 60]))]
        words += (pattern * 12)[:rng.randrange(1, 12 * len(pattern))] if rng.random() < 0.7 else pattern
        if words and rng.random() < 0.2:
            words[rng.randrange(len(words))] = "x"
    return words


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_a_search_of_all_periods(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(12)]
    texts += [texts[0], [], ["a"] * 24, ["a"] * 23, list("abc") * 8, [str(i % 500) for i in range(1600)]]
    letters = np.array([hash(w) & (2 ** 63 - 1) for t in texts for w in t], np.uint64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    start, stop, period = find_runs(letters, text)
    firsts = np.cumsum([0, *map(len, texts)])
    got = [[] for _ in texts]
    for a, b, q in zip(start, stop, period):
        got[text[a]].append((int(a - firsts[text[a]]), int(b - a), int(q)))
    assert got == [runs_of(t) for t in texts]


def test_rows(spark):
    repeated = "start " + "la la land \n" * 10 + "end"
    rows = [(1, repeated), (1, repeated), (2, None), (3, ""), (4, " one  two "), (None, "é " * 30)]
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id int, text string, runs string, _text int").repartition(3)
    found = find_periodic_runs(docs)
    got = {r.doc_id: (r.runs, r.collapsed) for r in found.collect()}
    assert found.count() == len(rows)
    assert got == {1: ([(1, 30, 3)], "start la la land end"), 2: ([], ""), 3: ([], ""), 4: ([], "one two"), None: ([(0, 30, 1)], "é")}
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_the_run_with_the_greatest_ratio_is_described(spark):
    runs = [(0, 30, 10), (40, 50, 7), (90, 100, 14), (200, 50, 7)]
    found = spark.createDataFrame([(1, runs, "x"), (2, [], "")], "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    rows = {r.doc_id: r for r in run_digests(found).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (4, 40, 50, 7, 7142)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    want = found.select(F.sha2(F.lit("0,30,10\n40,50,7\n90,100,14\n200,50,7\n"), 256)).first()[0]
    assert rows[1].runs_sha256 == want and len(re.findall("[0-9a-f]", rows[2].runs_sha256)) == 64
