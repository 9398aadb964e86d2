"""Phrases compared with a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from brightlake.llm import phrases
from brightlake.llm.phrases import LEAST, PART, rank_phrases, score_phrases, tally


def plain_ranking(rows, listed):
    counts = defaultdict(Counter)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= LEAST}
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= PART * a for q, b in candidates.items()):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:listed])]
    return sorted(out)


@pytest.mark.parametrize("tile", [4, 256])
def test_phrases_equal_a_plain_count(spark, monkeypatch, tile):
    monkeypatch.setattr(phrases, "TILE", tile)
    monkeypatch.setattr(phrases, "RANKS", 4 * tile)
    monkeypatch.setattr(phrases, "LISTED", 40)
    rng = random.Random(1)
    vocabulary = ["New", "york", "CITY", "the", "a", "É", "é", "of", "x-y", *map(str, range(60))]
    word = lambda: vocabulary[min(int(rng.expovariate(0.15)), len(vocabulary) - 1)]
    text = lambda: "".join(word() + rng.choice([" "] * 8 + ["\t ", ", ", ".", "\r\n"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(600)] + [("en", None), ("fr", ""), ("es", "uno"), ("en", "of the " * 30)]
    docs = spark.createDataFrame([(*r, 3, "own") for r in rows], "lang string, text string, times int, name string").repartition(3)
    assert sorted(map(tuple, rank_phrases(docs).collect())) == plain_ranking(rows, 40)


def test_places_are_counted_once():
    rng = np.random.default_rng(2)
    left, right = rng.integers(-1, 600, 200_000), rng.integers(-1, 600, 200_000)
    left[:150_000] %= 200
    right[:150_000] %= 200
    names = (left + 1) * 1000 + right + 1
    place, times = tally(left, right, names.astype(np.uint64))
    assert dict(zip(names[place].tolist(), times.tolist())) == Counter(names.tolist()) and len(place) == len(set(names.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    big = 8 * 10 ** 12
    words = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 2, big)], "lang string, word string, name long, times long")
    pairs = spark.createDataFrame([(1, 2, big), (2, 1, big - 1)], "w1 long, w2 long, times long")
    triples = spark.createDataFrame([], "w1 long, w2 long, w3 long, times long")
    got = {r.phrase: r.score for r in score_phrases(words, pairs, triples).collect()}
    assert got == {"a b": 10 ** 6 * big * big // ((big + 1) * big), "b a": 10 ** 6 * (big - 1) ** 2 // ((big + 1) * big)}


def test_empty_table(spark):
    assert rank_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
