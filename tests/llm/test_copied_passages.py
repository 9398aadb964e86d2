"""Removed words and factors compared with a search of all windows, on made-up texts."""

import random
import re

import pytest

from brightlake.llm import copied_passages
from brightlake.llm.copied_passages import LENGTH, remove_copied_passages


def kept_words(rows):
    """What is left of each text when every window is compared with those of all smaller ids."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = lambda i: float("inf") if i is None else i
    earliest = {}
    for i, words in texts:
        for a in range(len(words) - LENGTH + 1):
            window = tuple(words[a:a + LENGTH])
            earliest[window] = min(order(i), earliest.get(window, order(i)))
    out = []
    for i, words in texts:
        gone = set()
        for a in range(len(words) - LENGTH + 1):
            if earliest[tuple(words[a:a + LENGTH])] < order(i):
                gone.update(range(a, a + LENGTH))
        out.append((i, len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 20])
def test_removed_words_equal_a_search_of_all_windows(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(copied_passages, "BLOCK_BYTES", 4000)
    rng = random.Random(3)
    passages = [" ".join(rng.choice(["so", "é", "la", "x1"]) for _ in range(rng.choice([12, 13, 14, 40]))) for _ in range(12)]
    own = lambda: "\t\n".join(str(rng.random()) for _ in range(rng.randrange(20)))
    rows = [(i, " ".join(x for _ in range(rng.randrange(4)) for x in (own(), rng.choice(passages)))) for i in rng.sample(range(10 ** 6), 150)]
    rows += [(5, None), (6, ""), (None, passages[3]), (None, passages[3]), (7, "a " * 40), (7, "a " * 40), (8, "a " * 30), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "doc_id long, text string, chunk int, kept string").repartition(4)
    monkeypatch.setattr(copied_passages, "CHUNK_BYTES", chunk_bytes)
    found = remove_copied_passages(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=repr) == kept_words(rows)
    texts = {i: (t or "").split() for i, t in rows}
    for r in found:
        for f in r.factors:
            copy = " ".join(texts[r.doc_id][f.start:f.start + f.length])
            assert f.length >= LENGTH and f" {copy} " in f" {' '.join(texts[f.source_id])} "
            assert r.doc_id is None or f.source_id < r.doc_id


def test_empty_table(spark):
    assert remove_copied_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
