import hashlib
import random

import numpy as np

from brightlake.llm import repeated_passages
from brightlake.llm.repeated_passages import LENGTH, nearest_smaller, previous_factors, remove_repeated_passages, remove_repeated_passages_job


def expected(rows):
    """Every string of 50 bytes looked up in a table of the least id that holds it."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    big = float("inf")
    for i, text in data:
        for at in range(len(text) - 49):
            s = text[at:at + 50]
            first[s] = min(first.get(s, big), big if i is None else i)
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < (big if i is None else i):
                gone[at:at + 50] = b"\1" * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest()))
    return sorted(out, key=repr)


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert sorted((tuple(r) for r in remove_repeated_passages_job(spark, folder).collect()), key=repr) == expected(rows)


def test_small_chunks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2000)
    dice = random.Random(2)
    passages = ["".join(dice.choice("abcd é") for _ in range(dice.randint(40, 200))) for _ in range(12)]
    rows = [(i, "".join(dice.choice(passages)[dice.randint(0, 20):] for _ in range(dice.randint(0, 6)))) for i in range(150)]
    dice.shuffle(rows)
    rows += [(None, passages[0] * 2), (None, passages[0]), (7, passages[1]), (500, None), (501, ""), (502, "z" * 49), (503, "z" * 50),
             (504, "z" * 3000), (505, "z" * 50), (505, "z" * 50)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, chunk int, data string").repartition(5)
    got = sorted(((*tuple(r)[:4], hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_passages(df).collect()), key=repr)
    assert got == expected(rows)
    assert remove_repeated_passages(df.limit(0)).collect() == []


def test_factor_lengths():
    dice = random.Random(5)
    for letters, n in ("ab", 40), ("abc\0\xff", 200), ("a", 30):
        texts = ["".join(dice.choice(letters) for _ in range(dice.randint(LENGTH, LENGTH + 60))) for _ in range(n)]
        texts += [t[:dice.randint(1, 49)] + dice.choice(texts) for t in texts]
        data = [t.encode("latin-1") for t in texts]
        ids = [dice.randint(0, n) for _ in data]
        places = [(at, i, text[k:k + LENGTH]) for i, text, at in zip(ids, data, np.cumsum([0, *map(len, data)]).tolist())
                  for k, at in enumerate(range(at, at + len(text) - LENGTH + 1))]
        got = previous_factors(b"".join(data), np.array([p[0] for p in places]), np.array([p[1] for p in places]))
        # the least id that holds each string, of any length up to the limit, at the start of a suffix
        first = {}
        for _, i, s in places:
            for k in range(LENGTH + 1):
                first[s[:k]] = min(first.get(s[:k], i), i)
        assert got.tolist() == [max((k for k in range(LENGTH + 1) if first[s[:k]] < i), default=0) for _, i, s in places]


def test_nearest_smaller():
    dice = random.Random(6)
    for n in range(40):
        values = [dice.randint(0, 9) for _ in range(n)]
        expected = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
        assert nearest_smaller(np.array(values, np.int64)).tolist() == expected
