import random
import re

from brightlake.llm import near_duplicates
from brightlake.llm.near_duplicates import find_near_duplicates, find_near_duplicates_job


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words, 0) + 1)} if found else set()


def expected(rows, words, percent):
    """Every pair of texts that share a shingle, compared in full: (doc_id, n_shingles, component_id, kept)."""
    sets = [frozenset(shingles(t, words)) for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    first, holders = {}, {}
    for i, s in enumerate(sets):
        if s and first.setdefault(s, i) != i:
            parent[find(i)] = find(first[s])
    for s, i in first.items():
        near = {}
        for x in s:
            for j in holders.setdefault(x, []):
                near[j] = near.get(j, 0) + 1
            holders[x].append(i)
        for j, shared in near.items():
            if 100 * shared >= percent * (len(s) + len(sets[j]) - shared):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((d, len(s), least[find(i)], least[find(i)] == d) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert sorted(tuple(r) for r in find_near_duplicates_job(spark, folder).collect()) == expected(rows, 3, 85)


def test_families_of_edited_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 20)
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", 20_000)
    dice = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [dice.choice(words) for _ in range(200)]
    rows = []
    for i in range(250):
        copy = [dice.choice(words) if dice.random() < 0.03 else w for w in base]
        rows.append((i, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "oNE"), (1005, "one two"), (1006, "É é"), (1007, "é é"),
             (1008, "x " * 30_000), (1008, "x " * 30_000), (1009, "X x x X x x")]
    df = spark.createDataFrame([(*r, 1, None) for r in rows], "doc_id long, text string, `row` int, content string")
    assert sorted(tuple(r)[:4] for r in find_near_duplicates(df).collect()) == expected(rows, 5, 80)


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a B c"), (None, "d")], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in find_near_duplicates(df).collect()), key=repr)
    assert got == sorted([(None, 1, 3, False), (None, 1, 3, False), (3, 1, 3, True), (None, 1, None, True)], key=repr)
    assert find_near_duplicates(df.limit(0)).collect() == []
