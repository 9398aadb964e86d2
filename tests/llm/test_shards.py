import collections
import random
import zlib

from brightlake.llm.shards import _single, assign_shards, assign_shards_job, difference, members

SCHEMA = "doc_id long, text string, size string, row int, shard string"


def check(got, rows, shards, spread=None):
    texts = sorted((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == texts
    slots, sums, homes = collections.defaultdict(list), collections.Counter(), collections.defaultdict(set)
    for r in got:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        sums[r.shard] += r["size"]
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    if spread is not None:
        loads = [sums[s] for s in range(shards)]
        assert max(loads) - min(loads) <= spread * sum(loads) / shards
    return homes


def test_whole_tables(spark, sf01, odd):
    for folder, spread in ((sf01, 0.01), (odd, 0.01)):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        homes = check(assign_shards_job(spark, folder).collect(), rows, 24, spread)
        assert all(len(x) == 1 for x in homes.values())


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, "copy") for i in range(3000)] + [(i, f"text {i}") for i in range(3000, 6000)]
    df = spark.createDataFrame([(*r, None, 1, "x") for r in rows], SCHEMA)
    homes = check(assign_shards(df, 8).collect(), rows, 8, 0.02)
    assert sum(len(x) > 1 for x in homes.values()) == 1


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (1, ""), (2, "é" * 10_000), (3, "b")]
    check(assign_shards(spark.createDataFrame([(*r, None, 1, "x") for r in rows], SCHEMA), 5).collect(), rows, 5)
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []


def test_differencing_beats_dealing_in_order():
    dice = random.Random(1)
    sizes = [dice.randrange(1, 10_000) for _ in range(500)]
    parts = difference([_single(s, i, 7) for i, s in enumerate(sizes)])
    assert sorted(i for p in parts for i in members(p)) == list(range(500))
    assert all(p[0] == sum(sizes[i] for i in members(p)) for p in parts)
    assert parts[0][0] - parts[-1][0] < 0.001 * sum(sizes)
