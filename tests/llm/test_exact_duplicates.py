import hashlib
import re

from brightlake.llm.exact_duplicates import find_exact_duplicates, find_exact_duplicates_job

SCHEMA = "doc_id long, text string, row int, name string, hash string"


def expected(rows):
    """Plain grouping by normalised text: {(doc_id, keep_id, group_size, digest)} as a sorted list."""
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def check(df, rows, **kw):
    got = find_exact_duplicates(df, **kw).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == expected(rows)
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_small_blocks_need_many_rounds_of_pairing(spark):
    long = "abc déf 😀 " * 40
    texts = [long, long + "x", long, "x" + long, long[:-3], "a  b", "a\tb", "a b", " a b", "", None, " ", "\n\n",
             "aaaa", "aaaaaaaa", "aaaaaaaaaaaa", long.replace(" ", " \n")]
    rows = [(i, t, 1, "n", None) for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, SCHEMA), rows, block_chars=4)


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "same", 0, None, None), (5, "same", 0, None, None), (None, "same", 0, None, None),
            (None, "alone", 0, None, None), (7, None, 0, None, None)]
    check(spark.createDataFrame(rows, SCHEMA), rows)


def test_empty_table(spark):
    assert find_exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_blocks_that_share_a_hash_are_told_apart(spark, monkeypatch):
    from brightlake.llm import exact_duplicates as module

    class Colliding:
        def __getattr__(self, name):
            return getattr(F, name)

        def xxhash64(self, *cols):
            return F.length(cols[0]).cast("long")

    F = module.F
    monkeypatch.setattr(module, "F", Colliding())
    rows = [(i, t, 0, None, None) for i, t in enumerate(["abcdxy", "abceuv", "abcdxy", "zz", "yy", "zz", ""])]
    check(spark.createDataFrame(rows, SCHEMA), rows, block_chars=4)


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        got = find_exact_duplicates_job(spark, folder).collect()
        assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == expected(rows)
