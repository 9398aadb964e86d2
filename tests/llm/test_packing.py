import collections
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from brightlake.llm.packing import best_cuts, pack_documents, pack_documents_job

FOLDER = os.environ["TOKENIZER_DIR"]


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def sequences(pieces, window):
    """Checks that offsets have no gaps and windows are not too long; gives the length of each sequence."""
    lengths = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths[p.sequence_id] and p.length > 0
        lengths[p.sequence_id] += p.length
    assert max(lengths.values(), default=0) <= window
    return lengths


def test_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        want = dict(zip([d.doc_id for d in docs], reference_ids([d.text for d in docs])))
        pieces = pack_documents_job(spark, folder).collect()
        lengths = sequences(pieces, 2048)
        assert sum(lengths.values()) > 0.97 * 2048 * len(lengths)
        ends = collections.Counter()
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            ids = want[p.doc_id]
            assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids)
            ends[p.doc_id] += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
        assert ends == {i: len(x) for i, x in want.items()}


def test_small_blocks_and_odd_texts(spark):
    texts = [None, "", "a", "x" * 5000, "One. Two. Three.\n" * 40, "<|endoftext|> é😀\r\n \t ", "w " * 700, "same", "same"]
    rows = [(None if i == 2 else i // 2, t, "n", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")
    pieces = pack_documents(df, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), window=64, block=100).collect()
    sequences(pieces, 64)
    found, whole = collections.Counter(), []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        if p.start == 0:
            whole.append([])
        whole[-1] += np.frombuffer(bytes(p.ids), "<u4").tolist()
    assert sorted(whole) == sorted(reference_ids(texts))
    assert pack_documents(df.limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect() == []


def test_cuts_have_the_least_cost():
    dice = random.Random(3)
    for _ in range(50):
        places = np.cumsum([0, *[dice.randint(1, 10) for _ in range(40)]])
        penalties = np.array([dice.choice([0, 2, 5]) for _ in places])
        best = [0] + [10 ** 9] * 40
        for j in range(1, 41):
            best[j] = min(best[i] + 15 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 15)
        cuts = best_cuts(places, penalties, 15)
        assert cuts[0] == 0 and cuts[-1] == 40
        assert sum(15 - (places[j] - places[i]) + penalties[j] for i, j in zip(cuts, cuts[1:])) == best[40]
