import hashlib
import os
import time

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brightlake.llm.bpe import PATTERN, Encoder, encode_documents, encode_documents_job, merge

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, "rb") as file:
        return Encoder(file.read())


@pytest.fixture(scope="module")
def other(encoder):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_any_text(encoder, other):
    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(), st.text("ab "), st.text("aà\n 1.'s日本")))
    def same(text):
        packed = encoder.encode(text)
        assert ids(packed) == other.encode_ordinary(text)
        assert encoder.decode(packed) == text.encode()
    same()


def test_long_pieces_take_time_in_proportion(encoder, other):
    word = "abcaabbccabacab" * 200
    assert merge(word.encode(), encoder.ranks) == other.encode_ordinary(word)
    began = time.process_time()
    merge(b"abcaabbccabacab" * 20_000, encoder.ranks)
    assert time.process_time() - began < 20


def test_whole_tables(spark, sf01, odd, other):
    for folder in (sf01, odd):
        want = {}
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            tokens = other.encode_ordinary(r.text or "")
            want[r.doc_id] = (len(tokens), hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest(),
                              hashlib.sha256((r.text or "").encode()).hexdigest())
        assert {r[0]: tuple(r)[1:] for r in encode_documents_job(spark, folder).collect()} == want


def test_clashing_columns_and_empty_table(spark):
    df = spark.createDataFrame([("é", 1, "x", None, 7), (None, 2, "y", None, 7), ("é", 1, "x", None, 7)],
                               "text string, ids int, decoded string, doc_id long, coded int")
    assert {r.coded for r in encode_documents(df, FILE).collect()} == {7}
    assert sorted(bytes(r.decoded) for r in encode_documents(df, FILE).collect()) == [b"", "é".encode(), "é".encode()]
    assert encode_documents(df.limit(0), FILE).collect() == []
