import base64
import hashlib
import math
import random
import re
import string

from pyspark.sql import functions as F

from brightlake.llm.secret_scan import (
    ALPHABET, MIN_RATIO, MIN_RATIO_PER_CHARACTER, find_secrets, find_secrets_job, labelled_strings, masked, train,
)

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_forms_in_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        want = {}
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            spans = known(r.text)
            listed = ",".join(f"{k}:{s}:{e}" for s, _, e, k in spans)
            want[r.doc_id] = (*[sum(x[3] == k for x in spans) for k in ("assign", "access", "hex")],
                              hashlib.sha256(listed.encode()).hexdigest())
        got = find_secrets_job(spark, folder).collect()
        assert {r.doc_id: tuple(r)[1:5] for r in got} == want and len(got) == len(want)


def test_odd_texts(spark, sf01):
    # made-up credentials
    key = "AKIA" + "Q7" * 9
    random = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()
    texts = [None, "", "token=token=abc", "secret:token:abcdefgh", "😀 PassWord = 'hunter22' é", f"x{key}y {key}", "f" * 24,
             f"héllo {random} end", "an_ordinary_identifier_of_words", "1234567890123456789", "a" * 60_000,
             f"api_key: \"{'0a' * 20}\"; " * 50]
    rows = [(t, None, 3) for t in texts]
    model = train(labelled_strings(spark.read.parquet(f"{sf01}/documents.parquet")))
    df = spark.createDataFrame(rows, "text string, secret_spans string, start int")
    got = find_secrets(df, model).withColumn("clean", masked(F.col("text"), F.col("secret_spans"))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert [tuple(s) for s in r.secret_spans if s.kind != "random"] == known(r.text)
        extra = [r.text[s.start:s.end] for s in r.secret_spans if s.kind == "random"]
        assert extra == ([random] if r.text and random in r.text else [])
        covered = {i for s in r.secret_spans for i in range(s.start, s.end)}
        if r.text:
            assert r.clean.replace("[secret]", "") == "".join(c for i, c in enumerate(r.text) if i not in covered)
    assert find_secrets(df.limit(0), model).collect() == []


def test_models_tell_held_out_strings_apart(spark, sf01):
    strings = labelled_strings(spark.read.parquet(f"{sf01}/documents.parquet")).withColumn("fold", F.xxhash64("text") % 5 == 0)
    model = train(strings.filter("not fold"))
    limit = F.greatest(F.lit(MIN_RATIO), MIN_RATIO_PER_CHARACTER * F.length("text"))
    shares = dict(strings.filter("fold and length(text) >= 20").groupBy("is_random")
                  .agg(F.avg((model.ratio(F.col("text")) >= limit).cast("int"))).collect())
    assert shares[True] > 0.95 and shares[False] < 0.001, shares


def test_keys_of_letters_alone(spark, sf01):
    model = train(labelled_strings(spark.read.parquet(f"{sf01}/documents.parquet")))
    # made-up keys
    draw = random.Random(11)
    keys = ["".join(draw.choices(string.ascii_letters, k=k)) for k in (16, 20, 32, 40) for _ in range(100)]
    names = ["getUserNameFromRequestContext", "AbstractSingletonProxyFactoryBean", "internationalization_of_things",
             "SCREAMING_SNAKE_CASE_CONSTANT", "wikipedia/commons/thumb/picture", "uncharacteristically"]
    df = spark.createDataFrame([(t, f"see {t} here") for t in keys + names], "run string, text string")
    found = {r.run for r in find_secrets(df, model).filter("size(secret_spans) > 0").collect()}
    assert len(found & set(keys)) > 0.98 * len(keys) and not found & set(names), found & set(names)


def test_ratio_against_plain_counts(spark):
    # strings made up for the test
    samples = [("x9Qz0x9", True), ("zQ9?x", True), ("user_name", False), ("name", False), ("name", False), ("a", True), ("", False), (None, True)]
    model = train(spark.createDataFrame(samples, "text string, is_random boolean"))
    letters = [*ALPHABET, None]
    known = lambda text: [c if c in ALPHABET else None for c in text]

    def log_likelihood(text, is_random):
        pairs = [p for t, label in samples if t and label == is_random for p in zip(known(t), known(t)[1:])]
        return sum(math.log((pairs.count((a, b)) + 1) / (sum(x == a for x, _ in pairs) + len(letters))) for a, b in zip(known(text), known(text)[1:]))

    texts = ["x9Qz", "username", "na?me", "z", "", "?"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(model.ratio(F.col("t"))).collect()
    for text, (ratio,) in zip(texts, got):
        assert math.isclose(ratio, log_likelihood(text, True) - log_likelihood(text, False), abs_tol=1e-9)


def test_clashing_columns_and_empty_table(spark):
    model = train(spark.createDataFrame([("x9Qz0x9", True), ("name", False)], "text string, is_random boolean"))
    names = ["text", "_known", "_values", "_found_hex", "row", "secret_spans"]
    # a made-up password
    docs = spark.createDataFrame([("password: hunter22", 1, 2, 3, 4, 5)] * 2 + [(None, 1, 2, 3, 4, 5)], names)
    found = find_secrets(docs, model)
    assert found.columns == names
    assert sorted((r.text or "", *tuple(r)[1:5], len(r.secret_spans)) for r in found.collect()) == [
        ("", 1, 2, 3, 4, 0), *[("password: hunter22", 1, 2, 3, 4, 1)] * 2]
    assert find_secrets(docs.limit(0), model).collect() == []
