import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from brightlake.llm import quality
from brightlake.llm.quality import fit_ordinary_text, judge_documents, judge_documents_job

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, start int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated, seen = set(), {}
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    for at in seen.values():
        if len(at) > 1:
            repeated.update(j for i in at for j in range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def found(df):
    return sorted((tuple(r)[:6] for r in df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                   "n_repeat_words").collect()), key=repr)


def test_counts_of_whole_tables(spark, sf01, odd):
    for folder in (sf01, odd):
        rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
        assert found(judge_documents_job(spark, folder)) == sorted(((r.doc_id, *counts(r.text)) for r in rows), key=repr)


def test_odd_rows(spark):
    texts = [None, "", " \n\t ", "a", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "\n\nab\nab\n ab\n\n",
             "1 2 3 4 5 6 7 8 9 " * 3 + "z", "é😀 & <b> #|* " * 4, "w" * 50_000, "p q\x0br\fs t\r\n" * 5,
             " ".join(str(i % 997) for i in range(20_000))]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "n", 0) for i, t in enumerate(texts)]
    rows += [rows[3], (None, "a b", "en", "s", None, None)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert found(got) == sorted(((i, *counts(t)) for i, t, *_ in rows), key=repr)
    assert got.filter("kept is null or (base_failed and kept)").count() == 0


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_labelled_documents(spark, data_root):
    """Clean documents stay, and nearly all of the bad ones that pass the base rules go."""
    folder = f"{data_root}/sf0.1"
    judged = (judge_documents_job(spark, folder).filter("not base_failed")
              .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"))
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.999 and kept[0] < 0.15, kept


def plain_estimate(x):
    """Centre, covariance with floors, and scale of the rows of ``x`` by concentration steps from two starts."""
    floors = np.diag([f ** 2 for f in quality.FLOORS.values()])
    moments = lambda rows: (rows.mean(0), np.cov(rows.T, bias=True) + floors)
    distance = lambda mean, cov: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    results = []
    for start in ((np.median(x, 0), floors), moments(x)):
        for _ in range(quality.STEPS):
            d = distance(*start)
            start = moments(x[d <= np.median(d)])
        results.append(start)
    mean, cov = min(results, key=lambda r: np.linalg.det(r[1]))
    return mean, cov, max(np.median(distance(mean, cov)) / quality._CHI2_MEDIAN, 1)


def test_estimates_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    groups = {("en", "a"): rng.normal(0, 1, (41, 4)), ("en", "b"): rng.normal([1, 2, 3, 4], [0.1, 1, 2, 0.5], (61, 4)), ("de", "a"): rng.random((7, 4))}
    groups[("en", "b")][:15] += 9
    rows = [(*group, *map(float, x)) for group, data in groups.items() for x in data]
    model = fit_ordinary_text(spark.createDataFrame(rows, ["lang", "source", *quality.FLOORS])).collect()
    assert len(model) == len(groups)
    for r in model:
        mean, cov, scale = plain_estimate(groups[r.lang, r.source])
        assert [r[f"mean_{i}"] for i in range(4)] == pytest.approx(mean.tolist()) and r.scale == pytest.approx(scale)
        lower = np.array([[r[f"l_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
        assert lower @ lower.T == pytest.approx(cov)


def test_one_more_document_changes_no_verdict(spark):
    """A source that writes unlike the rest of its language, with 99 and with 100 made-up documents."""
    rng = np.random.default_rng(5)
    def text(letters):
        return " ".join("x" * int(n) for n in rng.integers(*letters, 80))
    rows = [(i, text((3, 8)), "en", "usual", "", 0) for i in range(600)]
    other = [(1000 + i, text((6, 11)), "en", "other", "", 0) for i in range(100)]
    verdicts = [{r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows + other[:n], SCHEMA)).collect()} for n in (99, 100)]
    del verdicts[1][1099]
    assert verdicts[0] == verdicts[1]
