import re
import textwrap

import pytest
from pyspark.sql import functions as F

from brightlake.llm.licences import find_licences, train


@pytest.fixture(scope="module")
def documents(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")


@pytest.fixture(scope="module")
def model(documents):
    return train(documents)


def test_notices_in_a_whole_table(documents, model):
    """Lines that name a licence in plain words are found, and hardly any others."""
    want = {(r.doc_id, i) for r in documents.collect() for i, line in enumerate((r.text or "").split("\n"))
            if re.search("licensed under|rights reserved|public domain|license", line, re.I)}
    got = {(r.doc_id, r.paragraph) for r in find_licences(documents, model).filter("confirmed").collect()}
    assert len(want & got) >= 0.95 * len(want) and len(got - want) <= 0.02 * len(want) + 1


def test_families_of_reworded_notices(spark, model):
    rows = [
        ("apache", "The code here is licensed under the Apache License, Version 2.0, see below."),
        ("mit", "It is licensed under the MIT License."),
        ("gpl", "This work is licensed under the GNU General Public License, version 3 or later."),
        ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
        ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
        (None, "The committee met on Tuesday and talked about the new bridge for hours."), (None, None), (None, ""), (None, "\n \n"),
    ]
    df = spark.createDataFrame([(w, t, 1, "x") for w, t in rows], "want string, text string, words int, family string")
    got = find_licences(df.drop("family"), model).collect()
    assert [(r.want, r.family) for r in got if r.confirmed] == [(w, w) for w, _ in rows if w]
    assert find_licences(df.limit(0), model).collect() == []


def test_short_names_of_licences(spark, model):
    rows = [("cc-by-sa", "CC BY-SA 4.0"), ("cc-by", "CC BY 4.0"), ("cc0", "CC0 1.0"), ("cc-by", "Licence: CC BY 4.0")]
    got = find_licences(spark.createDataFrame(rows, "want string, text string"), model).collect()
    assert sorted((r.want, r.family) for r in got) == sorted((w, w) for w, _ in rows)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_wrapped_headers(spark, model):
    before, after = "def walk(tree):\n    return tree\n\n", "\n\nThe bridge was closed on Tuesday."
    comment = lambda text: "\n".join(f" * {line}" for line in text.split("\n"))
    rows = [(f, before + wrap(t) + after) for f, t in (("mit", MIT), ("gpl", GPL)) for wrap in (str, comment)]
    rows += [("gpl", before + textwrap.fill(GPL, 45) + after)]
    rows = [(i, *r) for i, r in enumerate(rows)]
    got = find_licences(spark.createDataFrame(rows, "id int, want string, text string"), model).filter("confirmed").collect()
    assert {(r.id, r.want, r.family) for r in got} == {(i, f, f) for i, f, _ in rows}


def test_every_line_that_reaches_the_limit_is_found(documents, model):
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    words = lines.withColumn("words", F.array_remove(F.split(F.lower("line"), r"[^\p{L}\p{N}-]+"), "")).filter("size(words) > 0")
    want = model.probabilities(words).filter(F.col("probability") >= model.limit)
    columns = ["doc_id", "paragraph", "family"]
    assert sorted(want.select(columns).collect()) == sorted(find_licences(documents, model).select(columns).collect())


def test_one_very_long_line_and_clashing_columns(spark):
    """Made-up texts: a line of 60,000 words, which a model also learns from, with and without a notice."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    df = spark.createDataFrame([(1, long, "a"), (2, long + "\nLicensed under the MIT License.", "b"), (3, "All in all a license.", "c")],
                               "_line int, text string, words string")
    got = find_licences(df, train(df)).filter("confirmed").collect()
    assert [(r._line, r.words, r.paragraph, r.family) for r in got] == [(2, "b", 1, "mit")]


def test_ordinary_lines_of_every_text_are_learned(spark):
    """Made-up texts: one of 3,001 holds most of the lines, which share words with notices but are none."""
    texts = [f"The bridge was closed on day {i}." for i in range(3000)]
    texts.append("\n".join(f"The creative commons met in room {i}." for i in range(6000)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert find_licences(df, train(df)).count() == 0
