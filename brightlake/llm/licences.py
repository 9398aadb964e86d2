"""Licence notices in texts, by family.

Every line is classified by multinomial logistic regression over the words and
pairs of words that it shares with notices.  The classes are the licence families
and ordinary text, which is learned from all lines of all texts.  Where no family
is probable enough, by a limit that few of these ordinary lines pass, the line is
of no known family.  A family that is found is
confirmed if the line, read on from the lines before it and into those after
it, holds enough of one of its notices: notices are often wrapped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.session import read_source

ORDINARY = "none"

#: Notices by which each family of licences announces itself.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Licensed under the MIT License.",
        "Released under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v2.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work has been dedicated to the public domain.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright 2020 by the publisher. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
_FAMILIES = [ORDINARY, *NOTICES]
_SPLIT_NOTICES = [re.findall(r"(?:[^\W_]|-)+", n.lower()) for known in NOTICES.values() for n in known]
#: The words of all notices, and their pairs of neighbouring words.
_NOTICE_WORDS = sorted({w for words in _SPLIT_NOTICES for w in words})
_NOTICE_PAIRS = sorted({f"{a} {b}" for words in _SPLIT_NOTICES for a, b in zip(words, words[1:])})

#: Hashed words and pairs of words.
FEATURES = 1 << 14
#: Copies of each notice that are made for training, each without a tenth of its words.
COPIES = 30
#: Weight of all ordinary lines together, however many there are, in relation to that of all copies.
ORDINARY_WEIGHT = 5
#: Ordinary lines that may pass the limit for a family.
FALSE_SHARE = 0.001
#: Share of a notice's pairs of words that confirms its family.
CONFIRMING_SHARE = 0.7
#: Lines before and after a line over which its notice may be wrapped.
WRAPPED_LINES = 5


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), "")


def _pairs(words: Column) -> Column:
    # two shifted lists: a lambda that looks words up by number would split a long line again for each of them
    others = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, others), F.slice(words, 2, others), lambda a, b: F.concat_ws(" ", a, b))


def _terms(words: Column) -> Column:
    """Hashes of the words and of the pairs of words that some notice holds, each once and in order."""
    placed = F.transform(words, lambda w, i: F.when(w.isin(_NOTICE_WORDS), F.struct(w.alias("word"), i.alias("at"))))

    def hashes(known: Column) -> Column:
        pair = lambda x, y: F.when(y["at"] == x["at"] + 1, F.concat_ws(" ", x["word"], y["word"]))
        pairs = F.filter(F.transform(known, lambda x, k: pair(x, F.get(known, k + 1))), lambda p: p.isin(_NOTICE_PAIRS))
        both = F.concat(F.transform(known, lambda x: x["word"]), pairs)
        return F.sort_array(F.array_distinct(F.transform(both, lambda term: F.hash(term))))

    return _bind(F.filter(placed, lambda x: x.isNotNull()), hashes)


def _with_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``lines`` that hold a word, with ``words`` and ``pairs`` in place of the text."""
    words = lines.withColumn("words", _words(F.col(line))).drop(line).filter(F.size("words") > 0)
    return words.withColumn("pairs", _pairs(F.col("words")))


def _overlap(notices: list[str], pairs: Column, spark: SparkSession, own: Column | None = None, hashed: bool = False) -> Column:
    """The largest share of one notice's pairs of words that occur among ``pairs``, which may be ``hashed``.

    With ``own``, only of notices that have a pair there too.
    """
    known = _pairs(_words(F.col("notice")))
    known = spark.createDataFrame([(n,) for n in notices], "notice string").select(
        F.transform(known, lambda pair: F.hash(pair)) if hashed else known)
    listed = [p for (p,) in known.collect()]
    shares = [F.size(F.array_intersect(pairs, F.lit(p))) / len(set(p)) for p in listed]
    if own is not None:
        shares = [F.when(F.arrays_overlap(own, F.lit(p)), share) for p, share in zip(listed, shares)]
    return F.greatest(*shares, F.lit(0.0))


def _with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of their ``_terms``."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_features").transform(rows)


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, and the least probability at which it names a family."""

    classifier: LogisticRegressionModel
    limit: float

    def may_pass(self) -> Callable[[Column], Column]:
        """A quick test of a line that holds for every line in which a family reaches the limit.

        A family of probability p is at least p / (1 - p) times as probable as
        ordinary text.  The logarithm of this ratio is a sum of weights over the
        terms, and is at most the sum of each term's largest weight of all families.
        """
        weights, start = self.classifier.coefficientMatrix.toArray(), self.classifier.interceptVector.toArray()
        largest = (weights[1:] - weights[0]).max(axis=0).tolist()
        # one text that Spark parses once, as a list of literals takes seconds to build
        table = F.split(F.lit(",".join(map(repr, largest))), ",").cast("array<double>")
        least = math.log(self.limit / (1 - self.limit)) if self.limit < 1 else math.inf
        least -= float((start[1:] - start[0]).max()) + 1e-6
        # the same places as in HashingTF, which hashes the terms once more
        places = lambda words: F.array_distinct(F.transform(_terms(words), lambda t: F.pmod(F.hash(t), F.lit(FEATURES))))
        total = lambda words: F.aggregate(places(words), F.lit(0.0), lambda seen, at: seen + F.get(table, at))
        return lambda line: _bind(_words(line), total) >= least

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """``rows`` (words) with ``family``, the most probable one of all licences, and its ``probability``."""
        return self._of_terms(rows.withColumn("_terms", _terms(F.col("words")))).drop("_terms")

    def _of_terms(self, rows: DataFrame) -> DataFrame:
        scored = self.classifier.transform(_with_features(rows))
        known = F.slice(vector_to_array("probability"), 2, len(NOTICES))
        best = F.array_max(F.transform(known, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
        return (scored.withColumn("_best", best)
                .select(*rows.columns, F.element_at(F.lit(list(NOTICES)), F.col("_best.i") + 1).alias("family"),
                        F.col("_best.p").alias("probability")))


def train(docs: DataFrame, text: str = "text") -> LicenceModel:
    """Fit the classifier to the notices and to all lines of ``docs`` that hold none of them.

    Lines with the same terms are counted, and learned as one row of that weight.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(float(_FAMILIES.index(f)), n) for f, known in NOTICES.items() for n in known], "label double, text string")
    copies = notices.select("label", "text", F.explode(F.sequence(F.lit(1), F.lit(COPIES))).alias("copy"))
    kept = F.filter(_words(F.col("text")), lambda w, i: (F.col("copy") == 1) | (F.pmod(F.xxhash64(w, i, "copy"), F.lit(10)) > 0))
    copies = copies.select("label", _terms(kept).alias("_terms"), F.lit(1.0).alias("weight"))
    every = [n for known in NOTICES.values() for n in known]
    lines = docs.select(F.explode(F.split(F.col(text), "\n")).alias("line")).filter(F.col("line").rlike(r"[\p{L}\p{N}-]"))
    ordinary = (lines.groupBy(_terms(_words(F.col("line"))).alias("_terms")).agg(F.count(F.lit(1)).alias("lines"))
                .filter(_overlap(every, F.col("_terms"), spark, hashed=True) < CONFIRMING_SHARE / 2).checkpoint())
    total = ordinary.agg(F.sum("lines")).first()[0] or 1
    weight = F.col("lines") * (ORDINARY_WEIGHT * COPIES * len(every) / total)
    rows = _with_features(copies.unionByName(ordinary.select(F.lit(0.0).alias("label"), "_terms", weight.alias("weight"))))
    fitted = LogisticRegression(featuresCol="_features", weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial",
                                probabilityCol="probability").fit(rows)
    # in steps, so that no more than 10,001 values are told apart however many lines there are
    steps = F.floor(F.col("probability") * 10_000) / 10_000
    highest = LicenceModel(fitted, 0.0)._of_terms(ordinary).agg(F.percentile(steps, 1 - FALSE_SHARE, F.col("lines"))).first()[0]
    return LicenceModel(fitted, max(highest or 0.0, 0.5))


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """A row for each line of ``docs`` that looks like a licence notice.

    The columns of ``docs`` other than its text, then ``paragraph`` (its number
    among all lines), ``family``, ``probability`` and ``confirmed``, which
    replace columns of these names.  Null and
    empty texts have no such lines.  Repeated rows give repeated results.
    """
    # the other columns travel as one, so that none can clash with a working column
    own = F.struct(*[c for c in docs.columns if c not in (text, "paragraph", "family", "probability", "confirmed")])
    may_pass = model.may_pass()

    def likely(lines: Column) -> Column:
        numbered = F.transform(lines, lambda line, i: F.struct(i.alias("paragraph"), line.alias("line")))
        around = lambda i: F.concat_ws("\n", *[F.get(lines, i + k) for k in range(-WRAPPED_LINES, WRAPPED_LINES + 1)])
        return F.transform(F.filter(numbered, lambda x: may_pass(x["line"])),
                           lambda x: F.struct(x["paragraph"].alias("paragraph"), x["line"].alias("line"), around(x["paragraph"]).alias("around")))

    lines = docs.select(own.alias("own"), F.inline(_bind(F.split(F.col(text), "\n"), likely)))
    scored = model.probabilities(_with_words(lines)).filter(F.col("probability") >= model.limit)
    scored = scored.withColumn("near", _words(F.col("around"))).withColumn("near", _pairs(F.col("near")))
    shares = F.create_map(*[x for f, notices in NOTICES.items()
                            for x in (F.lit(f), _overlap(notices, F.col("near"), docs.sparkSession, F.col("pairs")))])
    return scored.select("own.*", "paragraph", "family", "probability",
                         (shares[F.col("family")] >= CONFIRMING_SHARE).alias("confirmed"))


def find_licences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return find_licences(docs, train(docs))
