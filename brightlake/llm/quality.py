"""Quality rules from robust multivariate outliers.

Each document is described by a few counts.  For every language and source the
centre and spread of the transformed counts are estimated by the minimum
covariance determinant: the half of the documents whose covariance matrix has
the smallest determinant describes ordinary text, however many odd documents
the source holds.  The estimate of a source is blended with that of its
language, by a weight that rises steadily with the number of its documents.
Documents whose Mahalanobis distance from that centre is too large are
rejected, as are very short and very repetitive ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.session import read_source, shared_root

#: Words in a window whose repetition counts.
WINDOW = 8
#: Base rules: fewest words, and the largest percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents within this squared distance are ordinary: the 99.9% quantile of the chi-squared distribution with one
#: degree of freedom for each of the four features.
MAX_DISTANCE = 18.47
#: Smallest standard deviation of each feature, as many sources have no symbols or repetitions at all.
FLOORS = {"length": 0.06, "symbols": 0.08, "lines": 0.2, "repeats": 0.15}
#: A source's own estimate weighs as much as that of its language when it has this many documents.
PRIOR = 100
#: Concentration steps after each start.
STEPS = 3
#: Median of the chi-squared distribution with one degree of freedom for each feature.
_CHI2_MEDIAN = len(FLOORS) * (1 - 2 / (9 * len(FLOORS))) ** 3
_FEATURES = list(FLOORS)
_PAIRS = [(i, j) for i in range(len(_FEATURES)) for j in range(i + 1)]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` has a hash for each position."""
    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"]))

    ordered = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(_bind(ordered, starts), covered))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text but with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``n_lines``."""
    others = [c for c in docs.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select(*others, F.array_remove(F.split(whole, r"[ \t-\r]+"), "").alias("_words"), lines.alias("_lines"),
                        F.size(F.regexp_extract_all(whole, F.lit(r"[#*$%&|<>]"), F.lit(0))).alias("_symbols"))
    words = F.col("_words")
    windows = F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    return (split.withColumn("_windows", windows)
            .select(*others, F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    F.col("_symbols").cast("long").alias("n_symbols"),
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
                    F.size("_lines").cast("long").alias("n_lines")))


def _with_features(stats: DataFrame) -> DataFrame:
    """Transformed counts of about even spread; ``length`` pulls short texts towards five characters a word."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return stats.withColumns({
        "length": F.log((F.col("word_chars") + 500) / (F.col("n_words") + 100)),
        "symbols": share("n_symbols", "word_chars"), "lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words")})


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance, by forward substitution in the Cholesky factor ``l_i_j``."""
    z: list[Column] = []
    for i, name in enumerate(_FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"_z{j}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"l_{i}_{i}"))
        z.append(F.col(f"_z{i}"))
    return rows.withColumn("distance", sum(x * x for x in z)).drop(*[f"_z{i}" for i in range(len(z))])


def _with_factor(moments: DataFrame) -> DataFrame:
    """``moments`` (group, mean_i, cov_i_j) with the Cholesky factor of its covariances, and their log determinant."""
    for i, j in _PAIRS:
        rest = F.col(f"cov_{i}_{j}") + (F.lit(FLOORS[_FEATURES[i]] ** 2) if i == j else F.lit(0.0))
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments.withColumn("log_det", sum(F.log(f"l_{i}_{i}") for i in range(len(_FEATURES))))


def _moments(rows: DataFrame) -> DataFrame:
    return _with_factor(rows.groupBy("lang", "source", "start").agg(
        *[F.mean(f).alias(f"mean_{i}") for i, f in enumerate(_FEATURES)],
        *[F.covar_pop(_FEATURES[i], _FEATURES[j]).alias(f"cov_{i}_{j}") for i, j in _PAIRS]))


_GROUP = ["lang", "source"]
#: Stands for all sources of a language.
_ALL = "*"


def fit_ordinary_text(features: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates: one row for each ``lang`` and ``source`` of ``features``.

    Concentration steps start once from medians and once from means.  Each
    step keeps the half of a group's documents that is closest to the last
    estimate and estimates anew; of the two results the one with the smaller
    determinant stays.  All documents take part, and every step is an
    aggregation whose result has one row for each group.
    """
    rows = features.select(*_GROUP, *_FEATURES, F.explode(F.array(F.lit("means"), F.lit("medians"))).alias("start"))
    half = lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(1000))
    medians = features.groupBy(*_GROUP).agg(*[half(f).alias(f"mean_{i}") for i, f in enumerate(_FEATURES)],
                                            F.lit("medians").alias("start"))
    medians = _with_factor(medians.withColumns({f"cov_{i}_{j}": F.lit(0.0) for i, j in _PAIRS}))
    model = medians.unionByName(_moments(rows.filter("start = 'means'"))).checkpoint()
    for _ in range(STEPS):
        measured = _with_distance(rows.join(model, [*_GROUP, "start"]))
        limits = measured.groupBy(*_GROUP, "start").agg(half("distance").alias("limit"))
        model = _moments(measured.select(*rows.columns, "distance").join(limits, [*_GROUP, "start"])
                         .filter("distance <= limit")).checkpoint()
    best = model.groupBy(*_GROUP).agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    model = model.join(best, [*_GROUP, "start"]).drop("start")
    scale = (_with_distance(features.select(*_GROUP, *_FEATURES).join(model, _GROUP))
             .groupBy(*_GROUP).agg(F.greatest(half("distance") / _CHI2_MEDIAN, F.lit(1.0)).alias("scale"), F.count(F.lit(1)).alias("n")))
    return model.join(scale, _GROUP).checkpoint()


def blend_with_language(model: DataFrame) -> DataFrame:
    """The estimate of each source, drawn towards that of its language the more the fewer documents it has.

    ``model`` has a row for each source and one for all sources of a language.
    """
    numbers = [*[f"mean_{i}" for i in range(len(_FEATURES))], *[f"cov_{i}_{j}" for i, j in _PAIRS], "scale"]
    whole = model.filter(F.col("source") == _ALL).select("lang", *[F.col(c).alias(f"all_{c}") for c in numbers])
    own = F.col("n") / (F.col("n") + PRIOR)
    blended = model.filter(F.col("source") != _ALL).join(whole, "lang").select(
        *_GROUP, *[(own * F.col(c) + (1 - own) * F.col(f"all_{c}")).alias(c) for c in numbers])
    return _with_factor(blended)


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, counts, ``distance``, ``base_failed`` and ``kept``.

    ``content`` is a hash of the row's id, text, language and source, by which
    rows can be found again.  A null text has no words and fails.  Null
    languages and sources form groups of their own, repeated rows are judged alike, and an empty table gives
    no rows.
    """
    shared_root(docs.sparkSession)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                        F.col(source).alias("source"))
    stats = with_statistics(named.withColumn("content", row_content("doc_id", "text", "lang", "source"))).checkpoint()
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    known = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    rows = _with_features(stats.withColumns({"base_failed": base_failed, "lang": known("lang"), "source": known("source")}))
    usable = rows.filter(~F.col("base_failed"))
    model = blend_with_language(fit_ordinary_text(usable.unionByName(usable.withColumn("source", F.lit(_ALL)))))
    judged = _with_distance(rows.join(model, _GROUP, "left")).withColumn("distance", F.col("distance") / F.col("scale"))
    return judged.select("doc_id", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "distance", "base_failed",
                         (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"))


def row_content(*columns: str) -> Column:
    """A 64-bit hash of some columns of a row; nulls differ from empty strings."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def judge_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
