"""Secrets in texts: known forms, and strings that look random.

Three patterns find assigned passwords, access keys and long hexadecimal
strings.  Beyond these, two character Markov models judge every other long run
of key characters: one learned from random strings, one from ordinary
identifiers.  A run whose likelihood under the first exceeds that under the
second by a wide ratio is taken for a secret.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.llm.sampling import sample_texts
from brightlake.session import read_source

#: Kind, pattern, the group whose length counts, and its least length; in the order in which equal starts are listed.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Characters of keys; any other character is told apart only by being none of these.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = r"[A-Za-z0-9+/_=-]{16,}"
#: Least log-likelihood ratio of a secret, in nats, and the least for each character.
MIN_RATIO, MIN_RATIO_PER_CHARACTER = 12.0, 0.35
#: Documents whose words train the model of identifiers.
SAMPLE_DOCUMENTS = 2000
#: Words of program names and paths, which texts of other languages lack; they train the model of identifiers too.
CODE_WORDS = """
abstract access account action adapter address apache application archive array assert async attribute author backup
balance base bean binary block board boolean branch browser buffer build button cache callback cancel catalog category
change channel character check child class clean client cluster code collection column command comment common compile
component config connection constant container content context control convert copy count create current custom data
database date debug default delete dependency description design detail device dialog directory dispatch display document
domain download driver dynamic edit element email empty enable engine entity error event example exception execute export
extension factory feature field file filter find format frame function gateway generate global graph group handler hash
header height helper history image implementation import index information initialize input instance interface internal
invalid iterator java keyboard kernel language layout length level library license limit link list listener load local
location logger machine manager mapping master member memory menu message method model module monitor mouse network node
notification number object operation option order output package page parameter parent parser password path pattern
payment people performance permission picture pixel platform player plugin pointer policy pool position prefix previous
print private process product profile project property protocol provider proxy public query queue random range reader
record reference register release remote remove render report repository request resource response result return root
schedule schema screen script search section security select sequence server service session setting shared signature
simple singleton size source spark spring standard start state static status storage stream string structure style
submit success support switch symbol synchronize system table target task template test text theme thread thumb time
token transaction transform translation type unique update upload user utility validate value variable vector version
view virtual visible warning widget width window worker wrapper write xml zone
""".split()
#: Copies of each, as the words of the documents are many more.
CODE_COPIES = 30
MASK = "[secret]"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of random to ordinary text for every pair of adjacent characters, row by row."""

    ratios: list[float]

    def ratio(self, text: Column) -> Column:
        """The log-likelihood ratio of ``text``; positive if it looks random."""
        width = len(ALPHABET) + 1
        codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        table = F.lit(self.ratios)
        score = lambda seen, code: F.struct(
            (seen["total"] + F.when(seen["last"] < 0, 0.0).otherwise(F.get(table, seen["last"] * width + code))).alias("total"),
            code.alias("last"))
        start = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("last"))
        return F.aggregate(codes, start, score, lambda seen: seen["total"])


def train(samples: DataFrame, text: str = "text", is_random: str = "is_random") -> RandomnessModel:
    """Both Markov models from labelled strings, with one added to every count.  Only the table of pairs leaves Spark."""
    width = len(ALPHABET) + 1
    codes = F.transform(F.split(F.col(text), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = (samples.filter(F.length(text) > 1).select(F.col(is_random).alias("random"), codes.alias("codes"))
             .select("random", F.explode(F.arrays_zip(F.slice("codes", 1, F.size("codes") - 1).alias("a"),
                                                      F.slice("codes", 2, F.size("codes") - 1).alias("b"))).alias("pair")))
    counts = {True: [1.0] * width ** 2, False: [1.0] * width ** 2}
    for random, a, b, n in pairs.groupBy("random", "pair.a", "pair.b").count().collect():
        counts[bool(random)][a * width + b] += n
    rows = {label: [sum(c[i:i + width]) for i in range(0, width ** 2, width)] for label, c in counts.items()}
    return RandomnessModel([math.log(counts[True][i] / rows[True][i // width] * rows[False][i // width] / counts[False][i])
                            for i in range(width ** 2)])


def labelled_strings(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training strings: identifiers joined from words, and digests of words.

    The words are those of a sample of at most ``documents`` different texts; identifiers are joined from ``CODE_WORDS`` too.
    """
    words = sample_texts(docs, documents, text).select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0)))).alias("word"))
    words = words.distinct()
    digest = F.unhex(F.sha2("word", 256))
    number = (F.crc32(F.col("word").cast("binary")) % 100).cast("string")
    ordinary = F.array("word", F.concat("word", F.lit("_"), F.lower("word")), F.concat("word", F.lit("-"), number),
                       F.concat(F.lower("word"), F.initcap("word"), F.lit("/"), F.upper("word")))
    random = F.array(F.base64(digest), F.lower(F.hex(digest)), F.translate(F.base64(F.unhex(F.sha1("word"))), "+/=", "-_"))
    # each word meets another from far down the list
    pairs = [(w, CODE_WORDS[(i * 7 + 3) % len(CODE_WORDS)]) for i, w in enumerate(CODE_WORDS)]
    names = [n for a, b in pairs for n in (a + b.title(), a.title() + b.title(), f"{a}_{b}", f"{a}-{b}", f"{a}/{b}", f"{a}_{b}".upper())]
    code = docs.sparkSession.createDataFrame([(names,)], "names array<string>").select(F.explode("names").alias("text"))
    code = code.select("text", F.explode(F.sequence(F.lit(1), F.lit(CODE_COPIES)))).select("text", F.lit(False).alias("is_random"))
    return words.select(F.explode(ordinary).alias("text"), F.lit(False).alias("is_random")).unionByName(
        words.select(F.explode(random).alias("text"), F.lit(True).alias("is_random"))).unionByName(code)


def _spans(found: Column, between: Column, order: int, kind: str) -> Column:
    """Starts and ends of the strings ``found``, given the pieces of text ``between`` them."""
    step = lambda seen, k: F.struct(
        (seen["at"] + F.length(F.get(between, k)) + F.length(F.get(found, k))).alias("at"),
        F.concat(seen["spans"], F.array(F.struct(
            (seen["at"] + F.length(F.get(between, k))).alias("start"), F.lit(order).alias("order"),
            (seen["at"] + F.length(F.get(between, k)) + F.length(F.get(found, k))).alias("end"),
            F.lit(kind).alias("kind")))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return F.when(F.size(found) == 0, empty).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step,
        lambda seen: seen["spans"]))


def _keep(spans: Column, flags: Column) -> Column:
    return F.filter(spans, lambda _, k: F.get(flags, k))


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: an array of (start, order, end, kind) by start.

    Positions count code points, ends are exclusive.  Matches of one kind never
    overlap; runs of kind ``random`` are listed unless they overlap a span of
    another kind.  A null text has no spans.  The input's own columns stay, except
    one named ``secret_spans``, which is replaced.  Every row gives one row, repeated
    ones too, and an empty table gives none.
    """
    # the input's columns travel as one, so that none can clash with a working column
    rows = docs.select(F.struct("*").alias("row"))
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    kinds = [*FORMS, ("random", RUN, 0, 0)]
    strings = rows.select("*", *[F.regexp_extract_all(whole, F.lit(p), F.lit(0)).alias(f"_found_{k}") for k, p, _, _ in kinds])
    # texts are split only where a pattern occurs at all
    strings = strings.select("*", *[F.when(F.size(f"_found_{k}") > 0, F.split(whole, p, -1)).alias(f"_between_{k}") for k, p, _, _ in kinds],
                             F.when(F.size("_found_assign") > 0, F.regexp_extract_all(whole, F.lit(FORMS[0][1]), F.lit(2))).alias("_values"))
    spans = strings.select("*", *[_spans(F.col(f"_found_{k}"), F.col(f"_between_{k}"), i, k).alias(f"_spans_{k}")
                                  for i, (k, *_) in enumerate(kinds)])
    long_enough = F.transform("_values", lambda v: F.length(v) >= FORMS[0][3])
    known = F.concat(F.when(F.size("_spans_assign") > 0, _keep(F.col("_spans_assign"), long_enough)).otherwise(F.col("_spans_assign")),
                     F.col("_spans_access"), F.col("_spans_hex"))
    likely = F.transform("_found_random", lambda s: s.rlike("[A-Za-z]") & (
        model.ratio(s) >= F.greatest(F.lit(MIN_RATIO), MIN_RATIO_PER_CHARACTER * F.length(s))))
    spans = spans.withColumn("_known", known).withColumn("_random", F.when(
        F.size("_spans_random") > 0, _keep(F.col("_spans_random"), likely)).otherwise(F.col("_spans_random")))
    fresh = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    found = spans.select("row", F.array_sort(F.concat("_known", fresh)).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "secret_spans"], F.col("found").alias("secret_spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``MASK``."""
    def step(seen: Column, span: Column) -> Column:
        clear = F.substr(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(span["start"] < seen["at"], seen["out"]).otherwise(F.concat(seen["out"], clear, F.lit(MASK))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda seen: F.concat(
        seen["out"], F.substr(text, seen["at"] + 1, F.length(text))))).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the known forms, a digest of their places, and all spans."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs)))
    of = lambda kind: F.filter("secret_spans", lambda s: s["kind"] == kind)
    known = F.filter("secret_spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k, *_ in FORMS],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))
