"""Licence scan: documents against licence templates by Dice coefficient.

Lines, paragraphs, runs of paragraphs and whole texts are normalised to
lower-case words and compared with each template on their word bigrams.  A Dice
coefficient of at least the threshold bounds how far the two sizes may differ
and how many of a template's words may be missing, so a passage only meets the
templates that its size and its words allow.  The templates are a fixed small
table; everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read
from switchyard.llm.licence_texts import TEMPLATES

THRESHOLD = 0.8
#: From so many bigrams on, a text repeats enough of them to matter for its size.
LONG = 500


def bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _passages(plain: Column) -> Column:
    """Lines of a normalised text, and the whole text and its paragraphs if they have several lines."""
    parts = F.split(plain, r"\n *\n")
    return F.concat(F.split(plain, "\n"), F.when(F.instr(plain, "\n") > 0, F.array(plain)).otherwise(F.array()),
                    F.when(F.size(parts) > 1, parts).otherwise(F.array()))


def probes(grams: list[str], threshold: float) -> list[str]:
    """Words of which any passage that reaches the threshold has at least one.

    Such a passage lacks fewer of the template's bigrams than are chosen here,
    so it has one of them, and with it the longer of its words.  Long words are
    rare, so their bigrams come first."""
    needed = math.ceil(len(grams) * threshold / (2 - threshold) - 1e-9)
    longer = sorted((max(g.split(), key=len) for g in grams), key=lambda w: (-len(w), w))
    return sorted(set(longer[:len(grams) - needed + 1]))


def words_needed(grams: list[str], threshold: float) -> int:
    """How many distinct words of a template a passage that reaches the
    threshold has at least.  A missing word takes all its bigrams with it, and
    a bigram is taken by two words at most."""
    spare = 2 * (len(grams) - math.ceil(len(grams) * threshold / (2 - threshold) - 1e-9))
    uses = sorted(Counter(w for g in grams for w in set(g.split())).values())
    needed = len(uses)
    for used in uses:
        spare -= used
        if spare < 0:
            break
        needed -= 1
    return needed


def _hashed(words: str) -> Column:
    """The bigrams of an array of words as 64-bit hashes, in their order."""
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), size), F.slice(words, F.lit(2), size), lambda a, b: F.xxhash64(a, b))


def _runs(plain: DataFrame, known: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Bigrams of the runs of two or more paragraphs of ``plain(doc_id, plain)`` whose
    size a template allows, in documents that have enough of its words and bigrams."""
    parts = F.filter(F.transform(F.split("plain", r"\n *\n"), lambda p: F.trim(F.regexp_replace(p, r"\s+", " "))), lambda p: p != "")
    split = plain.select("doc_id", F.transform(parts, lambda p: F.split(p, " ")).alias("parts"))
    # One or two paragraphs are compared as such and as the whole text.
    seen = F.when(F.size("parts") > 2, F.array_intersect(F.flatten("parts"), F.split(F.lit(" ".join(vocabulary)), " ")))
    split = split.withColumn("seen", F.coalesce(seen, F.array().cast("array<string>")))
    enough = (F.size("seen") >= F.col("needed")) & (F.size(F.array_intersect("seen", "vocabulary")) >= F.col("needed"))
    likely = split.join(known, enough)
    ends = F.aggregate("parts", F.array(F.lit(0)), lambda ends, p: F.concat(ends, F.array(F.element_at(ends, -1) + F.size(p))))
    likely = (likely.withColumn("words", F.flatten("parts"))
              # Spark may test this within the join, so the cheap condition guards it there.
              .where(F.when(enough, F.size(F.array_intersect(_hashed("words"), "grams")) >= F.col("low")).otherwise(False))
              .select("doc_id", "name", "grams", "low", "high", "parts", ends.alias("ends"), _hashed("words").alias("pairs")))
    size = lambda start, end: F.get("ends", end) - F.get("ends", start) - 1
    # A paragraph has a word at least, which bounds the paragraphs of a run.
    spans = F.flatten(F.transform(F.sequence(F.lit(0), F.size("parts") - 2), lambda start: F.transform(
        F.filter(F.sequence(start + 2, F.greatest(start + 2, F.least(F.size("parts"), start + F.col("high") + 1))),
                 lambda end: size(start, end).between(F.col("low"), F.col("high"))),
        lambda end: F.struct(start.alias("start"), end.alias("end")))))
    run = F.slice("pairs", F.get("ends", F.col("at.start")) + 1, size(F.col("at.start"), F.col("at.end")))
    # An inner explode would also build all spans in a filter before it.
    return likely.select("doc_id", "name", "grams", "pairs", "ends", F.explode_outer(spans).alias("at")).where("at is not null").select(
        "doc_id", "name", "grams", F.array_distinct(run).alias("pairs"))


def licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``.

    ``licence`` is the best match's identifier, ``dice`` its coefficient and
    ``found`` all identifiers that reach ``threshold``.  A document without a
    match, also an empty or null text, has a null licence, 0 and an empty
    list.  The size of a passage is its number of different bigrams; one of
    fewer than ``LONG`` bigrams and a run of paragraphs count repeated ones too.  Rows that repeat an id share their matches.
    """
    spark = docs.sparkSession
    ratio = threshold / (2 - threshold)
    rows = []
    for number, (name, text) in enumerate(templates):
        if grams := bigrams(text):
            rows.append((number, name, grams, sorted({w for g in grams for w in g.split()}), words_needed(grams, threshold),
                         math.ceil(len(grams) * ratio), math.floor(len(grams) / ratio)))
    by_size: dict[int, list[int]] = {}
    for number, *_, low, high in rows:
        for size in range(low, high + 1):
            by_size.setdefault(size, []).append(number)
    # Many sizes allow the same templates, whose words are stored once.
    bands = {near: band for band, near in enumerate(sorted({tuple(near) for near in by_size.values()}))}
    words = {number: probes(grams, threshold) for number, _, grams, *_ in rows}
    sizes = F.broadcast(spark.createDataFrame([(size, bands[tuple(near)]) for size, near in sorted(by_size.items())], "size int, band int"))
    allowed = F.broadcast(spark.createDataFrame([(band, list(near), sorted({w for n in near for w in words[n]})) for near, band in bands.items()],
                                                "band int, numbers array<int>, probes array<string>"))
    known = spark.createDataFrame(
        rows, "number int, name string, grams array<string>, vocabulary array<string>, needed int, low int, high int")
    hashed = F.transform("grams", lambda g: F.xxhash64(F.split_part(g, F.lit(" "), F.lit(1)), F.split_part(g, F.lit(" "), F.lit(2))))
    known = F.broadcast(known.withColumn("grams", hashed))
    plain = docs.select("doc_id", F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ").alias("plain"))
    passages = (plain.select("doc_id", F.explode(_passages(F.col("plain"))).alias("passage"))
                .select("doc_id", F.trim(F.when(F.instr("passage", "\n") > 0, F.regexp_replace("passage", r"\s+", " "))
                                         .otherwise(F.col("passage"))).alias("passage"))
                .withColumn("size", F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit(""))))
                .withColumn("words", F.split("passage", " "))
                .withColumn("size", F.when(F.col("size") >= LONG, F.size(F.array_distinct(_hashed("words")))).otherwise(F.col("size")))
                .join(sizes, "size").join(allowed, "band")
                .where(F.arrays_overlap("words", "probes")).select("doc_id", F.explode("numbers").alias("number"), "words"))
    runs = _runs(plain, known, sorted({w for row in rows for w in row[3]}))
    met = (passages.join(known, "number").where(F.size(F.array_intersect("words", "vocabulary")) >= F.col("needed"))
           .select("doc_id", "name", "grams", F.array_distinct(_hashed("words")).alias("pairs")).union(runs))
    dice = 2 * F.size(F.array_intersect("pairs", "grams")) / (F.size("pairs") + F.size("grams"))
    found = (met.select("doc_id", "name", dice.alias("dice")).where(F.col("dice") >= threshold)
             .groupBy("doc_id").agg(F.max(F.struct("dice", "name")).alias("best"), F.sort_array(F.collect_set("name")).alias("found")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("best.name").alias("licence"), F.coalesce("best.dice", F.lit(0.0)).alias("dice"),
        F.coalesce("found", F.array().cast("array<string>")).alias("found"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document."""
    return licences(read(spark, root, "documents"))
