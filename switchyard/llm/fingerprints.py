"""Order-free document fingerprints: a homomorphic multiset hash.

A text is the multiset of its paragraphs (long paragraphs count by sentence).
Every paragraph hashes to a wide vector of zeros and ones, and a fingerprint
is the sum of these vectors modulo a power of two, beside the number of
paragraphs.  Sums do not depend on the order, so a paragraph can be inserted or
deleted by adding or subtracting its own fingerprint.  Texts with common
paragraphs have correlated sums, which gives a likeness.

Two 31-bit counters share one 64-bit number.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.corpus import keep, read

PARAGRAPH = r"\n+|(?<=[.!?])\s+"
SHIFTS = 32
LANES = 1 | 1 << 32
POWER = (1 << 31) - 1
MODULUS = POWER * LANES


def fingerprints(docs: DataFrame, text: str, *keys: str) -> DataFrame:
    """``keys`` with ``mark``, the fingerprint of the column ``text``: an array
    of the number of paragraphs and 64 numbers of two counters each.  A null
    text counts as empty.  Rows with equal keys add up."""
    parts = docs.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), PARAGRAPH)).alias("part"))
    hashed = parts.select(*keys, F.xxhash64(F.lit(1), "part").alias("h1"), F.xxhash64(F.lit(2), "part").alias("h2"))
    sums = [F.sum(F.shiftright(h, s).bitwiseAND(F.lit(LANES))).alias(f"{h}_{s}") for h in ("h1", "h2") for s in range(SHIFTS)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("parts"), *sums)
    names = [c for c in counted.columns if c not in keys]
    return counted.select(*keys, F.array(*names).alias("mark"))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``right``."""
    # The lower counter borrows from its free bit, not from the upper one.
    borrow = POWER + 1 if sign < 0 else 0
    size = 2 * SHIFTS
    total = F.zip_with(F.slice(left, 2, size), F.slice(right, 2, size),
                       lambda a, b: (a.bitwiseOR(F.lit(borrow)) + sign * b).bitwiseAND(F.lit(MODULUS)))
    return F.concat(F.array(F.get(left, F.lit(0)) + sign * F.get(right, F.lit(0))), total)


def _dot(a: Column, b: Column) -> Column:
    """Inner product of two fingerprints, each counter measured from half the number of paragraphs."""
    na, nb = F.get(a, F.lit(0)), F.get(b, F.lit(0))

    def lane(x: Column, bit: int, n: Column) -> Column:
        return (2 * F.shiftright(x, bit).bitwiseAND(F.lit(POWER)) - n).cast("double")

    products = F.zip_with(F.slice(a, 2, 2 * SHIFTS), F.slice(b, 2, 2 * SHIFTS),
                          lambda x, y: lane(x, 0, na) * lane(y, 0, nb) + lane(x, 32, na) * lane(y, 32, nb))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two paragraph multisets, 0 to 1; its standard error is 0.09."""
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    value = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(value)


def in_hex(mark: Column) -> Column:
    """A fingerprint as one string."""
    return F.array_join(F.transform(mark, lambda x: F.lower(F.hex(x))), ".")


def next_ids(docs: DataFrame) -> DataFrame:
    """``(doc_id, half, next_id)``: the next id in ascending order, after the
    last the first, and half the document's length.  Ids are sorted over all
    tasks; only the first id of each sorted part meets the others' in one place."""
    placed = keep(docs.select("doc_id", F.floor(F.coalesce(F.length("text"), F.lit(0)) / 2).cast("int").alias("half"))
                  .orderBy("doc_id").withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = Window.orderBy("part")
    heads = placed.groupBy("part").agg(F.min_by("doc_id", "place").alias("head"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(parts), F.first("head").over(parts)).alias("head"))
    inside = placed.withColumn("follows", F.lead("place").over(Window.partitionBy("part").orderBy("place")).isNotNull())
    inside = inside.withColumn("next_id", F.lead("doc_id").over(Window.partitionBy("part").orderBy("place")))
    return inside.join(heads, "part").select(
        "doc_id", "half", F.when(F.col("follows"), F.col("next_id")).otherwise(F.col("head")).alias("next_id"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of its edited text.

    The edited text has the last half of its characters replaced by as many
    from the start of the next document.  A null text counts as empty; a
    single document is its own next one.  Rows without an id have no place in
    the order and are left out; rows that repeat an id count as one document
    of all their paragraphs.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    after = keep(next_ids(docs))
    given = (docs.join(after.select(F.col("doc_id").alias("before_id"), "half", F.col("next_id").alias("doc_id")), "doc_id")
             .select(F.col("before_id").alias("doc_id"), F.expr("substring(text, 1, half)").alias("start")))
    edited = docs.join(given, "doc_id").withColumn("n_chars", F.length("text")).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.concat(F.expr("substring(text, 1, n_chars - cast(floor(n_chars / 2) as int))"), "start").alias("edited"))
    edited = fingerprints(edited.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "doc_id", "n_chars", "edited_sha256")
    own = keep(fingerprints(docs, "text", "doc_id"))
    following = after.select("doc_id", "next_id").join(
        own.select(F.col("doc_id").alias("next_id"), F.col("mark").alias("next_mark")), "next_id").drop("next_id")
    marked = edited.withColumnRenamed("mark", "edited_mark").join(own, "doc_id").join(following, "doc_id")
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", in_hex(F.col("mark")).alias("fingerprint"),
        in_hex(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return edit_likeness(read(spark, root, "documents"))
