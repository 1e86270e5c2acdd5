"""Near-duplicate line removal with a deletion-neighbourhood join.

The unit of an edit is a word: two lines are near when inserting, deleting or
replacing one word turns one into the other.  Each line emits a hashed key for
itself and for every variant that lacks one word; lines that meet in a key are
within the bound, which is then verified on their words.  The earliest of near
lines stays, in the order of document id and line number.

Lines within one edit share their first or their last half, so only lines
that share a half with another line emit variants, and only for the other
half.  Within a batch the earliest line of a key stands for all, so a line or
template that fills a third of the corpus meets once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.llm.corpus import read, store

MIN_WORDS = 5
LINE_BREAK = "\n"
LINES_AT_ONCE = 20_000
SIDES = ("front1", "front2", "back1", "back2")
ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _keys_of(line: str, min_words: int) -> tuple[bytes, int, int, int, int] | None:
    words = line.lower().encode("utf-8", "replace").split()
    n = len(words)
    if n < min_words:
        return None
    own, shorter = n // 2, (n - 1) // 2
    front, back = (b" ".join(words[:own]), b" ".join(words[n - own:]))
    front1, back1 = xxhash.xxh3_64_intdigest(front), xxhash.xxh3_64_intdigest(back, 1)
    front2 = back2 = 0
    if own != shorter:
        front2 = xxhash.xxh3_64_intdigest(b" ".join(words[:shorter]))
        back2 = xxhash.xxh3_64_intdigest(b" ".join(words[n - shorter:]), 1)
    return xxhash.xxh3_128_digest(b" ".join(words)), front1, front2, back1, back2


def line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line of at least ``min_words`` words: its place, a 128-bit
    key of its words and the hashes of its halves, 0 where a half has no second length."""
    def frame(places: list, keys: list) -> pd.DataFrame:
        whole = np.frombuffer(b"".join([k[0] for k in keys]), "<i8").reshape(-1, 2)
        halves = np.array([k[1:] for k in keys], np.uint64).reshape(-1, 4).view(np.int64)
        ids, numbers = zip(*places)
        return pd.DataFrame({"doc_id": ids, "line_no": numbers, "k1": whole[:, 0], "k2": whole[:, 1],
                             **{side: halves[:, i] for i, side in enumerate(SIDES)}})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, keys = [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                for number, line in enumerate(text.split(LINE_BREAK)):
                    key = _keys_of(line, min_words)
                    if key is not None:
                        places.append((doc_id, number))
                        keys.append(key)
                    if len(keys) == LINES_AT_ONCE:
                        yield frame(places, keys)
                        places, keys = [], []
        if keys:
            yield frame(places, keys)

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInPandas(
        scan, "doc_id long, line_no int, k1 long, k2 long, " + ", ".join(f"{side} long" for side in SIDES))


@F.pandas_udf(T.BinaryType())
def packed(text: pd.Series) -> pd.Series:
    """Texts compressed for their way through a shuffle."""
    press = zstandard.ZstdCompressor(level=1)
    return pd.Series([None if t is None else press.compress(t.encode("utf-8", "replace")) for t in text], dtype="object")


@F.pandas_udf(T.StringType())
def unpacked(data: pd.Series) -> pd.Series:
    """The texts that ``packed`` compressed."""
    press = zstandard.ZstdDecompressor()
    return pd.Series([None if d is None else press.decompress(d).decode() for d in data], dtype="object")


def variant_keys(line: str, front: bool, back: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """128-bit keys of a line's words without each one word, and of the whole
    line last; and for each the position of the missing word.  Where only the
    ``front`` is shared with another line the edit lies behind it, and where
    only the ``back`` is, before it."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in line.lower().encode("utf-8", "replace").split()], np.uint64)
    n = len(words)
    half = (n - 1) // 2
    gaps = np.arange(0 if back else half, n if front else min(n, n - half + 1))
    out = []
    for odd in ODD:
        power = np.cumprod(np.full(n + 1, odd, np.uint64))
        mixed = (words ^ (words >> np.uint64(29))) * odd
        head = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * power[:n], dtype=np.uint64)])
        # A word behind the gap moves one place forward.
        tail = np.concatenate([np.cumsum((mixed[1:] * power[:n - 1])[::-1], dtype=np.uint64)[::-1], np.zeros(1, np.uint64)])
        out.append(np.append(head[gaps] + tail[gaps], head[n]).view(np.int64))
    return out[0], out[1], np.append(gaps, -1)


def _emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of each line.  Lines of one batch that share a key and a gap are
    near: only the earliest of them travels on, the others are known to repeat it."""
    for batch in batches:
        for at in range(0, len(batch), 4000):
            part = batch.iloc[at:at + 4000].sort_values(["doc_id", "line_no"])
            keys = [variant_keys(*row) for row in zip(part["line"], part["front"], part["back"])]
            row = np.repeat(np.arange(len(part)), [len(k[0]) for k in keys])
            v1, v2, gap = (np.concatenate([k[i] for k in keys]) for i in range(3))
            order = np.lexsort((row, gap, v2, v1))
            v1, v2, gap, row = v1[order], v2[order], gap[order], row[order]
            head = np.concatenate([[True], (v1[1:] != v1[:-1]) | (v2[1:] != v2[:-1]) | (gap[1:] != gap[:-1])])
            least = row[np.flatnonzero(head)[np.cumsum(head) - 1]]
            ids, numbers = part["doc_id"].to_numpy(), part["line_no"].to_numpy()
            late, first = np.unique(row[~head], return_index=True)
            early = least[~head][first]
            yield pd.DataFrame({
                "v1": np.append(v1[head], v1[~head][first]), "v2": np.append(v2[head], v2[~head][first]),
                "gap": np.append(gap[head], np.full(len(late), -2)).astype("int32"),
                "doc_id": np.append(ids[row[head]], ids[late]), "line_no": np.append(numbers[row[head]], numbers[late]),
                "early_id": np.append(np.zeros(head.sum(), "int64"), ids[early]),
                "early_no": np.append(np.zeros(head.sum(), "int32"), numbers[early])})


def within_one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced word at most separates two lines."""
    x, y = sorted((a.lower().split(), b.lower().split()), key=len)
    if len(y) - len(x) > 1:
        return False
    at = next((i for i, (u, v) in enumerate(zip(x, y)) if u != v), len(x))
    return x[at + (len(x) == len(y)):] == y[at + 1:]


def near_lines(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(k1, k2)`` of the distinct lines that have an earlier line within one
    edit.  ``texts(doc_id, data)`` holds the compressed texts."""
    sides = F.explode(F.array(*[
        F.struct(F.col(c).alias("half"), F.lit(c[:-1] == "front").alias("is_front")) for c in SIDES]))
    halves = distinct.select("k1", "doc_id", "line_no", sides.alias("side")).select("k1", "doc_id", "line_no", "side.*").where("half <> 0")
    shared = halves.groupBy("half").agg(F.min("k1").alias("lo"), F.max("k1").alias("hi")).where("lo <> hi").select("half")
    wanted = (halves.drop("k1").join(shared, "half", "left_semi").groupBy("doc_id", "line_no")
              .agg(F.max("is_front").alias("front"), F.min("is_front").alias("front_only"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "front", (~F.col("front_only")).alias("back"))).alias("wanted")))
    lines = store(texts.join(wanted, "doc_id")
                 .select("doc_id", F.split(unpacked("data"), LINE_BREAK).alias("lines"), F.explode("wanted").alias("at"))
                 .select("doc_id", "at.*", F.get("lines", F.col("at.line_no")).alias("line")))

    keys = lines.mapInPandas(_emit, "v1 long, v2 long, gap int, doc_id long, line_no int, early_id long, early_no int")
    place = F.struct("doc_id", "line_no")
    # Replaced word: the same gap in both lines.  Missing word: a whole line meets a variant with any gap.
    same_gap, any_gap = Window.partitionBy("v1", "v2", "gap"), Window.partitionBy("v1", "v2")
    met = (keys.repartition("v1", "v2").withColumn("replaced", F.min(place).over(same_gap))
           .withColumn("whole", F.min(F.when(F.col("gap") == -1, place)).over(any_gap))
           .withColumn("longer", F.min(F.when(F.col("gap") >= 0, place)).over(any_gap)))
    partner = (F.when(F.col("gap") == -2, F.struct(F.col("early_id").alias("doc_id"), F.col("early_no").alias("line_no")))
               .when(F.col("gap") == -1, F.col("longer")).otherwise(F.least("replaced", "whole")))
    pairs = (met.select("doc_id", "line_no", partner.alias("early"))
             .where(F.col("early") < place)
             .groupBy("doc_id", "line_no").agg(F.min("early").alias("early"))
             .select("doc_id", "line_no", F.col("early.doc_id").alias("early_id"), F.col("early.line_no").alias("early_no")))

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_edit(x, y) for x, y in zip(a, b)], dtype="bool")

    own = lines.select("doc_id", "line_no", "line")
    found = (pairs.join(own, ["doc_id", "line_no"]).join(own.toDF("early_id", "early_no", "early_line"), ["early_id", "early_no"])
             .where(verified("line", "early_line")).select("doc_id", "line_no"))
    return distinct.join(found, ["doc_id", "line_no"], "left_semi").select("k1", "k2")


def removed_lines(docs: DataFrame, texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, removed)``: the numbers of the lines that repeat an earlier
    line exactly or within one word.  ``texts`` holds the texts of ``docs``
    compressed."""
    keys = store(line_keys(docs, min_words))
    distinct = store(keys.groupBy("k1", "k2", *SIDES).agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
        .select("k1", "k2", *SIDES, "copies", "first.*"))
    near = near_lines(texts, distinct).withColumn("near", F.lit(True))
    bad = distinct.join(near, ["k1", "k2"], "left").where("copies > 1 or near").select(
        "k1", "k2", F.col("doc_id").alias("first_id"), F.col("line_no").alias("first_no"), F.coalesce("near", F.lit(False)).alias("near"))
    later = (F.col("doc_id") > F.col("first_id")) | (F.col("line_no") > F.col("first_no"))
    return (keys.select("doc_id", "line_no", "k1", "k2").join(bad, ["k1", "k2"]).where(F.col("near") | later)
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("removed")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` free of repeated lines, plus ``n_lines`` and ``n_removed``.

    White space and case do not count.  Lines of fewer than ``min_words``
    words always stay.  A null text stays null with 0 lines.  Rows that repeat
    a document id share the lines removed from any of them; rows without an id
    keep their text and are compared with none.  Every other column is
    returned as it came.
    """
    kept = F.filter(F.split("text", LINE_BREAK), lambda x, i: ~F.array_contains("removed", i))
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    texts = docs.select("doc_id", packed("text").alias("data"), F.struct(F.lit(0).alias("_"), *names).alias("rest"))
    removed = removed_lines(docs.select("doc_id", "text"), texts.select("doc_id", "data"), min_words)
    joined = texts.join(removed, "doc_id", "left").select("doc_id", unpacked("data").alias("text"), "rest", "removed")
    return joined.select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, LINE_BREAK)).alias("text"),
        *[F.col("rest")[n].alias(n) for n in names],
        F.coalesce(F.size(F.split("text", LINE_BREAK)), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    return without_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` in their own columns, ``n_chars`` counted anew."""
    own = {n: f"_own_{n}" for n in ("n_lines", "n_removed") if n in docs.columns}
    out = without_repeated_lines(docs.withColumnsRenamed(own)).withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
