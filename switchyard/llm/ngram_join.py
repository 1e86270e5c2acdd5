"""N-gram Jaccard join with a MinHash LSH forest.

Each distinct text gets one prefix trie label per tree: eight MinHash values of
one byte each.  Matched prefixes are shortened until the trees together reach
the target recall at the similarity threshold.  All texts that share a prefix
meet, however many they are; those whose whole signatures agree well enough are
grouped, and all members of a group are then compared exactly on their shingles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.components import connected_components, count_links
from switchyard.llm.corpus import keep, read

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 24, 8
TARGET_RECALL = 0.999
#: Texts sharing a prefix are joined in pairs up to this number, and compared block by block beyond it.
FEW = 32
#: A signature's estimate may fall this far below the threshold: five standard errors.
MARGIN = 0.15
WORD = re.compile(r"\w+")
_ODD = np.random.default_rng(5).integers(1, 1 << 62, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams.  A text of
    fewer words is one n-gram; a text without words has none."""
    words = " ".join(WORD.findall((text or "").lower())).encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(codes) - size + 1)
    out = np.full(n, len(words[:size]), np.uint64)
    for k in range(min(size, len(codes))):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    return np.unique(out)


def signature(items: np.ndarray) -> bytes:
    """One byte per hash function of the smallest hashed shingle."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 512):
        mixed = items[start:start + 512]
        mixed = mixed ^ (mixed >> np.uint64(32))
        np.minimum(least, (mixed[None, :] * _ODD[:, None]).min(axis=1), out=least)
    return ((least * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(56)).astype(np.uint8).tobytes()


def prefix_length(threshold: float = THRESHOLD, target: float = TARGET_RECALL) -> int:
    """The longest prefix at which some tree matches a pair of ``threshold``
    similarity with probability ``target``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < target:
        depth -= 1
    return depth


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            items = shingles(text)
            d1, d2 = np.frombuffer(hashlib.blake2b(items.tobytes(), digest_size=16).digest(), np.int64).tolist()
            rows.append((doc_id, d1, d2, len(items), signature(items)))
        yield pd.DataFrame(rows, columns=["doc_id", "d1", "d2", "n", "signature"])


def _prefixes(depth: int):
    """A 64-bit key of each text's first ``depth`` values in every tree."""
    shift = np.uint64(8 * (DEPTH - depth))
    trees = np.arange(TREES, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels = np.frombuffer(b"".join(batch["signature"]), ">u8").astype(np.uint64) >> shift
            mixed = labels * np.uint64(0x9E3779B97F4A7C15) ^ np.tile(trees, len(batch))
            yield pd.DataFrame({"prefix": mixed.view(np.int64), "id": np.repeat(batch["id"].to_numpy(np.int64), TREES)})

    return keys


def signatures_agree(left: list[bytes], right: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of signatures may belong to texts that reach the threshold."""
    a, b = (np.ascontiguousarray(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1).T) for x in (left, right))
    same = np.zeros((len(left), len(right)), np.uint8)
    for x, y in zip(a, b):
        same += np.equal.outer(x, y).view(np.uint8)
    return same >= (threshold - MARGIN) * len(a)


def likely_links(signed: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links ``(a, b)`` that connect all texts of ``signed(id, signature)``
    which share a prefix in some tree and whose signatures agree."""
    keys = signed.mapInPandas(_prefixes(prefix_length(threshold)), "prefix long, id long")
    shared = keep(keys.withColumn("n", F.count("*").over(Window.partitionBy("prefix"))).where("n > 1"))
    few = shared.where(F.col("n") <= FEW)
    pairs = (few.select("prefix", F.col("id").alias("a")).join(few.select("prefix", F.col("id").alias("b")), "prefix")
             .where("a < b").select("a", "b").distinct())

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (x, y))
        return pd.Series((a == b).mean(axis=1) >= threshold - MARGIN)

    found = (pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
             .where(alike("sa", "sb")).select("a", "b"))
    many = shared.where(F.col("n") > FEW).select("id", F.col("prefix").alias("component"), F.lit(1).alias("copies"))
    crowded = count_links(many, signed.toDF("id", "payload"), lambda a, b: signatures_agree(a, b, threshold))
    return found.union(crowded.where("least < id").select("id", "least"))


def jaccard_links(left: list[bytes], right: list[bytes], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold."""
    sets = [np.frombuffer(x, np.uint64) for x in left], [np.frombuffer(x, np.uint64) for x in right]
    sizes = [np.array([len(x) for x in side]) for side in sets]
    items = [np.concatenate(side) for side in sets]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.intersect1d(*map(np.unique, items), assume_unique=True)
    if len(left) == len(right) and all(x is y for x, y in zip(left, right)):
        values, counts = np.unique(items[0], return_counts=True)
        shared = values[counts > 1]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        part, grid = shared[start:start + 4096], []
        for side in (0, 1):
            at = np.searchsorted(part, items[side])
            at[at == len(part)] = 0
            found = part[at] == items[side]
            cells = np.zeros((len(sets[side]), len(part)), np.float32)
            cells[owner[side][found], at[found]] = 1
            grid.append(cells)
        both += grid[0] @ grid[1].T
    return both >= threshold * (sizes[0][:, None] + sizes[1][None, :] - both) - 1e-6


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document of ``docs(doc_id, text)`` with its class and links.

    ``class_id`` is the smallest id reachable by links and ``n_links`` the
    number of other documents whose n-gram sets reach ``threshold``.  Null
    texts and texts without words link with nothing.  Texts with equal n-grams
    are compared once and counted as often as they occur.  A row that repeats
    an id and its text counts once; several different texts of one id are not
    told apart.  Rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = keep(docs.mapInPandas(_signatures, "doc_id long, d1 long, d2 long, n int, signature binary")
                  .dropDuplicates(["doc_id", "d1", "d2"]))
    distinct = keep(signed.where("n > 0").groupBy("d1", "d2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    groups = connected_components(likely_links(distinct.select("id", "signature"), threshold))
    groups = keep(groups.union(groups.select("component", "component").distinct()))

    @F.pandas_udf("binary")
    def sets(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    payload = (docs.select(F.col("doc_id").alias("id"), "text").join(groups.select("id"), "id", "left_semi")
               .select("id", sets("text").alias("payload")))
    found = keep(count_links(groups.join(distinct.select("id", "copies"), "id"), payload,
                             lambda a, b: jaccard_links(a, b, threshold)))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    texts = (distinct.select("d1", "d2", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
             .select("d1", "d2", F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("doc_id", "d1", "d2").join(texts, ["d1", "d2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and link count of every document."""
    return near_duplicates(read(spark, root, "documents"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each class of near duplicates, in its own columns.
    Rows without an id stay, and rows that repeat an id stay or go together."""
    gone = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
