"""Repeated passages removed by exact window counting over super-k-mers.

A window is ``WINDOW`` consecutive words.  Its minimiser is the smallest hash
among its ``GRAM``-word runs, so equal windows have equal minimisers.
Consecutive windows with one minimiser travel together as one packed string of
words to the minimiser's bucket, where sorting brings equal windows together
and finds the first document of each.  A batch compresses what it sends to a
bucket, and the number of buckets follows the size of the corpus.

Windows that a batch of documents already holds in an earlier document are
settled before anything travels, so a passage that very many documents share
arrives once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

WINDOW, GRAM = 13, 2
#: Characters of text for each bucket.
BUCKET_CHARS = 4_000_000
#: Words handled at once in a task.
BATCH_WORDS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _rolled(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` codes."""
    out = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(29))) * _STEP + codes[k:k + len(out)]
    return out ^ (out >> np.uint64(32))


def first_owner(words: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For the window at each of ``starts``, the smallest owner of an equal window.

    Windows are sorted by a hash, and neighbours in that order are compared
    word by word; should different windows share a hash, the words themselves
    are sorted.
    """
    if not len(starts):
        return owner
    code = _rolled((words.astype(np.uint64) + np.uint64(1)) * _STEP, WINDOW)[starts]
    order = np.lexsort((owner, code))
    at = starts[order]
    same = code[order][1:] == code[order][:-1]
    twins = np.flatnonzero(same)
    equal = np.ones(len(twins), bool)
    for k in range(WINDOW):
        equal &= words[at[twins] + k] == words[at[twins + 1] + k]
    if not equal.all():
        columns = [words[starts + k] for k in range(WINDOW)]
        order = np.lexsort((owner, *columns))
        same = np.logical_and.reduce([c[order][1:] == c[order][:-1] for c in columns])
    head = np.concatenate([[True], ~same])
    out = np.empty_like(owner)
    out[order] = owner[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    return out


def _runs(flags: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags over which the keys stay equal."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for key in keys:
        cut |= key[at[1:]] != key[at[:-1]]
    return at[np.concatenate([[True], cut])], at[np.concatenate([cut, [True]])]


def _numbered(words: list[bytes]) -> tuple[np.ndarray, dict[bytes, int]]:
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)), known


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every window of rows that lie one behind the other."""
    counts = np.maximum(sizes - WINDOW + 1, 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    begin = np.cumsum(sizes) - sizes
    return row, begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _pack(ids: list[int], texts: list[list[bytes]], buckets: int) -> pd.DataFrame:
    """A row for each bucket with the packed strings of the windows still
    open, and one without words for the ranges already known to repeat."""
    sizes = np.array([len(t) for t in texts], np.int64)
    words = [w for t in texts for w in t]
    number, known = _numbered(words)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    row, start = _windows(sizes)
    doc, begin = np.asarray(ids, np.int64)[row], (np.cumsum(sizes) - sizes)[row]
    settled = first_owner(number, start, doc) < doc
    grams = _rolled(hashed[number], GRAM)
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1).min(axis=1)[start]
    joined = b" ".join(words)
    place = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    pack, rows = zstandard.ZstdCompressor(level=3).compress, []

    def add(bucket: int, lo: np.ndarray, hi: np.ndarray, data: bytes | None) -> None:
        spans = np.stack([doc[lo], start[lo] - begin[lo], start[hi] - begin[hi] + WINDOW])
        rows.append((bucket, pack(spans.tobytes()), data))

    lo, hi = _runs(settled, row)
    if len(lo):
        add(int(doc[0]) % buckets, lo, hi, None)
    lo, hi = _runs(~settled, row, least)
    bucket = ((least[lo] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    heads = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, heads[1:]) if len(order) else []:
        spans = zip(place[start[lo[part]]].tolist(), (place[start[hi[part]] + WINDOW] - 1).tolist())
        add(int(bucket[part[0]]), lo[part], hi[part], pack(b" ".join([joined[a:b] for a, b in spans])))
    return pd.DataFrame(rows, columns=["bucket", "spans", "words"])


def _pack_batches(buckets: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode("utf-8", "replace").split()
                if len(words) < WINDOW:
                    continue
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
                if size >= BATCH_WORDS:
                    yield _pack(ids, texts, buckets)
                    ids, texts, size = [], [], 0
            if ids:
                yield _pack(ids, texts, buckets)

    return pack


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Word ranges of a bucket's windows that start in an earlier document."""
    unpack = zstandard.ZstdDecompressor().decompress
    done = rows["words"].isna()
    spans = [np.concatenate([np.frombuffer(unpack(s), np.int64).reshape(3, -1) for s in part], axis=1) if len(part)
             else np.zeros((3, 0), np.int64) for part in (rows["spans"][done], rows["spans"][~done])]
    ids, begin, end = spans[1]
    sizes = end - begin
    number, _ = _numbered(b" ".join([unpack(w) for w in rows["words"][~done]]).split())
    row, start = _windows(sizes)
    doc = ids[row]
    lo, hi = _runs(first_owner(number, start, doc) < doc, row)
    shift = (begin - (np.cumsum(sizes) - sizes))[row]
    found = np.stack([doc[lo], start[lo] + shift[lo], start[hi] + shift[hi] + WINDOW])
    return pd.DataFrame(np.concatenate([spans[0], found], axis=1).T, columns=["doc_id", "start", "stop"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, ranges)``: the word ranges of each document that are covered
    by windows starting in a document with a smaller id."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(64, chars // BUCKET_CHARS)
    packed = docs.where("text is not null and doc_id is not null").select("doc_id", "text").mapInPandas(
        _pack_batches(buckets), "bucket long, spans binary, words binary")
    settled = packed.groupBy("bucket").applyInPandas(_settle, "doc_id long, start long, stop long")
    return settled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def _cut(text: str | None, ranges) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "replace").split()
    if ranges is None:
        return len(words), 0, b" ".join(words).decode()
    gone = np.zeros(len(words) + 1, np.int64)
    for r in ranges:
        if r["start"] < len(words):
            gone[r["start"]] += 1
            gone[min(r["stop"], len(words))] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    kept = b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()])
    return len(words), int(gone.sum()), kept.decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``n_words``, ``n_removed`` and ``kept``, the
    words that stay, joined by one space.

    Windows are judged on the texts as given, not on what is left of them.  A
    text of fewer words than a window, an empty text and a null text lose
    nothing.  A passage repeated inside one document stays.
    """

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, r) for t, r in zip(text, ranges)], columns=["n_words", "n_removed", "kept"])

    return (docs.join(repeated_ranges(docs), "doc_id", "left")
            .withColumn("cut", cut("text", "ranges")).drop("ranges").select("*", "cut.*").drop("cut"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of earlier documents."""
    return without_repeats(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` in their own columns without repeated passages; texts that lose nothing stay as they are."""
    cut = without_repeats(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (cut.select("row.*", text.alias("_kept")).withColumn("text", F.col("_kept"))
            .withColumn("n_chars", F.length("_kept").cast("long")).select(*docs.columns))
