"""Lexical retrieval packing: documents that share words fill one sequence.

Documents are dealt to shards by a hash of their id and text.  Each shard holds a BM25
inverted index over the words of its documents.  A sequence starts with a seed
document; the best-scoring unused documents fill the rest of its window, and
the last one is cut so that no window but a shard's last has padding.  The
rest of a cut document seeds the next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read
from switchyard.llm.words import word_tokenizer

WINDOW = 4096
END_ID = 2
#: Documents tokenized together, so that a new word is learned once for all.
DOCS_AT_ONCE = 1000
K1, B = 1.2, 0.75
PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "shard int, sequence long, offset long")


class WordIndex:
    """BM25 inverted index over the documents of one shard.  A word is the sum
    of its tokens' random codes.  Words in more than half of the documents
    have no weight and are left out, as are words of a single document, which
    match no other."""

    def __init__(self, docs: list[np.ndarray], word_end: np.ndarray):
        n = len(docs)
        codes = np.random.default_rng(11).integers(1, 1 << 62, len(word_end), np.int64)
        lengths = np.array([len(d) for d in docs], np.int64)
        tokens = np.concatenate(docs) if n else np.zeros(0, np.uint32)
        last = np.flatnonzero(word_end[tokens])
        begin = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
        word = np.add.reduceat(codes[tokens], begin) if len(last) else np.zeros(0, np.int64)
        owner = np.searchsorted(np.cumsum(lengths), last, side="right")
        bits = max(1, int(n).bit_length())
        pairs, tf = np.unique((word << np.int64(bits)) | owner, return_counts=True)
        owner, word = pairs & ((1 << bits) - 1), pairs >> np.int64(bits)
        head = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else np.zeros(0, np.int64)
        df = np.diff(np.append(head, len(word)))
        keep = np.repeat((df > 1) & (2 * df < n + 1), df)
        weight = np.repeat(np.log((n - df + 0.5) / (df + 0.5) + 1e-12), df)[keep]
        term = np.repeat(np.arange(len(df)), df)[keep]
        self.owner, tf = owner[keep], tf[keep]
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if n else 1.0))
        self.impact = weight * tf * (K1 + 1) / (tf + norm[self.owner])
        self.begin = np.searchsorted(term, np.arange(len(df) + 1))
        order = np.argsort(self.owner, kind="stable")
        self.terms = term[order]
        self.first = np.searchsorted(self.owner[order], np.arange(n + 1))
        self.n = n

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the words of ``doc``."""
        terms = self.terms[self.first[doc]:self.first[doc + 1]]
        begin, size = self.begin[terms], self.begin[terms + 1] - self.begin[terms]
        if not size.sum():
            return np.zeros(self.n)
        at = np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        return np.bincount(self.owner[at], self.impact[at], self.n)


def fill_windows(docs: list[np.ndarray], word_end: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every
    token of ``docs`` once."""
    index = WordIndex(docs, word_end)
    size = np.array([len(d) for d in docs], np.int64)
    begin = size - size % window
    pieces, sequence = [], 0
    for doc in np.flatnonzero(begin):
        for start in range(0, int(begin[doc]), window):
            pieces.append((int(doc), start, window, sequence, 0))
            sequence += 1
    unused = size > begin
    queue, at, seed = np.argsort(-(size - begin), kind="stable"), 0, -1
    while True:
        if seed < 0:
            while at < len(queue) and not unused[queue[at]]:
                at += 1
            if at == len(queue):
                return pieces
            seed = int(queue[at])
        offset, current, order = 0, seed, None
        while current >= 0:
            take = int(min(size[current] - begin[current], window - offset))
            pieces.append((current, int(begin[current]), take, sequence, offset))
            begin[current] += take
            offset += take
            unused[current] = begin[current] < size[current]
            if offset == window:
                break
            if order is None:
                order = np.flatnonzero(unused)
                order = order[np.argsort(-index.scores(seed)[order], kind="stable")]
            order = order[unused[order]]
            fits = np.flatnonzero(size[order] - begin[order] <= window - offset)
            current = int(order[fits[0]]) if len(fits) else int(order[0]) if len(order) else -1
        seed = current if current >= 0 and unused[current] else -1
        sequence += 1


def pack(docs: DataFrame, tokenizer: str, docs_per_shard: int = 1000, window: int = WINDOW) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window`` tokens.

    Returns one row per piece of a document with its token ids (32-bit,
    little-endian).  ``(shard, sequence)`` names a sequence.  The number of
    shards follows the number of documents, so a shard's size does not depend
    on the corpus.  A null text counts as empty and keeps its closing token;
    rows that repeat an id are packed one by one; an empty table gives no row.
    """
    shards = max(1, -(-docs.count() // docs_per_shard))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, end = word_tokenizer(tokenizer), np.array([END_ID], "<u4").tobytes()
        for text in batches:
            texts = [t or "" for t in text]
            yield pd.Series([ids + end for at in range(0, len(texts), DOCS_AT_ONCE)
                             for ids in words.encode_all(texts[at:at + DOCS_AT_ONCE])], dtype="object")

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("doc_id", kind="stable")
        ids = shard["doc_id"].to_numpy()
        tokens = [np.frombuffer(t, "<u4") for t in shard["tokens"]]
        words = word_tokenizer(tokenizer)
        # All texts are encoded by now, and the Python process lives on to serve other jobs.
        words.forget()
        pieces = fill_windows(tokens, words.word_end, window)
        doc, start, length, sequence, offset = (list(c) for c in zip(*pieces))
        return pd.DataFrame({
            "doc_id": ids[doc], "start": start, "length": length,
            "tokens": [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)],
            "doc_tokens": [len(tokens[d]) for d in doc], "shard": shard["shard"].iloc[0],
            "sequence": sequence, "offset": offset})

    dealt = docs.select("doc_id", encode("text").alias("tokens"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"))
    pieces = dealt.groupBy("shard").applyInPandas(fill, PIECES)
    return pieces.withColumn("sequence_id", F.col("sequence") * F.lit(shards) + F.col("shard"))


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, docs: DataFrame, root: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with a checksum of their ids."""
    return pack(docs, tokenizer or tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every whole document of the corpus."""
    return pack_documents(spark, read(spark, root, "documents"), root)
