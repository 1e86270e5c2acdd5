"""Token counts of whole texts, from the lengths of their words.

Pieces of the model never cross a word's start or a line break, so a text's
count is the sum over its words.  Words are looked up in two tiers: a table of
the words that are frequent in the corpus, which every worker receives, then
each worker's own memory of the words it has met.  Only words in neither are
encoded, and no word ever travels in a shuffle.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

MARK = "▁"
#: A run of spaces or a line break, and what follows up to the next.
SPACED = regex.compile(r" +[^ \n]*|\n[^ \n]*")
#: A word is frequent in a part of the corpus if it makes up at least one in so many of its words.
SHARE = 20_000
#: Most words in the table that is sent to the workers, and letters in each, which bounds the table to a few megabytes.
FREQUENT, LETTERS = 50_000, 40
#: Most words that a worker remembers besides.
RECENT = 300_000
TOKEN_LIMIT = 4096


def words_of(text: str) -> list[str]:
    """The words of a text: each takes the spaces before it, without the first
    one, or the line break before it.  Joined with that first space, which a
    text also has before its start, they give the text again."""
    if MARK in text:
        text = text.replace(MARK, " ")
    if text.startswith(" ") or "  " in text:
        return [word.removeprefix(" ") for word in SPACED.findall(f" {text}")]
    return text.replace("\n", " \n").split(" ") if text else []


class WordLengths(dict):
    """Tokens of each word: the frequent ones at once, others when asked for."""

    def __init__(self, model: str, frequent: dict[str, int] | None = None, recent: int = RECENT):
        super().__init__(frequent or {})
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError(f"pieces of {model} cross words")
        self.before = len(self.model.encode("\n"))
        self.recent, self.limit = {}, recent

    def __missing__(self, word: str) -> int:
        length = self.recent.get(word)
        if length is None:
            length = len(self.model.encode(f"\n{word}" if word.startswith("\n") else f"\n {word}")) - self.before
            if len(word) <= LETTERS:
                if len(self.recent) >= self.limit:
                    self.recent.clear()
                self.recent[word] = length
        return length

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, words_of(text)))


@functools.lru_cache(maxsize=1)
def worker_lengths(model: str, frequent: Broadcast) -> WordLengths:
    """The lengths that the tasks of one worker share."""
    return WordLengths(model, frequent.value)


def frequent_words(docs: DataFrame, size: int = FREQUENT, share: int = SHARE) -> list[str]:
    """At most ``size`` words of at most ``LETTERS`` letters that occur most often.

    Every word of every text is counted where it is read.  A part passes on
    only words with at least one in ``share`` of its words, so at most
    ``share`` rows, however large it is.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = words_of(text)
                total += len(words)
                counts.update(words)
                if len(counts) > 10 * share:
                    # What is below the share so far can only come back by more than it loses here.
                    counts = Counter({w: n for w, n in counts.items() if n * share >= total})
        found = [w for w, n in counts.items() if n * share >= total and len(w) <= LETTERS]
        yield pd.DataFrame({"word": pd.Series(found, dtype="object"), "n": [counts[w] for w in found]})

    parts = docs.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "word string, n long")
    top = parts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


def with_token_counts(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs(doc_id, text)`` with the bytes and tokens of each whole text and
    whether it has more than ``limit`` tokens.

    A null text counts as empty, with no token.  Each row is counted by
    itself: rows that repeat an id, or have none, stay as they are.  An empty
    table gives no row.
    """
    lengths = WordLengths(model)
    sent = docs.sparkSession.sparkContext.broadcast({w: lengths[w] for w in frequent_words(docs)})

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = worker_lengths(model, sent)
        for text in batches:
            yield pd.Series([known.count(t) for t in text], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Count the tokens of every whole document."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read(spark, root, "documents"), model)
