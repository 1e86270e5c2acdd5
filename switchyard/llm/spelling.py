"""Spelling variants: words that differ by one letter from a far more frequent one.

Letters are hashed to a few symbols, which turns each word into a reduced word.
All reduced words within one edit of it are generated as hashed keys and
looked up among the reduced words of the vocabulary; whoever shares a key is
compared in its real spelling.  Words one edit apart always meet: the same edit,
or none, leads from one reduced word to the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import store

#: Runs of Latin letters; only A to Z are lower-cased.
LETTER = "[A-Za-zÀ-ÿ]"
LOWER = str.maketrans({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 100_000
#: Letters of the words whose neighbourhoods are generated together.
LETTERS_AT_ONCE = 20_000
#: An odd base of the polynomial hash modulo 2^64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts of ``docs(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(f"{LETTER}{{{min_letters},}}").findall, Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(find(text.as_py()))
                if len(counts) > COUNTED:
                    yield found(counts)
                    counts.clear()
        yield found(counts)

    def found(counts: Counter) -> pa.RecordBatch:
        words = [word if word.islower() else word.translate(LOWER) for word in counts]
        return pa.record_batch([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = docs.where(F.col("text").isNotNull()).select("text")
    total = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return total.where(F.col("n") >= min_count)


class Reduction:
    """Hashed keys of reduced words over ``symbols`` symbols.

    A key is the sum of each symbol times the base to the power of its place,
    so the keys of all edits follow from the sums up to each place.  Words are
    handled together by length.
    """

    def __init__(self, symbols: int):
        self.symbols = np.arange(1, symbols + 1, dtype=np.uint64)

    def _terms(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbol times power for each word and place, and the powers with one to spare."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
        reduced = (letters * np.uint64(BASE) >> np.uint64(33)) % np.uint64(len(self.symbols)) + np.uint64(1)
        powers = np.cumprod(np.append(np.uint64(1), np.full(letters.shape[1], BASE, np.uint64)), dtype=np.uint64)
        return reduced * powers[:-1], powers

    def keys(self, words: list[str]) -> np.ndarray:
        """The keys of the reduced words of ``words``, which are of one length."""
        return self._terms(words)[0].sum(axis=1, dtype=np.uint64)

    def neighbourhoods(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words``, which are of one length, and the distinct keys of
        the word's reduced word and of every one that is one edit away."""
        terms, powers = self._terms(words)
        until = np.pad(np.cumsum(terms, axis=1, dtype=np.uint64), ((0, 0), (1, 0)))
        whole = until[:, -1:]
        deleted = until[:, :-1] + (whole - until[:, 1:]) * np.uint64(INVERSE)
        replaced = (whole - terms)[:, :, None] + powers[:-1, None] * self.symbols
        inserted = (until + (whole - until) * np.uint64(BASE))[:, :, None] + powers[:, None] * self.symbols
        found = np.sort(np.concatenate([whole, deleted, *(x.reshape(len(words), -1) for x in (replaced, inserted))], axis=1))
        new = np.pad(found[:, 1:] != found[:, :-1], ((0, 0), (1, 0)), constant_values=True)
        return np.nonzero(new)[0], found[new]


def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose words are of one length, with a bounded number of letters."""
    for batch in batches:
        for letters, part in batch.groupby(batch["word"].str.len()):
            size = max(1, LETTERS_AT_ONCE // letters)
            for start in range(0, len(part), size):
                yield part.iloc[start:start + size]


def near_words(words: DataFrame, symbols: int) -> DataFrame:
    """Each ``word`` of ``words(id, word, n)`` with every ``near`` word one edit away and its ``near_n``."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in by_length(batches):
            found = Reduction(symbols).keys(part["word"].tolist())
            yield pd.DataFrame({"key": found.view(np.int64), "near": part["word"], "near_n": part["n"]})

    def neighbourhoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in by_length(batches):
            at, found = Reduction(symbols).neighbourhoods(part["word"].tolist())
            yield pd.DataFrame({"id": part["id"].to_numpy()[at], "key": found.view(np.int64)})

    known = words.mapInPandas(keys, "key long, near string, near_n long")
    asked = words.select("id", "word").mapInPandas(neighbourhoods, "id long, key long")
    met = asked.join(known.hint("shuffle_hash"), "key").drop("key")
    return (met.join(words.select("id", "word"), "id")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that following ``forms(word, form)`` leads to.

    Each pass doubles the steps taken.  A form is several times as frequent as
    its word, so a chain is short, never closes, and a few passes suffice.
    """
    found = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = store(found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if found.where("moved").isEmpty():
            return found.drop("moved")


def spelling_forms(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``docs(text)`` with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``, and what each is a variant of.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; ``n_near`` counts a word's near words.  Its ``form`` is the most frequent
    of them, the first in code-point order among equals, if it is at least
    ``ratio`` times as frequent, else null; ``form_n`` is the form's count and
    ``root`` what the forms lead to, or the word itself.

    Null and empty texts hold no word, repeated rows count each time, and an
    empty table gives no row.  Other columns are not read.
    """
    words = store(word_counts(docs, min_letters, min_count).withColumn("id", F.monotonically_increasing_id()))
    # As many reduced words of the shortest kind as words, so that few words share one however large the vocabulary is.
    symbols = max(4, int(np.ceil(words.count() ** (1 / min_letters))))
    near = near_words(words, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    best_n = -F.col("best.col1")
    found = store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), best_n.alias("form_n"))).alias("found")))
    found = found.select("word", "n", "n_near", "found.form", "found.form_n")
    led = roots(found.where(F.col("form").isNotNull()))
    return found.join(led, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
