"""Quality classifier: a linear hinge-loss model over Naive Bayes features.

A text is the set of its hashed byte n-grams, plus indicators of how often a
word directly repeats.  Each indicator is scaled by the log ratio of its
frequency in good and bad texts, and a support vector machine is fitted to the
scaled indicators by dual coordinate descent.  A logistic curve, fitted on
texts the machine did not see, turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

FEATURE_BITS = 18
NGRAMS = (2, 3)
REPEAT_SHARES = (0.02, 0.1, 0.3, 0.6)
CHUNK = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    parts = []
    for start in range(0, len(data), CHUNK):
        piece = data[start:start + CHUNK + max(NGRAMS) - 1].astype(np.uint64)
        for n in NGRAMS:
            m = len(piece) - n + 1
            if m <= 0:
                continue
            code = np.full(m, n, np.uint64)
            for k in range(n):
                code = code * np.uint64(257) + piece[k:k + m]
            code *= np.uint64(0x9E3779B97F4A7C15)
            parts.append(np.unique((code >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)))
    words = (text or "").split()
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words))
    parts.append(np.array([(1 << FEATURE_BITS) + i for i, s in enumerate(REPEAT_SHARES) if repeats > s], np.int32))
    return np.unique(np.concatenate(parts))


@dataclass(frozen=True)
class QualityModel:
    """``weight`` holds machine weight times log-count ratio, ``square`` the
    squared ratio, so a margin is one sum divided by a length."""

    weight: np.ndarray
    square: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        ids = features(text)
        margin = self.weight[ids].sum() / max(1e-9, float(np.sqrt(self.square[ids].sum()))) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _descend(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, size: int,
             cost: np.ndarray, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; the bias is one more input of value 1."""
    weight, bias, alpha = np.zeros(size), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            ids, x = rows[i], values[i]
            slope = y[i] * (weight[ids] @ x + bias) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0.0), cost[i])
            step = (new - alpha[i]) * y[i]
            if step:
                weight[ids] += step * x
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-4:
            break
    return weight, bias


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hess, x.T @ (target - p) - 1e-3 * beta)
    return float(max(beta[0], 1e-3)), float(beta[1])


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 20) -> QualityModel:
    """Fit the model to feature sets and their labels.  With labels of one
    kind only, every text gets that kind's smoothed share as its score."""
    size = (1 << FEATURE_BITS) + len(REPEAT_SHARES)
    if not len(rows) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 4 == 0
    if len(rows) < 40 or len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(rows), bool)
    counts = np.ones((2, size))
    for i in np.flatnonzero(~held):
        counts[int(good[i]), rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[ids] / max(1e-9, np.linalg.norm(ratio[ids])) for ids in rows]
    train = np.flatnonzero(~held)
    y = np.where(good[train], 1.0, -1.0)
    weight, bias = _descend([rows[i] for i in train], [values[i] for i in train], y, size,
                            np.full(len(train), cost), passes)
    seen = np.flatnonzero(held) if held.any() else train
    margin = np.array([weight[rows[i]] @ values[i] + bias for i in seen])
    slope, offset = _logistic(margin, good[seen])
    return QualityModel((weight * ratio), ratio ** 2, bias, slope, offset)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: CRC-32 of the id modulo 4 is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of a
    hash of their ids.  Only their feature sets reach the driver."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("array<int>")
    def sets(text: pd.Series) -> pd.Series:
        return text.map(features)

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = texts.select("doc_id", "quality", sets("text").alias("ids")).toPandas().sort_values("doc_id", kind="stable")
    return fit([np.asarray(x, np.int64) for x in found["ids"]], found["quality"].to_numpy(dtype="int64") == 1)


def with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``score`` of each whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in batches:
            yield text.map(model.score).astype("float64")

    return docs.withColumn("score", score("text"))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score every document.

    Null and empty texts get the score of a text without n-grams.  Documents
    without a label are scored like the others.  An empty ``labels`` table
    gives every document the score 0.5.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read(spark, root, "labels"))
    return with_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.7) -> DataFrame:
    """The documents whose score reaches ``threshold``, in their own columns."""
    columns = docs.columns
    model = train(docs.select("doc_id", "text"), read(spark, root, "labels"))
    scored = with_score(docs.select(F.struct(*columns).alias("row"), "text"), model)
    return scored.where(F.col("score") >= threshold).select("row.*")
