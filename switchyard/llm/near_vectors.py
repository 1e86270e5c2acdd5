"""Near-duplicate vectors with sorted projection passes.

Each pass sorts the vectors of a label by a string of random hyperplane bits
and compares every vector with its closest neighbours in that order.  Passes
use different hyperplanes, so a pair that one pass keeps apart meets in
another, and they go on until they find almost nothing new.  The verified pairs of all passes are united into components, in
which all members are then compared for exact link counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.components import connected_components, count_links
from switchyard.llm.corpus import keep, read

THRESHOLD = 0.98
PASSES, BITS = 16, 32
NEIGHBOURS = 12
REST = 0.001


def _unit(vectors: list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Scaling by the largest component first keeps very small and very large vectors exact.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the unit vectors of each label and length in a batch."""
    for batch in batches:
        for (label, size), part in batch.groupby(["label", batch["vector"].map(len)]):
            yield pd.DataFrame({"label": [label], "size": [size], "total": [_unit(list(part["vector"])).sum(axis=0)], "n": [len(part)]})


def label_means(distinct: DataFrame) -> DataFrame:
    """``(label, size, mean)``: the mean unit vector of each label's vectors of one length."""
    label = distinct.schema["label"].dataType.simpleString()
    sums = distinct.select("label", "vector").mapInPandas(_sums, f"label {label}, size int, total array<double>, n long")
    means = (sums.select("label", "size", "n", F.posexplode("total").alias("at", "x"))
             .groupBy("label", "size", "at").agg((F.sum("x") / F.sum("n")).alias("x")))
    return (means.groupBy("label", "size").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("mean"))
            .select("label", "size", F.col("mean.x").alias("mean")))


def _sort_keys(turn: int):
    """Rows for the next ``PASSES`` passes.  Bits tell on which side of random
    planes through the label's mean a vector lies, so that they also tell vectors apart that all point one way."""
    weights = np.int64(1) << np.arange(BITS, dtype=np.int64)[::-1]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                planes = np.random.default_rng([turn, size]).standard_normal((size, PASSES * BITS))
                sides = (_unit(list(part["vector"])) - np.stack(list(part["mean"]))) @ planes > 0
                codes = (sides.reshape(len(part), PASSES, BITS) * weights).sum(axis=2)
                for k in range(PASSES):
                    yield pd.DataFrame({"turn": np.int32(k), "label": part["label"], "size": np.int32(size),
                                        "code": codes[:, k], "id": part["id"], "vector": part["vector"]})

    return keys


def _near_pairs(threshold: float):
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _overlapping(batches):
            for _, part in rows.groupby("size"):
                fresh = part["fresh"].to_numpy()
                group, ids = part[["turn", "label"]].to_numpy(), part["id"].to_numpy()
                unit = _unit(list(part["vector"]))
                for k in range(1, min(NEIGHBOURS, len(part) - 1) + 1):
                    hit = (group[k:] == group[:-k]).all(axis=1) & fresh[k:]
                    hit &= np.einsum("ij,ij->i", unit[k:], unit[:-k]) >= threshold
                    yield pd.DataFrame({"a": np.minimum(ids[k:], ids[:-k])[hit], "b": np.maximum(ids[k:], ids[:-k])[hit]})

    return pairs


def _overlapping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch behind the last rows of the one before, which are not ``fresh``."""
    tail = None
    for batch in batches:
        batch = batch.assign(fresh=True)
        rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
        yield rows
        tail = rows.iloc[-NEIGHBOURS:].assign(fresh=False)


def _groups(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(id, component)`` of vectors that links connect.

    Passes go on until ``PASSES`` of them in a row join almost no vectors that
    were apart: fewer than ``REST`` of those that have links.
    """
    schema = f"turn int, label {vectors.schema['label'].dataType.simpleString()}, size int, code long, id long, vector {vectors.schema['vector'].dataType.simpleString()}"
    order = ["turn", "label", "size", "code", "id"]
    links, groups = None, None
    for turn in itertools.count():
        pairs = (vectors.mapInPandas(_sort_keys(turn), schema).repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(_near_pairs(threshold), "a long, b long").distinct())
        if groups is not None:
            left, right = groups.toDF("a", "ca"), groups.toDF("b", "cb")
            pairs = (pairs.join(left, "a", "left").join(right, "b", "left")
                     .select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")).where("a <> b").distinct())
        pairs = keep(pairs)
        new = pairs.count()
        if groups is not None and new == 0:
            return groups
        links = pairs if links is None else keep(links.union(pairs))
        last = groups is not None and new < REST * groups.count()
        groups = connected_components(links)
        if last:
            return groups


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels are equal and their cosine is at least
    ``threshold``.  A vector that is null, empty, zero or has a null or
    non-finite component, or whose label is null, links with nothing; so do
    vectors of different lengths.  Equal vectors are compared once and
    counted as often as they occur.
    """
    value = F.col("embedding")
    valid = (F.col("label").isNotNull() & value.isNotNull() & (F.size(value) > 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
             & F.exists(value, lambda x: x != 0))
    distinct = keep(vectors.where(valid).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumnRenamed("embedding", "vector"))
    sized = distinct.select("id", "label", "vector", F.size("vector").alias("size"))
    groups = _groups(keep(sized.join(label_means(distinct), ["label", "size"])), threshold)
    groups = keep(groups.union(groups.select("component", "component").distinct()))
    found = count_links(groups.join(distinct.select("id", "copies"), "id"),
                        distinct.select("id", F.col("vector").alias("payload")),
                        lambda a, b: _unit(a) @ _unit(b).T >= threshold)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = (distinct.join(links, "id", "left").join(groups, "id", "left")
              .select("label", F.col("vector").alias("embedding"), F.coalesce("component", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return vectors.select("vec_id", "embedding", "label").join(linked, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read(spark, root, "embeddings"))
