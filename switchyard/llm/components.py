"""Connected components of a link table, and exact link counts inside them.

Both work on tables only: no component, link list or group is gathered in one
task or on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.corpus import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)`` whose component has
    a smaller id; an id that is missing is its own component.

    Every id hooks to its smallest neighbour, chains of hooks are shortened by
    joining the hooks with themselves, and the links are contracted to what is
    left between the roots, until no link is left.  An id's neighbours only
    meet in a ``min``, so an id with very many links stays cheap.
    """
    links = links.where("a <> b")
    edges = keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = None
    while True:
        hooks = keep(edges.where("b < a").groupBy("a").agg(F.min("b").alias("up")))
        if hooks.isEmpty():
            return labels if labels is not None else hooks.select(F.col("a").alias("id"), F.col("up").alias("component"))
        while True:
            above = hooks.select(F.col("a").alias("up"), F.col("up").alias("top"))
            hooks = keep(hooks.join(above, "up", "left").select(
                "a", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")))
            if hooks.where("moved").isEmpty():
                break
            hooks = hooks.drop("moved")
        hooks = hooks.select("a", "up")
        found = hooks.select(F.col("a").alias("id"), F.col("up").alias("component"))
        if labels is not None:
            above = hooks.select(F.col("a").alias("component"), F.col("up").alias("top"))
            found = found.union(labels.join(above, "component", "left").select(
                "id", F.coalesce("top", "component")))
        labels = keep(found)
        left = hooks.select("a", F.col("up").alias("ra"))
        right = hooks.select(F.col("a").alias("b"), F.col("up").alias("rb"))
        edges = keep(edges.join(left, "a", "left").join(right, "b", "left")
                     .select(F.coalesce("ra", "a").alias("a"), F.coalesce("rb", "b").alias("b"))
                     .where("a <> b").distinct())


def count_links(members: DataFrame, payload: DataFrame, linked: Callable, block: int = 1024) -> DataFrame:
    """Exact links between the members of each component.

    ``members(id, component, copies)`` and ``payload(id, payload)`` describe
    the members; ``linked(left, right)`` takes two lists of payloads and
    returns the boolean matrix of their links.  A component is cut into blocks
    of about ``block`` members and every pair of blocks is one group, so a
    large component is compared by many tasks.  Returns ``(id, links, least)``
    rows, several per id: the number of linked copies in one pair of blocks
    and the smallest id reachable inside it.  A payload that comes twice counts once.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    cells = (members.join(sizes, "component")
             .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "component", "copies", "mine", F.least("mine", "other").alias("lo"),
                     F.greatest("mine", "other").alias("hi")))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("id").sort_values("id")
        first = (cell["mine"] == cell["lo"]).to_numpy()
        same = bool((cell["lo"] == cell["hi"]).iloc[0])
        left, right = cell[first], cell if same else cell[~first]
        ids_l, ids_r = left["id"].to_numpy(), right["id"].to_numpy()
        hit = linked(list(left["payload"]), list(right["payload"])) if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
        if same:
            np.fill_diagonal(hit, False)
        links_l = hit @ right["copies"].to_numpy(dtype="float64")
        links_r = hit.T @ left["copies"].to_numpy(dtype="float64")
        low_l, low_r = ids_l.copy(), ids_r.copy()
        top = np.iinfo("int64").max
        while hit.any():
            new_l = np.minimum(low_l, np.where(hit, low_r[None, :], top).min(axis=1))
            if same:
                new_r = new_l = np.minimum(new_l, new_l[np.searchsorted(ids_l, new_l)])
            else:
                new_r = np.minimum(low_r, np.where(hit, new_l[:, None], top).min(axis=0))
            if (new_l == low_l).all() and (new_r == low_r).all():
                break
            low_l, low_r = new_l, new_r
        out = pd.DataFrame({"id": ids_l, "links": links_l.astype("int64"), "least": low_l})
        if same:
            return out
        return pd.concat([out, pd.DataFrame({"id": ids_r, "links": links_r.astype("int64"), "least": low_r})])

    return (cells.join(payload, "id").groupBy("component", "lo", "hi")
            .applyInPandas(compare, "id long, links long, least long"))
