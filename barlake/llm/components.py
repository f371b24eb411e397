"""Links between near duplicates: all pairs of a group in tiles, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.files import saved, small


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, of every linked node but the roots.

    ``links`` has two long columns; their order and repeats don't matter.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  Each is an
    aggregate and an equi-join, so no task holds a component, and the steps
    needed grow with the logarithm of its diameter.
    """
    a, b = links.columns
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .filter("node > root").distinct(), "links")
    state = None
    while True:
        least = (edges.select(F.col("node").alias("hub"), F.col("root").alias("near"))
                 .union(edges.select("root", "root")).groupBy("hub").agg(F.min("near").alias("least")))
        larger = (edges.join(least, edges.root == least.hub)
                  .select("node", F.col("least").alias("root")).distinct())
        least = larger.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
        smaller = larger.join(least, larger.node == least.hub).select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
        edges = saved(smaller.select("col.*").filter("node > root").distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return edges
        state = found


def spanning_links(left: np.ndarray, right: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each linked node to the smallest of its component, for nodes 0 to ``nodes`` - 1."""
    root = np.arange(nodes)
    while True:
        low = root.copy()
        np.minimum.at(low, left, root[right])
        np.minimum.at(low, right, root[left])
        low = low[low]
        if (low == root).all():
            break
        root = low
    linked = np.flatnonzero(root != np.arange(nodes))
    return linked, root[linked]


def links_within(items: DataFrame, by: list[str], tiles: Column, near: Callable) -> DataFrame:
    """Compare all ``items`` (node, copies, data) of equal ``by``; one row per tile pair and linked node.

    ``tiles`` is an aggregate that says into how many tiles a group is dealt.
    Every pair of tiles is a task's work of its own and dealt out as such, not
    by group, so a group's size bounds neither memory nor the number of tasks.  ``near(left, right)`` gives the
    positions of linked pairs.  Instead of pairs, each node's ``links`` (its
    partners, as often as they occur) and its ``root`` in the tile pair are
    returned: at most one row per node however many links there are.
    """
    groups = saved(items.groupBy(*by).agg(tiles.cast("int").alias("tiles"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "groups")
    dealt = items.join(small(groups), by).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *by, F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
        "tile", "node", "copies", "data").repartition(*by, "first", "second")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        first, second = key[-2:]
        a = np.flatnonzero(group["tile"] == first)
        b = np.flatnonzero(group["tile"] == second)
        data = group["data"].tolist()
        i, j = near([data[x] for x in a], [data[x] for x in b]) if len(a) and len(b) else (a[:0], a[:0])
        i, j = a[i], b[j]
        i, j = i[i != j], j[i != j]
        copies, node = group["copies"].to_numpy(), group["node"].to_numpy()
        links = np.bincount(i, copies[j], len(group))
        if first != second:
            links += np.bincount(j, copies[i], len(group))
        linked, root = spanning_links(i, j, len(group))
        roots = np.arange(len(group))
        roots[linked] = root
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64), "root": node[roots[found]]})

    return saved(pairs.groupBy(*by, "first", "second").applyInPandas(compare, "node long, links long, root long"),
                 "tile-links")
