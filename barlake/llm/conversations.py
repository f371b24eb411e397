"""Prefix trie of conversations: what they share from their start on.

Conversations that begin with the same turns share the nodes of these turns, so
a model needs to read a shared beginning only once.  Totals over subtrees come
from parallel tree contraction.  Every round takes away all leaves and, from
chains of only children, nodes that aren't neighbours.  A deep chain and a broad
crown so shrink to nothing in a number of rounds that grows with the logarithm
of the tree.  Going back over the rounds gives every node its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.files import saved
from barlake.llm.mixing import word_count

#: Turns of one conversation, or ids of one node, that are handled together.
_BLOCK_TURNS = 4096
_BLOCK_IDS = 1 << 16


def _running_totals(rows: DataFrame, order: list[str], *names: str) -> DataFrame:
    """``rows`` (conv_id, block, ...) with the columns ``names`` summed from the conversation's start on.

    Blocks are summed by themselves and then start from the sum of those before
    them, so no task has to read a long conversation whole.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(x).alias(x) for x in names]).select(
        "conv_id", "block", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in names])
    summed = rows.select("*", *[F.sum(x).over(inside).alias(f"{x}_inside") for x in names]).join(blocks, ["conv_id", "block"])
    kept = [c for c in rows.columns if c not in names]
    return summed.select(*kept, *[(F.col(f"{x}_before") + F.col(f"{x}_inside")).alias(x) for x in names])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text of ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first, then role and text.  A null
    role or text becomes empty, and rows without conv_id belong nowhere.
    Repeated rows are turns of their own.
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], F.lit(1).alias("position"))
    blocks = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / _BLOCK_TURNS), F.lit(-(1 << 62))))
    return _running_totals(blocks, ["turn", "role", "text"], "position").select("conv_id", "position", "role", "text")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """node and ``values`` summed over its subtree, itself included.

    ``nodes`` has node, parent (null for a root), n_children and the values.
    """

    def drawn(name: str) -> Column:
        return F.xxhash64(F.lit(len(rounds)), name)

    rounds = []
    tree = nodes.select("node", "parent", F.col("n_children").alias("open"), *values, *[F.lit(0).cast("long").alias(f"on_way_{v}") for v in values])
    while not tree.isEmpty():
        # Leaves are finished and hand their totals to their parents.
        leaf = F.col("open") == 0
        below = tree.groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("open"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"on_way_{v}"))), F.lit(0)).alias(f"from_leaves_{v}") for v in values])
        inner = tree.filter(~leaf).drop("open").join(below, "node").select(
            "node", "parent", "open", "child", *[(F.col(v) + F.col(f"from_leaves_{v}")).alias(v) for v in values],
            *[f"on_way_{v}" for v in values])
        # Of a chain of only children those go that draw less than both neighbours, so never two in a row.
        # The child below takes their place, and adds what they held on its way up.
        goes = ((F.col("open") == 1) & F.col("parent").isNotNull()
                & (drawn("node") < drawn("child")) & (drawn("node") < drawn("parent")))
        gone = inner.filter(goes).select(
            F.col("child").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("above"),
            *[F.col(v).alias(f"held_{v}") for v in values],
            *[F.col(f"on_way_{v}").alias(f"passed_{v}") for v in values])
        smaller = saved(inner.filter(~goes).join(gone, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "open", *values,
            *[(F.col(f"on_way_{v}") + F.coalesce(F.col(f"held_{v}") + F.col(f"passed_{v}"), F.lit(0))).alias(f"on_way_{v}") for v in values],
            "gone", *[(F.col(f"on_way_{v}") + F.col(f"held_{v}")).alias(f"more_{v}") for v in values]), "smaller-tree")
        rounds.append((tree.filter(leaf).select("node", *values), smaller.filter("gone is not null")))
        tree = smaller.select(*tree.columns)

    totals = nodes.select("node", *values).limit(0)
    for leaves, gone in reversed(rounds):
        # A node that a chain lost has the total of the child that took its place, and what lay between.
        back = gone.select("node", "gone", *[f"more_{v}" for v in values]).join(totals, "node").select(
            F.col("gone").alias("node"), *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        totals = saved(totals.union(leaves).union(back), "subtree-totals")
    return totals


def _id_digests(ends: DataFrame) -> DataFrame:
    """node and the SHA-256 of its conv_ids in ascending order, joined by commas.

    Ids are joined in blocks first.  One task then reads a node's blocks in
    order, and holds one block at a time.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / _BLOCK_IDS).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            done = []
            for key, text in zip(batch["node"], batch["ids"], strict=True):
                if key == node:
                    state.update(f",{text}".encode())
                    continue
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInPandas(
        digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for d turns that a conversation starts with, the
    root for none; its members are the conversations that start so.
    ``conversations`` (conv_id) names conversations that may have no turns.
    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (nodes of the subtree without
    children), saved_tokens (words of the subtree's turns that needn't be read
    again, as another member has them) and ends_sha256 (of the ids of members
    without further turns).  ``numbered_turns`` says how turns are ordered and
    nulls are read.  Without conversations there is no row.
    """
    prints = [F.xxhash64(F.lit(k), "position", "role", "text").cast("decimal(20,0)") for k in (1, 2)]
    hashed = saved(numbered_turns(turns).select(
        "conv_id", "position", word_count(F.col("text")).alias("words"), prints[0].alias("a"), prints[1].alias("b"),
        F.floor(F.col("position") / _BLOCK_TURNS).alias("block")), "hashed-turns")

    def name(depth: Column, a: Column, b: Column) -> Column:
        """A beginning's name: sums of hashes that depend on each turn and its place."""
        return F.md5(F.concat_ws(",", depth, a, b))

    sums = _running_totals(hashed.withColumns({"own_a": F.col("a"), "own_b": F.col("b")}), ["position"], "a", "b")
    depth, a, b = F.col("position"), F.col("a"), F.col("b")
    root = name(F.lit(0), F.lit(0), F.lit(0))
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    starts = saved(
        sums.select("conv_id", depth.cast("long").alias("depth"), name(depth, a, b).alias("node"),
                    name(depth - 1, a - F.col("own_a"), b - F.col("own_b")).alias("parent"), "words")
        .union(known.filter("conv_id is not null").distinct().select(
            F.col("conv_id").cast("long"), F.lit(0).cast("long"), root, F.lit(None).cast("string"), F.lit(0).cast("long"))),
        "beginnings")

    nodes = saved(starts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    last = starts.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    # A node may be the parent of very many: written at once, the join can be split where it is.
    named = saved(nodes.select("node", "parent", "conv_id", "depth", "n_convs", "n_children").join(
        nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left"), "named-nodes")
    return named.join(totals, "node").join(_id_digests(last), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
