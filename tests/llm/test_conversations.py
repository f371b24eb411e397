"""Conversation tries against a trie of nested beginnings. All chat turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from barlake.llm import conversations
from barlake.llm.conversations import prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(rows, ids=()):
    """Every node by walking through all beginnings of all conversations."""
    held = {i: [] for i in ids}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                         key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        held.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in held.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for start, convs in members.items():
        below = [n for n in members if n[:len(start)] == start]
        ends = ",".join(map(str, sorted(c for c in convs if len(held[c]) == len(start))))
        words = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        children = [n for n in members if len(n) == len(start) + 1 and n[:-1] == start]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        out.append((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children), leaves,
                    words, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, rows, ids=None):
    known = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), known).collect()), key=str)


def test_equals_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_BLOCK_TURNS", 4)
    monkeypatch.setattr(conversations, "_BLOCK_IDS", 8)
    chance = random.Random(2)
    rows = [(c, t, chance.choice(["user", "assistant"]), chance.choice(["hi", "how are you", "fine  thanks"]))
            for c in range(60) for t in range(chance.randint(1, 6))]
    rows += [(100 + c, t, "user", f"step {t}") for c in range(30) for t in range(25)]  # copies of one long chain
    rows += [(200, None, None, None), (200, None, "user", None), (200, 3, "user", "a"), (200, 3, "user", "a"),
             (201, 5, "", ""), (None, 1, "user", "nowhere")]
    assert trie(spark, rows, [5, 300, 301]) == plain_trie(rows, [5, 300, 301])


def test_without_turns(spark):
    assert trie(spark, []) == []
    assert trie(spark, [], [4, 3]) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_totals_of_a_long_chain_and_a_broad_crown(spark):
    parents = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(120)] + [(f"b{i}", "c60") for i in range(200)]
    nodes = spark.createDataFrame(parents, "node string, parent string").withColumn("size", F.lit(1).cast("long"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    got = subtree_totals(nodes.join(children, "node", "left").fillna(0, ["n_children"]), ["size"])
    want = {f"c{i}": 120 - i + 200 * (i <= 60) for i in range(120)} | {f"b{i}": 1 for i in range(200)}
    assert {r.node: r["size"] for r in got.collect()} == want
