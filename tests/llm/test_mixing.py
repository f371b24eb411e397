"""Source mixing: targets against a plain water-filling, words taken near them."""

import random
import re

import pytest
from pyspark.sql import functions as F

from barlake.llm.mixing import mix_sources, word_count

SCHEMA = "doc_id long, text string, source string, size string, target double"


def plain_targets(sizes: dict, weights: dict, epochs: float) -> dict:
    """Targets by stopping full sources one after the other."""
    left, open_ = float(sum(sizes.values())), {s for s in sizes if weights.get(s, 0) > 0}
    targets = dict.fromkeys(sizes, 0.0)
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > epochs * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_}
        for s in full:
            targets[s] = epochs * sizes[s]
            left -= targets[s]
        open_ -= full
    return targets


def mixed(spark, rows, weights, **options):
    docs = spark.createDataFrame([(i, t, s, "x", 1.0) for i, t, s in rows], SCHEMA)
    return mix_sources(docs, spark.createDataFrame(weights, "source string, weight double"), **options)


@pytest.mark.parametrize("epochs", [1.0, 3.0])
def test_targets_and_words_taken(spark, epochs):
    chance = random.Random(4)
    # Made-up sources: one holds most rows, one is tiny, one has no name, one no weight.
    names = ["big"] * 600 + ["small"] * 5 + [None] * 60 + ["unweighted"] * 20 + ["other"] * 100
    rows = [(i, " ".join("w" * chance.randint(1, 60)), s) for i, s in enumerate(names)]
    weights = {"big": 1.0, "small": 5.0, None: 2.0, "other": 0.5}
    out = mixed(spark, rows, list(weights.items()), epochs=epochs).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = plain_targets(sizes, weights, epochs)
    source_of = {i: s for i, _, s in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in out:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert r.taken % r["size"] == 0 and r.taken <= epochs * r["size"]
        taken[source] += r.taken
    assert len(out) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 30.001 for s in sizes)


def test_same_seed_same_mix(spark):
    rows = [(i, "word " * (i % 9 + 1), f"s{i % 3}") for i in range(300)]
    weights = [("s0", 1.0), ("s1", 2.0), ("s2", 3.0)]
    first = sorted(mixed(spark, rows, weights, seed=1).collect())
    assert first == sorted(mixed(spark, rows[::-1], weights, seed=1).repartition(3).collect())
    assert first != sorted(mixed(spark, rows, weights, seed=2).collect())


def test_documents_without_words(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", None), (None, "one two", "b"), (None, "one two", "b")]
    out = mixed(spark, rows, [("a", 1.0), ("b", 1.0), (None, None)]).collect()
    assert sorted(r.taken for r in out) == [0, 0, 0, 2, 2]
    assert mixed(spark, [], [("a", 1.0)]).count() == 0
    assert mixed(spark, rows, []).agg({"taken": "sum"}).first()[0] == 0


def test_word_count_of_odd_texts(spark):
    texts = ["", " a", "a b c", "\x0b\x0c\r\n\t", "x" * 10_000, "a " * 50_000, "😀 b", "\x00 \x1f", "tr x"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_count(F.col("text")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == {t: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts}


