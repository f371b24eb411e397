"""Centroid clustering against a search through all centroids."""

import hashlib
import math

import numpy as np
import pytest

from barlake.llm.clusters import VantageTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def brute_force(rows, clusters, rounds, components, scale, seed):
    vectors = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
               if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, held in groups.items():
            centroids[k] = [sum(x) // len(held) for x in zip(*held)]
    found = [(i, *nearest(v)[::-1]) for i, v in vectors]
    return [(i, k, d, sum(x[2] for x in found if x[1] == k), sum(x[2] for x in found),
             hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found]


def test_equals_brute_force(spark):
    chance = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.round(chance.normal(0, 1, 4), 1)]) for i in range(300)]
    rows += [(400 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(150)]  # many equal vectors
    rows += [(7, rows[7][1]), (600, None), (601, [1.0]), (602, [1.0, None, 0.0, 0.0]), (603, [math.nan] * 4),
             (604, [math.inf, 0.0, 0.0, 0.0]), (605, [])]
    got = cluster_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA), clusters=20, rounds=3, components=4, scale=8)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 20, 3, 4, 8, 2))


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    got = cluster_vectors(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), components=2)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 40, 5, 2, 256, 2))
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("spread", [2, 1000])
def test_tree_takes_the_smaller_number_of_equally_near_points(spread):
    chance = np.random.default_rng(spread)
    points = chance.integers(-spread, spread + 1, (70, 3))
    vectors = chance.integers(-spread, spread + 1, (3000, 3))
    number, distance = VantageTree(points).nearest(vectors)
    every = ((vectors[:, None] - points) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
