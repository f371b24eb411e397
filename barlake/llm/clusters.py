"""Centroid clustering in whole numbers, with a vantage-point tree over the centroids.

Every round builds a tree over the centroids and broadcasts it.  A vector's
search opens the most promising part of the tree first and leaves out parts
that the triangle inequality shows to be farther than the best centroid so far.
Distances that decide are sums of whole squares, so results don't depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.files import saved

#: Components, scaled, stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Relative error that roots of whole numbers and their differences may have.
_ROUNDING = 1e-12
_ROWS = 4096


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Finds the nearest of ``points`` for many vectors at once.

    An inner node parts its points by their distance to one of them, the
    vantage point, and keeps the least and greatest distance on each side.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = 4):
        self.points = points
        self.leaf_points = leaf_points
        self.nodes: list[tuple] = []
        self._add(np.arange(len(points)))

    def _add(self, members: np.ndarray) -> int:
        place = len(self.nodes)
        self.nodes.append((members,))
        if len(members) > self.leaf_points:
            held = self.points[members]
            vantage = held[np.argmax(squared_distances(held, held.sum(axis=0) // len(held)))]
            away = np.sqrt(squared_distances(held, vantage))
            order = np.argsort(away, kind="stable")
            sides = []
            for side in np.array_split(order, 2):
                sides.append((self._add(np.sort(members[side])), away[side].min(), away[side].max()))
            self.nodes[place] = (vantage, sides)
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point and the squared distance to it; ties go to the smaller number."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.points))
        # The least distance that each vector can have to points below each node not yet opened.
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = least[searching].argmin(axis=1)
            # A part at exactly the best distance is opened too: it may hold a smaller number.
            worth = least[searching, node] <= np.sqrt(best[searching]) * (1 + _ROUNDING)
            searching, node = searching[worth], node[worth]
            for place in np.unique(node):
                rows = searching[node == place]
                if len(self.nodes[place]) == 1:
                    for point in self.nodes[place][0]:
                        distance = squared_distances(vectors[rows], self.points[point])
                        nearer = (distance < best[rows]) | (distance == best[rows]) & (point < number[rows])
                        best[rows[nearer]], number[rows[nearer]] = distance[nearer], point
                else:
                    vantage, sides = self.nodes[place]
                    away = np.sqrt(squared_distances(vectors[rows], vantage))
                    for child, low, high in sides:
                        apart = np.maximum(low - away, away - high) - _ROUNDING * (away + high)
                        least[rows, child] = np.maximum(least[rows, place], apart)
                least[rows, place] = np.inf
        return number, best


def scaled_vectors(embeddings: DataFrame, components: int, scale: int) -> DataFrame:
    """vec_id and vector, floor(scale * x) of each component x, of complete vectors.

    Vectors of another length and those with a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return embeddings.filter((F.size("embedding") == components) & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            vectors = pc.list_flatten(part.column("vector")).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(vectors) and np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"a scaled component is {LARGEST} or more; use a smaller scale")
            yield part, vectors.reshape(-1, components)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each component's mean; those without vectors stay."""
    spark, (k, components) = vectors.sparkSession, centroids.shape
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, components + 1), np.int64)
        for _, held in _matrices(batches, components):
            number, _ = tree.value.nearest(held)
            np.add.at(total, number, np.c_[held, np.ones(len(held), np.int64)])
        met = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(met, pa.int32()),
                                          "sums": pa.array(list(total[met]), pa.list_(pa.int64()))})

    # One row per cluster and component, however many vectors there are.
    found = (vectors.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
             .groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect())
    tree.destroy()
    totals = {(r.cluster, r.pos): int(r.total) for r in found}
    moved = centroids.copy()
    for cluster in {c for c, _ in totals}:
        count = totals[cluster, components]
        moved[cluster] = [totals[cluster, i] // count for i in range(components)]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Nearest centroid of every complete vector of ``embeddings`` (vec_id, embedding) after ``rounds`` rounds.

    Vectors are scaled to whole numbers.  The first centroids are the vectors
    whose ids hash lowest with ``seed``: fewer than ``clusters`` if there are
    fewer vectors, and equal ones if vectors are equal.  Of centroids at the
    same distance the one with the smaller number counts.  Returns vec_id,
    cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the components in
    decimal, joined by commas).  Incomplete vectors get no row; repeated rows stay.
    """
    spark = embeddings.sparkSession
    vectors = saved(scaled_vectors(embeddings, components, scale), "scaled-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, held in _matrices(batches, components):
            number, distance = tree.value.nearest(held)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = saved(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
                     .mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = spark.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])
