"""Near-duplicate embeddings: exact links from quantised tile products.

Vectors of a label are dealt into tiles, and every pair of tiles is compared
by one matrix product of 8-bit components.  What quantisation can change about
a cosine is bounded for each vector by the length of its rounding error, so
only pairs that may reach the threshold are computed again in double
precision, and no link is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components, links_within
from barlake.llm.files import saved

#: Integer products of 8-bit components are exact in 32-bit floats up to this many.
_EXACT_COMPONENTS = 1024


def _unit(rows: list[np.ndarray]) -> np.ndarray:
    data = np.stack(rows)
    data = data / np.abs(data).max(axis=1, keepdims=True)  # squares must not overflow
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components (as floats), scales and rounding-error lengths of unit ``vectors``."""
    scale = np.abs(vectors).max(axis=1, initial=0) / 127
    steps = np.rint(vectors / scale[:, None])
    return steps.astype(np.float32), scale, np.linalg.norm(vectors - steps * scale[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, where x' and y' are the quantised vectors,
    x.y differs from x'.y' by at most |x'||f| + |e||y'| + |e||f|.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(left), quantise(right)
    products = np.zeros((len(a), len(b)))
    for i in range(0, left.shape[1], _EXACT_COMPONENTS):
        products += a[:, i:i + _EXACT_COMPONENTS] @ b[:, i:i + _EXACT_COMPONENTS].T
    products *= a_scale[:, None]
    products *= b_scale
    # |x'| <= 1 + |e| and |y'| <= 1 + |f|; the last term covers rounding of the sums themselves.
    products += a_error[:, None] + b_error + 3 * a_error[:, None] * b_error + 1e-9
    i, j = np.nonzero(products >= threshold)
    exact = np.empty(len(i))
    for part in range(0, len(i), 1 << 18):
        k = slice(part, part + (1 << 18))
        exact[k] = np.einsum("ij,ij->i", left[i[k]], right[j[k]])
    near = exact >= threshold
    return i[near], j[near]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = 2048) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    Vectors (vec_id, embedding, label) are linked when their labels are equal
    and their cosine reaches ``threshold``.  Null and zero vectors, those with
    null or non-finite components, those of another length than their
    partner's and those without a label link with nothing.  Equal vectors are
    compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.exists(values, lambda x: x != 0) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), values.alias("embedding"),
                                F.coalesce(usable, F.lit(False)).alias("usable"))
                 .withColumn("digest", F.when(F.col("usable"), F.xxhash64("label", "embedding"))), "vectors")
    distinct = (rows.filter("usable").groupBy("digest", "label", "embedding")
                .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    distinct = saved(distinct.withColumn("size", F.size("embedding")), "distinct-vectors")

    found = links_within(distinct.withColumnRenamed("embedding", "data"), ["label", "size"],
                         F.ceil(F.count("*") / tile_rows),
                         lambda left, right: near_pairs(_unit(left), _unit(right), threshold))
    components = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (distinct.select("digest", "label", "embedding", "node", "copies").join(links, "node", "left")
             .join(components, "node", "left")
             .select(F.col("node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id"), "digest", "label", "embedding")
             .filter("n_links > 0").withColumnsRenamed({"label": "its_label", "embedding": "its_embedding"}))
    same = ((rows.digest == nodes.digest) & (rows.label == nodes.its_label) & (rows.embedding == nodes.its_embedding))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(nodes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
