"""Similarity join of texts on five-word shingles, by chosen paths.

Every text is a set of shingles.  A path is a series of shingles that a set
contains, each sampled by a hash of the path so far: sets that share most
shingles often follow the same path, others soon part.  Sets at the end of a
path form a bucket.  All pairs of a small bucket are compared; the sets of
larger ones follow longer paths, until their buckets are small too.  Paths are
repeated in independent runs until a pair at the threshold has met with the
target probability.

Buckets only gather candidates, which are compared by sketches of 64 bytes and
joined into families.  Every family is then compared in full on whole sets, so
similarities and numbers of links are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components, links_within
from barlake.llm.files import saved, small
from barlake.llm.tokens import slices

SHINGLE_WORDS = 5

_RING = 1 << 32
#: A sketch has two bits for each of these ranges of hashes: whether the set has any there, and a bit of the lowest.
_BINS = 256
#: Sketches misjudge a similarity by this much, and one range, once in ten thousand times.
_SKETCH_ERROR = 0.2
_COLUMNS = 8192
#: All pairs of a bucket of up to so many sets are compared; sets of larger ones go on along longer paths.  Many more, and
#: chance matches of sketches would chain texts that merely quote the same passage into one family.
_BUCKET_SETS = 256
#: In how many random orders a bucket's first and last set are chosen.
_ORDERS = 4


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit hash."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit shingle hashes of all texts, and where each text's end.

    Words are runs of letters, marks and digits in lower case.  A text of one
    to four words is one shingle; one without words has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    parts = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    words = pc.list_flatten(parts).dictionary_encode()
    values = words.dictionary.to_pandas().to_numpy(dtype=object)
    hashes = pd.util.hash_array(values, categorize=False) if len(values) else np.zeros(0, np.uint64)
    hashes = np.where(values == "", np.uint64(0), hashes)[words.indices.to_numpy()]
    ends = parts.offsets.to_numpy()[1:] - parts.offsets.to_numpy()[0]
    counts = np.diff(np.r_[0, ends])
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = np.repeat(counts, counts) - place > k
        sums[:len(sums) - k] = _mix(sums[:len(sums) - k] + np.where(inside[:len(sums) - k], hashes[k:], np.uint64(k)))
    starts = (place == 0) & (hashes != 0) | (np.repeat(counts, counts) - place >= SHINGLE_WORDS)
    keys = np.unique(text[starts].astype(np.uint64) << np.uint64(32) | sums[starts] >> np.uint64(32))
    return (keys & np.uint64(_RING - 1)).astype("<u4"), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts)), side="right")


def path_buckets(shingles: np.ndarray, ends: np.ndarray, runs: int, depth: int, threshold: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Sets and the buckets that their paths lead to.

    At every step a set goes on with each of its shingles in an arc of the
    hash ring, whose place depends on the path and whose length on the set's
    size: 1 / ``threshold`` shingles on average, so that a pair at the
    threshold goes on together with one.
    """
    starts = np.r_[0, ends[:-1]]
    sizes = ends - starts
    ring = np.repeat(np.arange(len(ends), dtype=np.uint64) << np.uint64(33), sizes) + shingles
    holder = np.tile(np.flatnonzero(sizes), runs)
    path = np.repeat(_mix(np.arange(1, runs + 1, dtype=np.uint64)), len(holder) // max(runs, 1))
    for _ in range(depth):
        base = holder.astype(np.uint64) << np.uint64(33)
        start = path >> np.uint64(32)
        end = start + np.minimum(_RING / (threshold * sizes[holder]), _RING).astype(np.uint64)
        low = np.searchsorted(ring, base + start)
        upper = np.searchsorted(ring, base + np.minimum(end, np.uint64(_RING))) - low
        wrapped = np.searchsorted(ring, base + np.maximum(end, np.uint64(_RING)) - np.uint64(_RING)) - starts[holder]
        times = upper + wrapped
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        upper, low, first = (np.repeat(x, times) for x in (upper, low, starts[holder]))
        chosen = shingles[np.where(nth < upper, low + nth, first + nth - upper)]
        holder = np.repeat(holder, times)
        path = _mix(np.repeat(path, times) * np.uint64(3) + chosen + np.uint64(1))
    return holder, path


def bucket_lists(shingles: np.ndarray, ends: np.ndarray, runs: int, depth: int, threshold: float) -> pa.Array:
    """The buckets of each set, as one list per set."""
    holder, path = path_buckets(shingles, ends, runs, depth, threshold)
    order = np.argsort(holder, kind="stable")
    offsets = np.searchsorted(holder[order], np.arange(len(ends) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(path[order].view(np.int64)))


def runs_needed(depth: int, recall: float) -> int:
    """Runs after which a pair at the threshold has shared a path with probability ``recall``."""
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` has in common with each of ``right``."""
    sets = [*left, *right]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    common = times > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(common.sum())
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, columns, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        held = np.zeros((len(sets), min(_COLUMNS, columns - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held[:len(left)] @ held[len(left):].T
    return shared


def similar_pairs(left: list[bytes], right: list[bytes], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of shingle sets with a Jaccard similarity of at least ``threshold``."""
    left, right = ([np.frombuffer(x, "<u4") for x in side] for side in (left, right))
    shared = shared_counts(left, right)
    total = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])
    return np.nonzero(shared >= threshold * (total - shared) - 1e-6 * total)


def sketches_of(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of eight 64-bit words per set: four for the ranges it has shingles in, four for bits of the lowest ones."""
    owner = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    place = (shingles >> np.uint32(24)).astype(np.int64)
    lowest = np.flatnonzero(np.diff(owner * _BINS + place, prepend=-1))
    bits = np.zeros((len(ends), 2 * _BINS), np.uint8)
    bits[owner[lowest], place[lowest]] = 1
    bits[owner[lowest], _BINS + place[lowest]] = _mix(shingles[lowest].astype(np.uint64)) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def seem_similar(a: str, b: str, threshold: float) -> Column:
    """Whether the sets of two sketch columns seem to be at least ``threshold`` similar.

    Different shingles have the same bit half of the time, so each range whose
    bits differ stands for another one whose bits don't.
    """

    def bits(word: Callable[[int], Column]) -> Column:
        return sum((F.bit_count(word(i)) for i in range(1, 4)), F.bit_count(word(0)))

    x, y = F.col(a), F.col(b)
    both = bits(lambda i: x[i].bitwiseAND(y[i]))
    either = bits(lambda i: x[i].bitwiseOR(y[i]))
    differ = bits(lambda i: x[i].bitwiseAND(y[i]).bitwiseAND(x[i + 4].bitwiseXOR(y[i + 4])))
    return both - 2 * differ + 1 >= threshold * either


def likely_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sketches that ``seem_similar``."""

    def bits(side: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = np.unpackbits(np.stack(side).view(np.uint8), axis=1).astype(np.float32)
        return found[:, :_BINS], found[:, _BINS:]

    (held, odd), (other, other_odd) = bits(left), bits(right)
    both = held @ other.T
    equal = odd @ other_odd.T + (held - odd) @ (other - other_odd).T
    either = held.sum(1)[:, None] + other.sum(1) - both
    return np.nonzero(2 * equal - both + 1 >= threshold * either)


def longer_paths(sets: DataFrame, runs: int, depth: int, threshold: float) -> DataFrame:
    """``node`` and ``buckets`` of ``sets`` (node, data) after paths of ``depth`` steps."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("data").to_pylist()
            ends = np.cumsum([len(x) // 4 for x in data], dtype=np.int64)
            buckets = bucket_lists(np.frombuffer(b"".join(data), "<u4"), ends, runs, depth, threshold)
            yield pa.RecordBatch.from_arrays([batch.column("node"), buckets], names=["node", "buckets"])

    return sets.select("node", "data").mapInArrow(walk, "node long, buckets array<long>")


def shared_buckets(walked: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``ends`` and ``n`` of all buckets that hold several sets.

    ``ends`` are the first and the last set of the bucket in one of a few random orders.
    """
    # Most buckets hold one set, so combining before the shuffle would only add to it: the
    # aggregate and the join read the same partitions.  One bucket has few of a group's rows.
    rows = (walked.select("node", F.explode("buckets").alias("bucket"))
            .repartition(int(walked.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"))
    place = F.struct(F.xxhash64("node", F.pmod("bucket", F.lit(_ORDERS))), "node")
    ends = (rows.groupBy("bucket").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
            .filter("low.node != high.node").select("bucket", F.array("low.node", "high.node").alias("ends"), "n"))
    return saved(rows.join(ends, "bucket").select("bucket", "node", "ends", "n"), "shared-buckets")


def end_links(met: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Links of each set with the ends of its buckets, where their sketches seem similar.

    That joins most copies, and leaves few buckets whose other pairs have yet to meet.
    """
    pairs = saved(met.select("node", F.explode("ends").alias("other")).filter("node != other")
                  .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(),
                  "candidates")
    first = saved(small(pairs).join(sketches.toDF("a", "sketch_a"), "a"), "candidates")
    both = first.join(small(saved(pairs.select("b").distinct(), "candidates")).join(sketches.toDF("b", "sketch_b"), "b"), "b")
    return both.filter(seem_similar("sketch_a", "sketch_b", threshold)).select(F.col("b").alias("node"), F.col("a").alias("root"))


def mixed_buckets(met: DataFrame, families: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``n`` of buckets of more than three sets that aren't all of one family."""
    crowded = met.filter("n > 3").select("bucket", "node", "n")
    family = F.coalesce("root", "node")
    apart = saved(crowded.join(small(families), "node", "left").groupBy("bucket")
                  .agg(F.min(family).alias("low"), F.max(family).alias("high")).filter("low != high").select("bucket"),
                  "mixed-buckets")
    return saved(crowded.join(small(apart), "bucket"), "mixed-buckets")


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """doc_id, class_id, n_links and kept of every row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``threshold`` are linked; ``n_links`` counts a document's partners.  A
    class is what links connect, named for its smallest doc_id, which is
    kept.  Texts without words, null ones among them, link with nothing.
    ``recall`` is the chance that a lone pair right at the threshold is found;
    more similar pairs and larger groups fare better.  Equal sets are joined once.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # So deep that texts with a tenth of their shingles in common rarely share a bucket.
    deepest = max(3, math.ceil(math.log(max(2, docs.select("doc_id").count())) / 2.5))
    depth, missed = 1, (1 - recall) / 2
    runs = runs_needed(depth, 1 - missed)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                shingles, ends = shingle_sets(batch.column("text").slice(start, end - start))
                data = [shingles[a:b].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start),
                     pa.array([hashlib.md5(x).digest() if x else None for x in data], pa.binary()),
                     pa.array(data, pa.binary()), pa.array(list(sketches_of(shingles, ends)), pa.list_(pa.int64())),
                     bucket_lists(shingles, ends, runs, 1, threshold)],
                    names=["doc_id", "digest", "data", "sketch", "buckets"])

    schema = "doc_id long, digest binary, data binary, sketch array<long>, buckets array<long>"
    found = saved(rows.mapInArrow(sets, schema), "shingle-sets")
    copies = saved(found.filter("digest is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "distinct-sets")
    sketches = found.select(F.col("doc_id").alias("node"), "sketch")
    likely = threshold - _SKETCH_ERROR

    walked = (found.select(F.col("doc_id").alias("node"), "buckets")
              .join(small(copies.select("node")), "node", "left_semi"))
    families = None
    while True:
        met = shared_buckets(walked)
        links = end_links(met, sketches, likely)
        families = connected_components(links if families is None else links.union(families))
        mixed = mixed_buckets(met, families)
        goes_on = F.lit(depth < deepest) & (F.col("n") > _BUCKET_SETS)
        large = saved(mixed.filter(goes_on).select("node").distinct(), "large-buckets")
        sketched = (small(saved(mixed.filter(~goes_on), "small-buckets")).join(sketches, "node")
                    .select("bucket", "node", F.lit(1).alias("copies"), F.col("sketch").alias("data")))
        more = links_within(sketched, ["bucket"], F.ceil(F.count("*") / 1024), lambda a, b: likely_pairs(a, b, likely))
        families = connected_components(families.union(more.select("node", "root")))
        if large.isEmpty():
            break
        depth, missed = min(deepest, 3 * depth), missed / 2
        walked = longer_paths(found.select(F.col("doc_id").alias("node"), "data").join(small(large), "node"),
                              runs_needed(depth, 1 - missed), depth, threshold)

    members = saved(families.union(families.select("root", "root").distinct())
                    .join(copies.select("node", "copies"), "node"), "families")
    items = found.select(F.col("doc_id").alias("node"), "data").join(small(members), "node")
    size = F.greatest(F.ceil(F.count("*") / 1024), F.ceil(F.sum(F.length("data")) / (16 << 20)))
    linked = links_within(items, ["root"], size, lambda a, b: similar_pairs(a, b, threshold))

    classes = connected_components(linked.select("node", "root"))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = (copies.join(counts, "node", "left").join(classes, "node", "left")
             .select("digest", F.coalesce("root", "node").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).filter("n_links > 0"))
    class_id = F.coalesce("class_id", "doc_id")
    return found.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (class_id == F.col("doc_id")).alias("kept"))
