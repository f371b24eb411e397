"""Exact de-duplication with a cuckoo-filter index over live digests.

The index is split into shards by digest.  Each shard keeps its live digests
as rows (the bucketed content) and a cuckoo filter over them.  New digests are
looked up in the filter first: a miss is certainly new, a hit is verified
against the shard's rows, so false positives never merge different texts.
Entries can be deleted again, and a filter that overflows is rebuilt at twice
the size from the stored digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.files import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_SLOTS = 4
_ROUNDS = 500
_GROUPS = "digest string, keep_id long, group_size long"
#: Partial groups of one digest enter the index in this many waves.
_WAVES = 8


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four; each key has two buckets."""

    def __init__(self, keys: int):
        self.buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / (0.85 * _SLOTS)))))
        self.table = np.zeros((self.buckets, _SLOTS), np.uint16)

    def _prints(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        return np.where(prints == 0, np.uint16(1), prints), (keys & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 5) & (self.buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, at = self._prints(keys)
        both = (self.table[at] == prints[:, None]) | (self.table[self._other(prints, at)] == prints[:, None])
        return both.any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add ``keys``; False if the table overflowed and must be rebuilt larger."""
        prints, at = self._prints(keys)
        chance = np.random.default_rng(len(keys))
        for turn in range(_ROUNDS):
            if not len(prints):
                return True
            order = np.argsort(at, kind="stable")
            prints, at = prints[order], at[order]
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            rank = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
            free = self.table[at] == 0
            slot = free & (np.cumsum(free, axis=1) == rank[:, None] + 1)
            placed = slot.any(axis=1)
            self.table[at[placed], slot[placed].argmax(axis=1)] = prints[placed]
            lead = ~placed & (rank == 0)
            if turn:  # both buckets are full: the first key waiting for a bucket takes an occupant's place
                where, victim = at[lead], chance.integers(0, _SLOTS, lead.sum())
                evicted = self.table[where, victim].copy()
                self.table[where, victim] = prints[lead]
                prints[lead] = evicted
            prints, at = prints[~placed], at[~placed]
            at = self._other(prints, at)
        return not len(prints)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint for each of ``keys``, which must be in the table."""
        for mark, home in zip(*self._prints(keys), strict=True):
            for at in (home, int(self._other(np.array([mark]), np.array([home]))[0])):
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break


def filter_keys(digests: pd.Series) -> np.ndarray:
    """The last 64 bits of hexadecimal digests; the first bits choose the shard."""
    return np.array([int(d[-16:], 16) for d in digests], np.uint64)


class Shard:
    """One shard: its live digests with what is known of each, and their filter."""

    def __init__(self, groups: pd.DataFrame):
        self.rows = {d: [k, n] for d, k, n in groups[["digest", "keep_id", "group_size"]].itertuples(index=False)}
        self._build(len(self.rows))

    def _build(self, room: int) -> None:
        stored = filter_keys(pd.Series(list(self.rows), dtype=object))
        while True:
            self.filter = CuckooFilter(room)
            if self.filter.insert(stored):
                return
            room *= 2

    def add(self, groups: pd.DataFrame) -> None:
        """Merge ``groups`` (each digest once) into the shard."""
        keys = filter_keys(groups["digest"])
        maybe = self.filter.contains(keys)
        fresh = np.zeros(len(groups), bool)
        columns = (groups["digest"], groups["keep_id"], groups["group_size"], maybe)
        for i, (digest, keep, size, hit) in enumerate(zip(*columns, strict=True)):
            stored = self.rows.get(digest) if hit else None
            if stored is None:
                self.rows[digest], fresh[i] = [keep, size], True
            else:
                stored[0], stored[1] = max(stored[0], keep), stored[1] + size
        if not self.filter.insert(keys[fresh]):
            self._build(2 * len(self.rows))

    def remove(self, digests: pd.Series) -> None:
        """Delete those of ``digests`` that are live."""
        live = [d for d in digests if d in self.rows]
        self.filter.delete(filter_keys(pd.Series(live, dtype=object)))
        for digest in live:
            del self.rows[digest]

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame([(d, k, n) for d, (k, n) in self.rows.items()],
                            columns=["digest", "keep_id", "group_size"])


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256)


def _shard(shards: int) -> Column:
    return F.pmod(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"), F.lit(shards)).cast("int").alias("shard")


def empty_index(spark) -> DataFrame:
    return spark.createDataFrame([], _GROUPS)


def insert(index: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """The index after adding ``rows`` (doc_id, digest).

    Copies are combined before the shuffle, so a text that a third of all
    rows share reaches its shard as a few partial groups.  ``shards`` bounds
    a task's memory: choose it so that a shard has some 100,000 digests.
    """
    partial = (rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(_WAVES)).alias("wave"))
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))

    def merge(stored: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(stored)
        for _, wave in new.groupby("wave", sort=True):
            shard.add(wave)
        return shard.frame()

    return (index.withColumn("shard", _shard(shards)).groupBy("shard")
            .cogroup(partial.withColumn("shard", _shard(shards)).groupBy("shard"))
            .applyInPandas(merge, _GROUPS))


def delete(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index without ``digests`` (digest); those not in it are ignored."""

    def drop(stored: pd.DataFrame, gone: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(stored)
        shard.remove(gone["digest"])
        return shard.frame()

    return (index.withColumn("shard", _shard(shards)).groupBy("shard")
            .cogroup(digests.select("digest").distinct().withColumn("shard", _shard(shards)).groupBy("shard"))
            .applyInPandas(drop, _GROUPS))


def exact_duplicates(docs: DataFrame, shard_rows: int = 100_000) -> DataFrame:
    """Each document with the one that stays of its equal texts.

    Texts are equal when identical after lower-casing A-Z.  The largest
    doc_id stays.  Returns doc_id, keep_id, group_size, kept, text_sha256.
    Document ids must be distinct and not null.
    """
    spark = docs.sparkSession
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
                 "digests")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // shard_rows))
    index = insert(empty_index(spark), rows, shards)
    repeated = saved(index, "live-digests").filter("group_size > 1")
    return rows.join(repeated, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"))
