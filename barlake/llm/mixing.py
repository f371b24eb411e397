"""Mixing sources to target weights: how many words each document gives to the mix.

Weights say how the mix is shared among sources, but a small source can't be
repeated without end.  So targets are filled like basins under one water level:
a source whose share would need too many epochs stops at its cap, and what it
leaves over goes to the others by weight, until no source is above its cap.

Each source then gives all of its documents as often as fits into the target,
and for the rest once more those that come first in an order drawn by a seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.files import saved, small

#: A source's documents are ordered in this many parts, so that a large one is spread over tasks.
_PARTS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; 0 for null.

    Words become one letter each before they are counted, so a long text never
    turns into an array of all its words.
    """
    marks = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[^\x20\x09-\x0D]++", "x")
    return F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def _named(source: Column) -> Column:
    """A source's name with null as one more source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def water_level(sources: DataFrame, total: int) -> float:
    """Words per unit of weight at which the targets of ``sources`` (weight, cap) add up to ``total``.

    Every round stops the sources that the last level filled and shares what
    they leave among the others.  The level only rises, so the rounds end.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        row = sources.agg(F.sum(F.when(full, F.col("cap"))).alias("capped"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            return math.inf
        risen = (total - (row["capped"] or 0.0)) / row["open"]
        if risen <= level * (1 + 1e-12):
            return level
        level = risen


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and taken of every row of ``docs`` (doc_id, source, text).

    ``weights`` (source, weight) shares as many words as all documents have;
    null is a source like any other.  A source without a positive weight gives
    nothing.  ``target`` is what the document's source should give, at most
    ``epochs`` times its size, and ``taken`` what the document gives, repeats
    counted.  A source misses its target by at most half of one document.
    Documents without words, null texts among them, give nothing.  The same
    ``seed`` always gives the same mix, however rows are split over files.
    """
    sizes = saved(docs.select("doc_id", _named(F.col("source")).alias("source"), word_count(F.col("text")).alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("place")), "document-sizes")
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    shares = weights.groupBy(_named(F.col("source")).alias("source")).agg(F.sum(weight).alias("weight"))
    sources = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).join(shares, "source", "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * F.lit(float(epochs))).alias("cap")), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources.filter("weight > 0"), total)
    filled = F.col("cap") if math.isinf(level) else F.least("cap", F.col("weight") * level)
    targets = saved(sources.select("source", "source_size", F.when(F.col("weight") > 0, filled).otherwise(0.0).alias("target")),
                    "source-targets")

    parted = sizes.withColumn("part", F.shiftrightunsigned("place", 64 - int(math.log2(_PARTS))))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parted.groupBy("source", "part").agg(F.sum("size").alias("size")).select(
        "source", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = parted.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["source", "part"])
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    once_more = F.col("earlier") + F.col("before") + F.col("size") / 2 < F.col("target") - whole * F.col("source_size")
    return ordered.join(small(targets), "source").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (whole + once_more.cast("int"))).cast("long").alias("taken"))
