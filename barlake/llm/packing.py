"""Packing documents into training sequences of a fixed token capacity.

How documents can be packed depends only on how many there are of each
length, and there are no more lengths than the capacity.  So the packing is
planned on that histogram: its size and the plan's don't grow with the data.
Documents then look up their place by length and rank, without a shared
counter or a task that sees them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.files import saved
from barlake.llm.tokens import ID_TYPE, encoded

#: A packed sequence that occurs many times: its lengths as (length, times), and how often.
Pattern = tuple[tuple[tuple[int, int], ...], int]


def fix_dominating(counts: np.ndarray) -> list[Pattern]:
    """Take sequences out of ``counts`` that some best packing must contain.

    ``counts[n]`` is the number of documents of length n.  For the longest
    document, a set dominates if whatever else could share its sequence fits
    in the place of the set's other documents.  That holds for a partner that
    fills the sequence, for the longest partner when no two others fit
    together, and when at most two fit and no such pair is longer than it.
    """
    capacity = len(counts) - 1
    fixed: list[Pattern] = []
    for size in range(capacity, 0, -1):
        while counts[size]:
            room = capacity - size
            counts[size] -= 1
            lengths = np.flatnonzero(counts[:room + 1])
            if not len(lengths):
                fixed.append((((size, 1),), int(counts[size]) + 1 if size > room else 1))
                counts[size] = 0 if size > room else counts[size]
                continue
            partner = int(lengths[-1])
            smallest = np.repeat(lengths[:3], np.minimum(counts[lengths[:3]], 3))[:3]
            two, three = smallest[:2].sum(), smallest.sum()
            alone = len(smallest) < 2 or two > room
            pairs = not alone and (len(smallest) < 3 or three > room)
            if not (partner == room or alone or pairs and _longest_pair(counts, lengths, room) <= partner):
                counts[size] += 1
                break
            if partner == size:
                times = (int(counts[size]) + 1) // 2
                fixed.append((((size, 2),), times))
                counts[size] -= 2 * times - 1
            else:
                # The same choice holds until one of the two lengths runs out.
                times = min(int(counts[size]) + 1, int(counts[partner])) if partner == room else 1
                fixed.append((((size, 1), (partner, 1)), times))
                counts[size] -= times - 1
                counts[partner] -= times
    return fixed


def _longest_pair(counts: np.ndarray, lengths: np.ndarray, room: int) -> int:
    """Longest total of two documents that fit in ``room`` together."""
    best = 0
    for first in lengths:
        second = lengths[:np.searchsorted(lengths, room - first, side="right")]
        if len(second) and second[-1] == first and counts[first] < 2:
            second = second[:-1]
        if len(second):
            best = max(best, int(first + second[-1]))
    return best


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best-fit decreasing over ``counts``, placing equal documents together."""
    capacity = len(counts) - 1
    open_with: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    has_room = np.zeros(capacity + 1, bool)

    def put(room: int, pattern: Pattern) -> None:
        open_with[room].append(pattern)
        has_room[room] = True

    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            tightest = int(np.argmax(has_room[size:])) + size
            if has_room[tightest]:
                room, (inside, repeats) = tightest, open_with[tightest].pop()
                has_room[room] = bool(open_with[room])
            else:
                room, inside, repeats = capacity, (), left
            each = room // size
            filled = min(repeats, left // each)
            if filled:
                put(room - each * size, ((*inside, (size, each)), filled))
                left -= filled * each
            rest = repeats - filled
            if rest and left and left < each:
                put(room - left * size, ((*inside, (size, left)), 1))
                left, rest = 0, rest - 1
            if rest and inside:
                put(room, (inside, rest))
    return [pattern for patterns in open_with for pattern in patterns]


def plan(counts: np.ndarray) -> list[Pattern]:
    """Sequences for documents of ``counts``: dominating ones first, then best fit."""
    counts = counts.copy()
    return fix_dominating(counts) + best_fit(counts)


def places(patterns: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """Which ranks of each length go where, as ranges ordered by (length, first rank)."""
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, repeats in patterns:
        offset = 0
        for size, times in lengths:
            rows.append((size, used[size], sequence, times, offset))
            used[size] += times * repeats
            offset += size * times
        sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "times", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset, given their ``length`` (1 to ``capacity``).

    Other columns pass through, but for the names ``packing_task``,
    ``packing_rank``, ``before``, ``sequence_id`` and ``offset``, which are
    taken.  An empty table gives an empty one.
    """
    names = pieces.columns

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = pd.Series(batch.column("length").to_numpy())
            ranks = lengths.groupby(lengths).cumcount().to_numpy() + seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(ranks), task, np.int32)), pa.array(ranks)],
                names=[*batch.schema.names, "packing_task", "packing_rank"])

    schema = pieces.withColumns({"packing_task": F.lit(0), "packing_rank": F.lit(0).cast("long")}).schema
    # Written first: what made the pieces may run Python too, and would share a task's memory.
    ranked = saved(saved(pieces, "pieces").mapInArrow(rank, schema), "ranked-pieces")
    # Ranks are counted within a task; those of the tasks before it come on top.
    by_task = saved(ranked.groupBy("length", "packing_task").agg(F.count("*").alias("n")), "piece-lengths")
    earlier = Window.partitionBy("length").orderBy("packing_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "packing_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    table = places(plan(counts), capacity)
    stride = int(counts.max()) + 1
    keys = table["length"] * stride + table["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            nth = batch.column("packing_rank").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(keys, length * stride + nth, side="right") - 1
            nth = nth - table["rank"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(table["sequence"][at] + nth // table["times"][at]),
                 pa.array(table["offset"][at] + nth % table["times"][at] * length)],
                names=[*names, "sequence_id", "offset"])

    out = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.join(before, ["length", "packing_task"]).mapInArrow(place, out)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids (32 bits each) of every piece of ``docs``.

    A document is its ids and ``end_id``; a null text has just the latter.
    Only documents longer than ``capacity`` are cut.
    """
    end = np.array([end_id], ID_TYPE).tobytes()
    step = capacity * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encoded(batches, tokenizer):
            rows = [(doc_id, i // step, i // ID_TYPE.itemsize, tokens[i:i + step])
                    for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), (x + end for x in ids), strict=True)
                    for i in range(0, len(tokens), step)]
            if rows:
                doc_id, piece, start, part = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // ID_TYPE.itemsize for x in part], pa.int64()), pa.array(part, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
