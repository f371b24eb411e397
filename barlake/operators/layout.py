"""Which file a row belongs to, so that filters on either of two columns skip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import checked_broadcast

#: Values of a column with their ranges are broadcast up to this many rows.
MAX_BROADCAST_VALUES = 2_000_000


def _ranges(column: str, ranges: int, within: tuple[str, ...] = ()) -> Column:
    """Number of the range of equal row counts in which a value of ``column`` starts."""
    before = F.sum("n").over(Window.partitionBy(*within).orderBy(column).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return F.floor(before * ranges / F.sum("n").over(Window.partitionBy(*within))).cast("int")


def grid_cells(df: DataFrame, first: str, second: str, across: int, down: int) -> DataFrame:
    """``df`` with ``_cell``: a range of ``first`` and, within it, a range of ``second``.

    The ranges come from one row per distinct value, never from the rows
    themselves, and a value's rows stay in one range of each column.
    """
    counts = df.groupBy(first).agg(F.count(F.lit(1)).alias("n"))
    columns = checked_broadcast(counts.select(first, _ranges(first, across).alias("_across")), MAX_BROADCAST_VALUES)
    placed = df.join(columns, first)
    counts = placed.groupBy("_across", second).agg(F.count(F.lit(1)).alias("n"))
    rows = checked_broadcast(
        counts.select("_across", second, _ranges(second, down, ("_across",)).alias("_down")), MAX_BROADCAST_VALUES)
    return placed.join(rows, ["_across", second]).select(*df.columns, (F.col("_across") * down + F.col("_down")).alias("_cell"))
