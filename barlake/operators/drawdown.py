"""Total return and worst fall of each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import pct_change
from barlake.operators.features import series_window


def drawdowns(series: DataFrame) -> DataFrame:
    """One row per symbol of ``series`` (symbol, date, adj_close): return, worst fall and its dates.

    A day's drawdown is its distance in percent from the highest price so far.
    The worst one has the day it bottomed out, the first day of the peak before
    it and the first later day back at that peak, if there is one.  A symbol
    that never falls has none of these dates.  Rows without a positive price
    are left out.

    Running peaks, the worst fall and the search for the recovery all read one
    series per symbol, so they share one exchange and one sort.
    """
    price = F.col("adj_close")
    running = series_window().rowsBetween(Window.unboundedPreceding, 0)
    # Of days with the same highest price the first one counts, hence the negative day.
    peak = F.max(F.struct(price.alias("price"), (-F.unix_date("date")).alias("day"))).over(running)
    falls = series.filter(price > 0).select("symbol", "date", "adj_close", peak.alias("peak")).withColumn(
        "drawdown", pct_change(price, F.col("peak.price")))
    worst = F.min(F.struct("drawdown", "date", "peak")).over(Window.partitionBy("symbol"))
    found = falls.withColumn("worst", worst)
    back = (F.col("date") > F.col("worst.date")) & (price >= F.col("worst.peak.price"))
    per_symbol = found.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        pct_change(F.max_by("adj_close", "date"), F.min_by("adj_close", "date")).alias("total_return_pct"),
        F.first("worst").alias("worst"),
        F.min(F.when(back, F.col("date"))).alias("recovery"),
    )
    fell = F.col("worst.drawdown") < 0
    return per_symbol.select(
        "symbol",
        "first_date",
        "last_date",
        "total_return_pct",
        F.col("worst.drawdown").alias("max_drawdown_pct"),
        F.when(fell, F.date_from_unix_date(-F.col("worst.peak.day"))).alias("peak_date"),
        F.when(fell, F.col("worst.date")).alias("trough_date"),
        F.when(fell, F.col("recovery")).alias("recovery_date"),
    )
