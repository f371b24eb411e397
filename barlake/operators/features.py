"""Daily and monthly features of the clean price table (the gold layer).

All rolling frames count bars, not calendar days, and every per-symbol
series shares one window ordering, so Spark plans one exchange on
``symbol`` and one sort for all of them.  A clean series has at most one
bar per calendar day, so a symbol's partition is bounded by its listing
span (about 7,000 bars for 27 years) however often it is polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import month_start_utc, pct_change

def series_window():
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing(n: int):
    """The current bar and up to ``n - 1`` earlier bars."""
    return series_window().rowsBetween(-(n - 1), 0)


def daily_return_pct() -> "F.Column":
    return pct_change(F.col("close"), F.lag("close", 1).over(series_window()))


def daily_features(clean: DataFrame) -> DataFrame:
    """Clean columns plus return, moving averages, volume average, volatility, year, month."""
    with_return = clean.withColumn("daily_return_pct", daily_return_pct())
    return with_return.select(
        *clean.columns,
        "daily_return_pct",
        F.avg("close").over(trailing(20)).alias("sma_20"),
        F.avg("close").over(trailing(50)).alias("sma_50"),
        F.avg(F.col("volume").cast("double")).over(trailing(20)).alias("avg_volume_20"),
        F.stddev_samp("daily_return_pct").over(trailing(20)).alias("volatility_20d_pct"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    )


def monthly_bars(clean: DataFrame) -> DataFrame:
    """OHLCV and return per symbol and calendar month.

    Open and close are taken by date (``min_by`` / ``max_by``), so the result
    does not depend on row order, and the aggregate combines partially
    before the shuffle.
    """
    return (
        clean.groupBy("symbol", month_start_utc("date").alias("month_start"))
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("month_open"),
            F.max("high").alias("month_high"),
            F.min("low").alias("month_low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("month_close"),
            F.sum("volume").cast("bigint").alias("month_volume"),
        )
        .withColumn("month_return_pct", pct_change(F.col("month_close"), F.col("month_open")))
    )


def monthly_extremes(monthly: DataFrame) -> DataFrame:
    """Best and worst month by return per symbol; ties go to the earlier month."""
    ret = F.col("month_return_pct")
    day = F.unix_seconds("month_start")
    best = F.max_by(F.struct("month_start", ret.alias("r")), F.struct(ret, -day))
    worst = F.min_by(F.struct("month_start", ret.alias("r")), F.struct(ret, day))
    return (
        monthly.filter(ret.isNotNull())
        .groupBy("symbol")
        .agg(best.alias("b"), worst.alias("w"))
        .select(
            "symbol",
            F.col("b.month_start").alias("best_month"),
            F.col("b.r").alias("best_return_pct"),
            F.col("w.month_start").alias("worst_month"),
            F.col("w.r").alias("worst_return_pct"),
        )
    )


def extended_calendar(clean: DataFrame) -> DataFrame:
    """Year, month, weekday (Monday 0) and quarter of each bar."""
    return clean.select(
        "symbol",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.weekday("date").alias("weekday"),
        F.quarter("date").alias("quarter"),
    )
