"""Technical indicators and data-quality screens over the clean series."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import pct_change
from barlake.operators.features import series_window, trailing


def with_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    """``df`` with ``rsi_{n}``: ``100 G / (G + L)`` from simple n-bar means of
    gains and losses, 50 when both are 0, NULL until n changes exist."""
    change = F.col("close") - F.lag("close", 1).over(series_window())
    frame = trailing(n)
    up = F.greatest(F.col("_change"), F.lit(0.0))
    down = F.greatest(-F.col("_change"), F.lit(0.0))
    g, l_ = F.avg(up).over(frame), F.avg(down).over(frame)
    value = F.when(F.col("_g") + F.col("_l") == 0, F.lit(50.0)).otherwise(
        F.lit(100.0) * F.col("_g") / (F.col("_g") + F.col("_l"))
    )
    return (
        df.withColumn("_change", change)
        .withColumn("_g", g).withColumn("_l", l_).withColumn("_k", F.count("_change").over(frame))
        .withColumn(f"rsi_{n}", F.when(F.col("_k") >= n, value))
        .drop("_change", "_g", "_l", "_k")
    )


def rsi(clean: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index from simple n-bar means of gains and losses."""
    return with_rsi(clean.select("symbol", "date", "close"), n).select("symbol", "date", f"rsi_{n}")


def momentum(clean: DataFrame, n: int = 10) -> DataFrame:
    """Close minus the close n bars earlier, and the same in percent."""
    earlier = F.lag("close", n).over(series_window())
    return clean.select(
        "symbol",
        "date",
        (F.col("close") - earlier).alias(f"momentum_{n}"),
        pct_change(F.col("close"), earlier).alias(f"momentum_pct_{n}"),
    )


def rolling_vwap(clean: DataFrame, n: int = 20) -> DataFrame:
    """Volume-weighted mean of the typical price over the trailing n bars."""
    typical = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    frame = trailing(n)
    return clean.select(
        "symbol",
        "date",
        F.try_divide(
            F.sum(typical * F.col("volume")).over(frame),
            F.sum(F.col("volume").cast("double")).over(frame),
        ).alias(f"vwap_{n}"),
    )


def volume_anomalies(clean: DataFrame, n: int = 20, z: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds the previous n bars' mean by more than z deviations."""
    frame = series_window().rowsBetween(-n, -1)
    vol = F.col("volume").cast("double")
    full = F.count("volume").over(frame) == n
    stats = clean.select(
        "symbol",
        "date",
        "volume",
        F.when(full, F.avg(vol).over(frame)).alias("mean_20"),
        F.when(full, F.stddev_samp(vol).over(frame)).alias("std_20"),
    )
    return stats.filter(
        (F.col("std_20") > 0) & (F.col("volume") > F.col("mean_20") + F.lit(z) * F.col("std_20"))
    ).withColumn("z_score", (F.col("volume") - F.col("mean_20")) / F.col("std_20"))


def nonpositive_prices(clean: DataFrame) -> DataFrame:
    """Bars with any of open, high, low, close at or below zero."""
    return clean.filter(F.least("open", "high", "low", "close") <= 0).select(
        "symbol", "date", "open", "high", "low", "close"
    )


_MACD_SCHEMA = "symbol string, date date, macd double, signal double, histogram double"


def _macd_group(fast: int, slow: int, signal: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        close = pdf["close"].astype("float64")
        line = (close.ewm(alpha=2.0 / (fast + 1), adjust=False).mean()
                - close.ewm(alpha=2.0 / (slow + 1), adjust=False).mean())
        sig = line.ewm(alpha=2.0 / (signal + 1), adjust=False).mean()
        return pd.DataFrame({
            "symbol": pdf["symbol"].values,
            "date": pdf["date"].values,
            "macd": line.values,
            "signal": sig.values,
            "histogram": (line - sig).values,
        })
    return run


def macd(clean: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line, signal and histogram with EMAs seeded by the first value.

    The exponential recurrence has no bounded frame, so each symbol's
    series (at most one bar per day, a few thousand rows) runs through a
    grouped pandas function.  Only the three needed columns travel to Python.
    """
    return clean.select("symbol", "date", "close").groupBy("symbol").applyInPandas(
        _macd_group(fast, slow, signal), _MACD_SCHEMA
    )
