"""Reports over the clean series: features, monthly bars, indicators, gap screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.config import REPORT
from barlake.operators import calendar, drawdown, features, indicators, portfolio, training
from barlake.functions.columns import pct_change
from barlake.operators.features import daily_return_pct
from barlake.plans.common import classified, clean_prices, symbol_prices
from barlake.operators.quality import reject_rows
from barlake.sources.tables import read_table


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of the unadjusted close from the previous bar."""
    clean = clean_prices(spark, root)
    return clean.select("symbol", "date", "close", daily_return_pct().alias("daily_return_pct"))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of close."""
    return features.daily_features(clean_prices(spark, root)).select("symbol", "date", "sma_20", "sma_50")


def average_volume(spark: SparkSession, root: str) -> DataFrame:
    """20-bar average volume."""
    return features.daily_features(clean_prices(spark, root)).select("symbol", "date", "avg_volume_20")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """20-bar sample deviation of daily percent returns."""
    return features.daily_features(clean_prices(spark, root)).select(
        "symbol", "date", "volatility_20d_pct"
    )


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLCV and return per symbol."""
    return features.monthly_bars(clean_prices(spark, root))


def monthly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst month by return per symbol."""
    return features.monthly_extremes(features.monthly_bars(clean_prices(spark, root)))


def extended_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, weekday and quarter of each clean bar."""
    return features.extended_calendar(clean_prices(spark, root))


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi(clean_prices(spark, root), 14)


def momentum_10(spark: SparkSession, root: str) -> DataFrame:
    return indicators.momentum(clean_prices(spark, root), 10)


def rolling_vwap_20(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rolling_vwap(clean_prices(spark, root), 20)


def macd(spark: SparkSession, root: str) -> DataFrame:
    return indicators.macd(clean_prices(spark, root))


def volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volume_anomalies(clean_prices(spark, root), 20, 3.0)


def nonpositive_prices(spark: SparkSession, root: str) -> DataFrame:
    return indicators.nonpositive_prices(clean_prices(spark, root))


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return calendar.missing_sessions(clean_prices(spark, root), read_table(spark, root, "exchange_holidays"))


def data_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    """Per clean symbol: span, bars, missing sessions, non-positive bars, rejected raw rows."""
    clean = clean_prices(spark, root)
    spans = clean.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.least("open", "high", "low", "close") <= 0).alias("nonpositive_bars"),
    )
    gaps = calendar.missing_sessions(clean, read_table(spark, root, "exchange_holidays")).groupBy(
        "symbol"
    ).agg(F.count(F.lit(1)).alias("missing_sessions"))
    rejects = reject_rows(classified(spark, root)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    return (
        spans.join(gaps, "symbol", "left")
        .join(rejects, "symbol", "left")
        .select(
            "symbol",
            "first_date",
            "last_date",
            "bars",
            F.coalesce("missing_sessions", F.lit(0)).cast("bigint").alias("missing_sessions"),
            F.col("nonpositive_bars").cast("bigint").alias("nonpositive_bars"),
            F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        )
    )


def symbol_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest bar with return, averages, volatility, RSI and momentum."""
    clean = clean_prices(spark, root)
    earlier = F.lag("close", 10).over(features.series_window())
    daily = indicators.with_rsi(features.daily_features(clean), 14).withColumn(
        "momentum_pct_10", pct_change(F.col("close"), earlier)
    )
    latest = daily.withColumn("_last", F.max("date").over(Window.partitionBy("symbol"))).filter(
        F.col("date") == F.col("_last")
    )
    return latest.select(
        "symbol",
        "date",
        "close",
        "daily_return_pct",
        "sma_20",
        "sma_50",
        "volatility_20d_pct",
        "rsi_14",
        "momentum_pct_10",
    )


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily returns per symbol.

    ``percentile_approx`` keeps a bounded sketch per symbol and merges
    sketches across partitions, so it costs one pass and no sort however
    long the series.
    """
    r = daily_returns(spark, root).filter(F.col("daily_return_pct").isNotNull())
    q = F.percentile_approx("daily_return_pct", [0.1, 0.5, 0.9], 10_000)
    return r.groupBy("symbol").agg(q.alias("q"), F.count(F.lit(1)).alias("n_returns")).select(
        "symbol",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
        "n_returns",
    )


def query_features(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's newest 50 daily feature rows, newest first."""
    return features.daily_features(symbol_prices(spark, root, REPORT.symbol)).orderBy(F.col("date").desc()).limit(50)


def drawdown_report(spark: SparkSession, root: str) -> DataFrame:
    """Total return and worst fall of every symbol, with its peak, trough and recovery."""
    return drawdown.drawdowns(training.training_series(clean_prices(spark, root)))


def watchlist_beta(spark: SparkSession, root: str) -> DataFrame:
    """Return of each active watched symbol and of all together, and how strongly it moves with them."""
    watched = read_table(spark, root, "watchlist").filter("is_active")
    return portfolio.portfolio_beta(training.training_series(clean_prices(spark, root)), watched)
