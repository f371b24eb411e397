"""The watched symbols as one equal-weighted portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import pct_change
from barlake.operators.calendar import MAX_CALENDAR_DAYS
from barlake.operators.features import series_window
from barlake.session import checked_broadcast

BETA_ROWS = 250


def portfolio_beta(series: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return of each of ``symbols`` and of all together per day, and how strongly the one moves with the other.

    ``series`` has symbol, date and adj_close; rows without a positive price
    are left out.  The portfolio's return is the plain mean of its members'
    returns on that day.  ``beta_250`` looks back over 250 returns; it is NULL
    where there are fewer or the portfolio never moved.
    """
    held = series.filter(F.col("adj_close") > 0).join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    change = pct_change(F.col("adj_close"), F.lag("adj_close").over(series_window()))
    returns = held.select("symbol", "date", change.alias("return_pct")).filter("return_pct is not null")
    # One row per trading day, however many symbols there are.
    days = returns.groupBy("date").agg(F.count(F.lit(1)).alias("members"), F.avg("return_pct").alias("portfolio_return_pct"))
    both = returns.join(checked_broadcast(days, MAX_CALENDAR_DAYS), "date")
    window = series_window().rowsBetween(-(BETA_ROWS - 1), 0)
    beta = F.try_divide(F.covar_samp("return_pct", "portfolio_return_pct").over(window), F.var_samp("portfolio_return_pct").over(window))
    return both.select("symbol", "date", "return_pct", "members", "portfolio_return_pct",
                       F.when(F.count(F.lit(1)).over(window) == BETA_ROWS, beta).alias("beta_250"))
