"""What was known of each bar, and when.

Later ingest runs revise bars.  The history keeps one entry for every state a
bar was known in, with the time it was valid for, so that past reports and
backtests can be repeated without later revisions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null
from barlake.operators.versions import KEY, newest_first_order

#: What makes two versions of a bar differ.
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def bar_history(valid: DataFrame) -> DataFrame:
    """One row per state of each bar of ``valid``, from ``known_from`` to before ``known_to``.

    At any time the version ingested last is known; of versions ingested at
    once, that of the greatest run id.  Successive versions with equal values
    are one state.  Rows without an ingestion time count only for bars that
    have no other: one state then, known at no stated time.

    Rows are dealt out by bar once, which serves the choice per ingestion time
    and the order of states alike.
    """
    values = F.struct(*BAR_VALUES)
    known = (
        valid.repartition(*KEY).groupBy(*KEY, "ingestion_ts")
        .agg(F.max_by(F.struct(*BAR_VALUES, "ingestion_run_id"), newest_first_order()).alias("v"))
        .select(*KEY, "ingestion_ts", "v.*")
    )
    by_time = Window.partitionBy(*KEY).orderBy("ingestion_ts")
    dated = F.max("ingestion_ts").over(Window.partitionBy(*KEY)).isNotNull()
    known = known.withColumn("_dated", dated).filter(F.col("ingestion_ts").isNotNull() | ~F.col("_dated"))
    before = F.lag(values).over(by_time)
    states = known.withColumn("_same", before.isNotNull() & values.eqNullSafe(before)).filter("not _same")
    return states.select(
        *KEY,
        F.row_number().over(by_time).alias("version"),
        F.col("ingestion_ts").alias("known_from"),
        F.lead("ingestion_ts").over(by_time).alias("known_to"),
        *BAR_VALUES,
        "ingestion_run_id",
    )


#: Bars that the longest average of ``features_as_known`` covers.
_LONGEST = 50


def _seen(first: np.ndarray) -> np.ndarray:
    """Positions of the bars that each bar's features cover: those known at ``first``, when the bar itself was.

    Bars are in order of date.  A row ends with the bar; -1 stands where there are no more before it.
    """
    seen = np.maximum(np.arange(len(first))[:, None] + np.arange(-_LONGEST, 1), -1)
    late = ((first[seen] > first[:, None]) & (seen >= 0)).any(axis=1)
    for i in np.flatnonzero(late):
        known = np.flatnonzero(first[:i + 1] <= first[i])[-_LONGEST - 1:]
        seen[i] = -1
        seen[i, -len(known):] = known
    return seen


def _mean(windows: np.ndarray) -> np.ndarray:
    return np.nansum(windows, axis=1) / np.sum(~np.isnan(windows), axis=1)


def _deviation(windows: np.ndarray) -> np.ndarray:
    """Sample deviation of each row without its NaNs; NaN for fewer than two values."""
    count = np.sum(~np.isnan(windows), axis=1)
    mean = np.nansum(windows, axis=1) / np.maximum(count, 1)
    squares = np.nansum((windows - mean[:, None]) ** 2, axis=1)
    return np.where(count > 1, np.sqrt(squares / np.maximum(count - 1, 1)), np.nan)


def _known_features(states: pd.DataFrame) -> pd.DataFrame:
    """Features of each bar of one symbol as it first appears, from its ``states``.

    The states that held at the time are looked up for all bars at once.
    """
    states = states.sort_values(["date", "version"], ignore_index=True)
    is_first = states["version"].to_numpy() == 1
    times, moment = np.unique(states["known_from"].to_numpy(), return_inverse=True)
    seen = _seen(moment[is_first])
    held = np.searchsorted((np.cumsum(is_first) - 1) * len(times) + moment, seen * len(times) + moment[is_first][:, None], "right") - 1
    price, volume = (np.where(seen >= 0, states[c].to_numpy(float)[held], np.nan) for c in ("close", "volume"))
    before = price[:, :-1]
    change = (price[:, 1:] / np.where(before == 0, np.nan, before) - 1) * 100
    return pd.DataFrame({
        "symbol": states["symbol"].iloc[0], "date": states["date"].to_numpy()[is_first], "known_at": times[moment[is_first]],
        "close": price[:, -1], "daily_return_pct": change[:, -1],
        "sma_20": _mean(price[:, -20:]), "sma_50": _mean(price[:, -_LONGEST:]),
        "avg_volume_20": _mean(volume[:, -20:]), "volatility_20d_pct": _deviation(change[:, -20:])})


def features_as_known(history: DataFrame) -> DataFrame:
    """Daily features of every bar from what was known when the bar itself first was.

    ``history`` is ``bar_history`` output.  Later revisions, and earlier bars
    that only became known later, leave a row as it is, so backtests and
    training see no more than a trader did.  Bars known at no stated time are
    left out.  Windows count known bars and follow ``features.daily_features``.

    A window over rows can't say which version of each earlier bar held at the
    time, so these are looked up symbol by symbol.  A symbol has at most one
    bar a day, and only states that change close or volume are handed over.
    """
    used = F.struct("close", "volume")
    before = F.lag(used).over(Window.partitionBy(*KEY).orderBy("version"))
    changes = (
        history.filter("known_from is not null")
        .select("symbol", "date", "version", F.unix_micros("known_from").alias("known_from"), "close", "volume", before.eqNullSafe(used).alias("_same"))
        .filter("not _same").drop("_same")
    )
    schema = ("symbol string, date date, known_at long, close double, daily_return_pct double, sma_20 double, "
              "sma_50 double, avg_volume_20 double, volatility_20d_pct double")
    found = changes.groupBy("symbol").applyInPandas(_known_features, schema)
    # Pandas marks missing numbers with NaN.
    missing = {c: nan_to_null(c) for c in ("daily_return_pct", "volatility_20d_pct")}
    return found.withColumns(missing | {"known_at": F.timestamp_micros("known_at")})
