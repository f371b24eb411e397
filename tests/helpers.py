import datetime as dt

import numpy as np

from barlake import schemas
from barlake.config import LAGS, PREDICTION_FLOOR, RETURN_LAGS, ROLL_SIZES

T1 = dt.datetime(2024, 1, 3, 10, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 4, 10, tzinfo=dt.timezone.utc)


def raw_row(symbol="A", day=dt.date(2024, 1, 2), open_=10.0, high=12.0, low=9.0, close=11.0, adj=11.0,
            volume=100, ts=T1, run="r1", hour=0):
    """One raw bar; values are made up for the test."""
    stamp = dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc) if day else None
    return (stamp, adj, close, high, low, open_, volume, symbol, "quotes_api", "1d", run, ts,
            ts.date() if ts else None)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def clean_df(spark, rows):
    """Clean rows from (symbol, date, open, high, low, close, volume) tuples."""
    full = [(s, d, o, h, l_, c, c, v, "quotes_api", "1d", T1, T1.date(), "r1") for s, d, o, h, l_, c, v in rows]
    return spark.createDataFrame(full, schemas.CLEAN)


def bar_features(prices: np.ndarray, day: dt.date, volume: float) -> np.ndarray:
    """The 19 features of the newest bar of ``prices`` (same rules as the series features)."""
    last = prices[-1]
    out = [prices[-(k + 1)] for k in LAGS]
    for k in RETURN_LAGS:
        base = prices[-(k + 1)]
        out.append(last / base - 1.0 if base != 0 else np.nan)
    for n in ROLL_SIZES:
        window = prices[-(n + 1):-1]
        mean = window.sum() / n
        out += [mean, np.sqrt(((window - mean) ** 2).sum() / (n - 1))]
    out += [float(day.weekday()), float(day.month), float(np.log1p(volume))]
    return np.array(out, dtype=float)


def recursive_path(predict, prices, features, last_date, last_volume, sessions,
                   floor: float = PREDICTION_FLOOR) -> list[float]:
    """Recursive forecast of one symbol with any ``predict(row) -> float``."""
    prices = list(map(float, prices))
    chosen = None if features is None else np.asarray(features, dtype=float)
    out = []
    for h in range(1, len(sessions) + 1):
        day = last_date if h == 1 else sessions[h - 2]
        f = bar_features(np.asarray(prices), day, last_volume)
        if np.all(np.isfinite(f)):
            chosen = f
        pred = float(predict(chosen[None, :])[0]) if chosen is not None else float("nan")
        pred = floor if pred < floor else pred
        prices.append(pred)
        out.append(pred)
    return out
