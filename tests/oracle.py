"""Compare a Spark report with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_bars", "feed_bars", "watchlist", "exchange_holidays", "model_forecasts", "forecast_summaries")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    return a == b


def _round_key(row, digits=6):
    return tuple(
        (v is None, round(float(v), digits) if isinstance(v, (int, float)) and not isinstance(v, bool)
         else (str(v) if v is not None else ""))
        for v in row
    )


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when equal (as multisets, or in order), else a short description."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    g, e = _rows(got), _rows(expected)
    if len(g) != len(e):
        return f"row count {len(g)} vs {len(e)}"
    if not ordered:
        g = sorted(g, key=_round_key)
        e = sorted(e, key=_round_key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return None
