import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from barlake.operators import  training


def _weekdays(n, start=dt.date(2020, 1, 6)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def ramp(spark, n=301, symbol="R"):
    """Made-up series with close = adjusted close = 100 + i."""
    days = _weekdays(n)
    rows = [(symbol, d, 100.0 + i, 100.0 + i, 1000) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, adj_close double, volume bigint")


def test_ramp_training_rows_and_features(spark):
    train = training.training_rows(training.forecast_features(ramp(spark))).orderBy("date").collect()
    assert len(train) == 250
    r = train[0]
    assert r["close"] == 150.0 and r["target"] == 151.0
    assert r["lag_close_1"] == 149.0 and r["lag_close_20"] == 130.0
    assert r["ret_1"] == pytest.approx(1 / 149) and r["ret_5"] == pytest.approx(5 / 145)
    assert [r[f"roll_mean_{n}"] for n in (5, 10, 20, 50)] == pytest.approx([147, 144.5, 139.5, 124.5])
    assert [r[f"roll_std_{n}"] for n in (5, 10, 20, 50)] == pytest.approx(
        [1.581139, 3.027650, 5.916080, 14.577380], abs=1e-6)


def test_history_length_gate(spark):
    s300 = ramp(spark, 300)
    t300 = training.training_rows(training.forecast_features(s300))
    short = training.history_shortfall(s300, t300).collect()
    assert [(r["symbol"], r["train_rows"]) for r in short] == [("R", 249)]
    s301 = ramp(spark, 301)
    assert training.history_shortfall(s301, training.training_rows(training.forecast_features(s301))).count() == 0


def test_folds(spark):
    seg = training.with_segments(training.training_rows(training.forecast_features(ramp(spark))))
    folds = training.time_series_folds(seg)
    val = folds.filter("role = 'validate'").groupBy("fold").agg(F.min("row_index"), F.max("row_index"))
    assert sorted(tuple(r) for r in val.collect()) == [(0, 45, 85), (1, 86, 126), (2, 127, 167),
                                                      (3, 168, 208), (4, 209, 249)]
    train = folds.filter("role = 'train'").groupBy("fold").agg(F.max("row_index")).collect()
    assert sorted(tuple(r) for r in train) == [(0, 44), (1, 85), (2, 126), (3, 167), (4, 208)]


def _sessions(spark, state, n=30):
    last = state.select("symbol", "last_date").first()
    days = _weekdays(n + 1, last["last_date"])[1:]
    return spark.createDataFrame([(last["symbol"], i + 1, d) for i, d in enumerate(days)],
                                 "symbol string, horizon_day bigint, forecast_date date")


@pytest.mark.parametrize("chained", [False, True])
def test_rolling_windows_equal_plain_ones(spark, chained):
    # Made-up prices: a missing one, a long run of equal ones and a jump.
    prices = [100 + i * i % 37 / 8 for i in range(60)] + [None] + [33.3] * 70 + [9000.1 + i for i in range(30)]
    days = _weekdays(len(prices))
    series = spark.createDataFrame([("A", d, p, p, 1) for d, p in zip(days, prices, strict=True)],
                                   "symbol string, date date, close double, adj_close double, volume long")
    for i, r in enumerate(training.forecast_features(series, chained).orderBy("date").collect()):
        for n in (5, 10, 20, 50):
            window = prices[max(0, i - n):i]
            found = r[f"roll_mean_{n}"], r[f"roll_std_{n}"]
            if len(window) < n or None in window:
                assert found == (None, None)
            else:
                assert found == pytest.approx((np.mean(window), np.std(window, ddof=1)), rel=1e-12, abs=1e-12)
                assert len(set(window)) > 1 or found[1] == 0
