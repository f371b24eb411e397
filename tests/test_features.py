import datetime as dt

import pytest

from barlake.operators import features, indicators
from tests.helpers import clean_df

D = dt.date
ROWS = [
    ("A", D(2024, 1, 30), 98.0, 101.0, 97.0, 100.0, 10),
    ("A", D(2024, 1, 31), 100.0, 112.0, 99.0, 110.0, 20),
    ("A", D(2024, 2, 1), 110.0, 111.0, 98.0, 99.0, 30),
    ("A", D(2024, 2, 2), 99.0, 100.0, 95.0, 99.0, 40),
]


def test_daily_features_fixture(spark):
    out = features.daily_features(clean_df(spark, ROWS)).orderBy("date").collect()
    assert [r["daily_return_pct"] for r in out][0] is None
    assert [round(r["daily_return_pct"], 6) for r in out[1:]] == [10.0, -10.0, 0.0]
    assert [r["sma_20"] for r in out] == [100.0, 105.0, 103.0, 102.0]
    assert [r["avg_volume_20"] for r in out] == [10.0, 15.0, 20.0, 25.0]
    assert out[0]["volatility_20d_pct"] is None and out[1]["volatility_20d_pct"] is None
    assert out[2]["volatility_20d_pct"] == pytest.approx(14.142136, abs=1e-6)
    assert out[3]["volatility_20d_pct"] == pytest.approx(10.0, abs=1e-9)


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2], [2, 3, 1, 0]])
def test_monthly_bars_do_not_depend_on_row_order(spark, order):
    df = clean_df(spark, [ROWS[i] for i in order]).repartition(3)
    out = {r["month_start"].month: r for r in features.monthly_bars(df).collect()}
    jan, feb = out[1], out[2]
    assert (jan["month_open"], jan["month_high"], jan["month_low"], jan["month_close"], jan["month_volume"]) == (
        98.0, 112.0, 97.0, 110.0, 30)
    assert jan["month_return_pct"] == pytest.approx(12.244898, abs=1e-6)
    assert (feb["month_open"], feb["month_high"], feb["month_low"], feb["month_close"], feb["month_volume"]) == (
        110.0, 111.0, 95.0, 99.0, 70)
    assert feb["month_return_pct"] == pytest.approx(-10.0)


def test_symbols_never_mix(spark):
    both = ROWS + [("B", d, o * 2, h * 2, l_ * 2, c * 2, v) for _, d, o, h, l_, c, v in ROWS]
    out = features.daily_features(clean_df(spark, both)).filter("symbol = 'B'").orderBy("date").collect()
    assert out[0]["daily_return_pct"] is None
    assert [r["sma_20"] for r in out] == [200.0, 210.0, 206.0, 204.0]


def test_rsi_momentum_vwap(spark):
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i), 10.0, 11.0, 9.0, 10.0 + i, 100) for i in range(16)]
    df = clean_df(spark, rows)
    rsi = [r["rsi_14"] for r in indicators.rsi(df).orderBy("date").collect()]
    assert rsi[:14] == [None] * 14 and rsi[14] == 100.0
    mom = indicators.momentum(df).orderBy("date").collect()
    assert mom[9]["momentum_10"] is None and mom[10]["momentum_10"] == 10.0
    assert mom[10]["momentum_pct_10"] == pytest.approx(100.0)
    vwap = indicators.rolling_vwap(df).orderBy("date").collect()
    assert vwap[0]["vwap_20"] == pytest.approx((11 + 9 + 10) / 3)


def test_macd_matches_recurrence(spark):
    closes = [10.0, 11.0, 9.5, 12.0, 12.5, 11.0]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(closes)]
    out = indicators.macd(clean_df(spark, rows)).orderBy("date").collect()

    def ema(xs, n):
        a, e, res = 2 / (n + 1), None, []
        for x in xs:
            e = x if e is None else a * x + (1 - a) * e
            res.append(e)
        return res

    line = [f - s for f, s in zip(ema(closes, 12), ema(closes, 26))]
    sig = ema(line, 9)
    assert [r["macd"] for r in out] == pytest.approx(line)
    assert [r["signal"] for r in out] == pytest.approx(sig)
    assert (out[0]["macd"], out[0]["signal"], out[0]["histogram"]) == (0.0, 0.0, 0.0)


def test_volume_anomaly(spark):
    vols = [100 + (i % 2) for i in range(20)] + [1000]
    rows = [("A", D(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate(vols)]
    out = indicators.volume_anomalies(clean_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["volume"] == 1000 and out[0]["mean_20"] == 100.5
