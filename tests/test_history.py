"""Bar histories and drawdowns from hand-made versions and prices."""

import cProfile
import datetime as dt
import pstats
import random

import pandas as pd

from barlake.operators import history, quality
from barlake.operators.drawdown import drawdowns
from barlake.operators.history import BAR_VALUES, bar_history
from barlake.plans.common import classified, clean_prices
from tests.helpers import raw_df, raw_row

DAYS = [dt.date(2024, 1, d) for d in range(1, 29)]


def at(hour):
    return dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc)


def test_successive_versions(spark):
    rows = [raw_row(close=11.0, ts=at(1), run="a"), raw_row(close=11.0, ts=at(2), run="b"), raw_row(close=11.5, ts=at(3), run="c"),
            raw_row(close=11.9, ts=at(3), run="d"), raw_row(close=11.9, ts=at(3), run="d"), raw_row(close=11.0, ts=at(4), run="e"),
            raw_row(close=99.0, ts=None, run="z"),
            raw_row(symbol="B", close=10.0, adj=None, ts=None, run="a"), raw_row(symbol="B", close=10.5, adj=None, ts=None, run="b")]
    found = bar_history(quality.valid_rows(quality.classified_bars(raw_df(spark, rows)))).orderBy("symbol", "version").collect()
    hours = [(r.symbol, r.version, r.known_from and r.known_from.hour, r.known_to and r.known_to.hour, r.close, r.ingestion_run_id) for r in found]
    assert hours == [("A", 1, 1, 3, 11.0, "a"), ("A", 2, 3, 4, 11.9, "d"), ("A", 3, 4, None, 11.0, "e"), ("B", 1, None, None, 10.5, "b")]


def test_open_entries_are_the_clean_table(spark, small, odd):
    for root in (small, odd):
        found = bar_history(quality.valid_rows(classified(spark, root))).filter("known_to is null").select("symbol", "date", *BAR_VALUES)
        clean = clean_prices(spark, root).select(*found.columns)
        assert found.exceptAll(clean).count() == 0 and clean.exceptAll(found).count() == 0


def test_known_features_take_no_steps_for_each_ingestion():
    def calls(bars):
        first = dt.date(2000, 1, 1)
        rows = [("A", first + dt.timedelta(i), 1, i, 1.0 + i, 1.0) for i in range(bars)]
        profile = cProfile.Profile()
        found = profile.runcall(history._known_features, pd.DataFrame(rows, columns=["symbol", "date", "version", "known_from", "close", "volume"]))
        assert list(found["known_at"]) == list(range(bars)) and found["sma_20"].iloc[-1] == bars - 9.5
        return pstats.Stats(profile).total_calls

    calls(60)  # imports on first use
    assert calls(600) < 2 * calls(60)


def plain_drawdown(prices):
    falls = [(p / max(prices[:i + 1]) - 1) * 100 for i, p in enumerate(prices)]
    trough = falls.index(min(falls))
    peak = prices.index(max(prices[:trough + 1]))
    later = [i for i in range(trough + 1, len(prices)) if prices[i] >= prices[peak]]
    dates = (DAYS[peak], DAYS[trough], DAYS[later[0]] if later else None) if falls[trough] < 0 else (None, None, None)
    return ((prices[-1] / prices[0] - 1) * 100, falls[trough], *dates)


def test_drawdowns(spark):
    chance = random.Random(1)
    series = {"example": [10.0, 12.0, 6.0, 9.0, 12.0], "rising": [1.0, 1.0, 2.0], "one": [3.0], "falling": [4.0, 2.0]}
    series |= {f"s{i}": [float(chance.randint(1, 6)) for _ in range(20)] for i in range(30)}
    rows = [(s, DAYS[i], p) for s, prices in series.items() for i, p in enumerate(prices)] + [("none", DAYS[0], 0.0), ("one", DAYS[3], None)]
    found = {r[0]: tuple(r)[3:] for r in drawdowns(spark.createDataFrame(rows, "symbol string, date date, adj_close double")).collect()}
    assert found == {s: plain_drawdown(prices) for s, prices in series.items()}
    assert [round(x, 9) for x in found["example"][:2]] == [20, -50] and found["example"][2:] == (DAYS[1], DAYS[2], DAYS[4])
