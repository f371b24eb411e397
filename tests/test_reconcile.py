"""Feed reconciliation and portfolio betas on hand-made rows."""

import datetime as dt

import numpy as np
import pytest

from barlake.operators.portfolio import portfolio_beta
from barlake.operators.reconcile import disagreements, refetch_days
from tests.helpers import clean_df

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(400)]


def bars(spark, rows):
    return clean_df(spark, [(s, DAYS[d], 1.0, 9.0, 1.0, close, 5) for s, d, close in rows])


def test_disagreeing_days(spark):
    stored = bars(spark, [("A", d, 2.0) for d in (0, 1, 2, 3, 5)] + [("only stored", 1, 1.0), ("B", 3, 1.0)])
    feed = bars(spark, [("A", 1, 2.0), ("A", 1, 7.0), ("A", 2, 3.0), ("A", 2, 3.0), ("A", 2, 4.0), ("A", 4, 6.0), ("A", 9, 1.0),
                        ("only fed", 1, 1.0), ("B", 3, 1.0)])
    found = disagreements(feed, stored)
    assert sorted(map(tuple, found.collect())) == [
        ("A", DAYS[2], "differs", 2.0, 4.0), ("A", DAYS[3], "not_in_feed", 2.0, None), ("A", DAYS[4], "not_stored", None, 6.0),
        ("A", DAYS[5], "not_in_feed", 2.0, None)]
    assert [tuple(r) for r in refetch_days(found).collect()] == [("A", DAYS[2])]


def test_portfolio_returns_and_betas(spark):
    chance = np.random.default_rng(1)
    prices = {s: 10 * np.exp(np.cumsum(chance.normal(0, 0.02, 400))) for s in ("A", "B", "C")}
    rows = [(s, DAYS[i], float(p)) for s, path in prices.items() for i, p in enumerate(path) if s != "B" or i >= 100]
    rows += [("A", dt.date(2023, 1, 1), 0.0), ("flat", DAYS[0], 1.0)]
    watched = spark.createDataFrame([("A",), ("B",), ("flat",), ("absent",)], "symbol string")
    found = {(r.symbol, r.date): r for r in portfolio_beta(spark.createDataFrame(rows, "symbol string, date date, adj_close double"), watched).collect()}
    change = {s: np.diff(p) / p[:-1] * 100 for s, p in prices.items()}
    together = np.r_[change["A"][:100], (change["A"][100:] + change["B"][100:]) / 2]
    assert len(found) == 399 + 299
    for i in (0, 99, 100, 248, 249, 398):
        r = found["A", DAYS[i + 1]]
        assert (r.members, r.portfolio_return_pct, r.return_pct) == (1 + (i >= 100), pytest.approx(together[i]), pytest.approx(change["A"][i]))
        part = slice(i - 249, i + 1)
        want = None if i < 249 else pytest.approx(np.cov(change["A"][part], together[part])[0, 1] / np.var(together[part], ddof=1))
        assert r.beta_250 == want
