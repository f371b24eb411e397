"""Properties: results do not depend on row order, partitioning or batching."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from barlake.operators import features, quality, versions
from tests.helpers import raw_df, raw_row

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

bar = st.tuples(
    st.sampled_from(["A", "B", "a "]),
    st.integers(0, 6),
    st.one_of(st.none(), st.floats(-5, 50, allow_nan=False)),
    st.integers(-1, 3),
    st.one_of(st.none(), st.integers(0, 5)),
    st.sampled_from(["r1", "r2", "r3"]),
)


def _rows(draw):
    out = []
    for sym, day, close, vol, ts, run in draw:
        stamp = None if ts is None else T0 + dt.timedelta(hours=ts)
        out.append(raw_row(symbol=sym, day=dt.date(2024, 1, 1) + dt.timedelta(days=day), open_=1.0, high=60.0,
                           low=-10.0, close=close, adj=close, volume=vol, ts=stamp, run=run))
    return out


def _newest(spark, rows):
    return versions.latest_versions(quality.valid_rows(quality.classified_bars(raw_df(spark, rows))))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(bar, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_newest_version_ignores_order_and_batching(spark, draw, rnd):
    # Made-up versions; several may share a run and stamp with different values.
    rows = _rows(draw)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = sorted(_newest(spark, rows).collect())
    b = sorted(_newest(spark, shuffled).collect())
    assert a == b
    cut = len(shuffled) // 2
    merged = versions.merge_newest(_newest(spark, shuffled[:cut] or rows[:0]), _newest(spark, shuffled[cut:]))
    assert sorted(merged.collect()) == a


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(bar, min_size=1, max_size=25), st.integers(1, 4))
def test_features_ignore_partitioning(spark, draw, parts):
    clean = _newest(spark, _rows(draw))
    a = sorted(features.daily_features(clean).collect())
    b = sorted(features.daily_features(clean.repartition(parts)).collect())
    assert a == b
    ma = sorted(features.monthly_bars(clean).collect())
    mb = sorted(features.monthly_bars(clean.repartition(parts, "date")).collect())
    assert ma == mb


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture],
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(bar, min_size=1, max_size=25), st.lists(bar, min_size=1, max_size=10))
def test_upsert_is_idempotent(spark, first, second):
    t = _newest(spark, _rows(first))
    s = _newest(spark, _rows(second))
    once = versions.upsert_versions(t, s)
    assert sorted(versions.upsert_versions(once, s).collect()) == sorted(once.collect())
    assert {r["symbol"] for r in once.collect()} == {r["symbol"] for r in t.collect()} | {
        r["symbol"] for r in s.collect()}
