import datetime as dt

from barlake.operators import quality, versions
from tests.helpers import T1, T2, raw_df, raw_row


def _latest(spark, rows):
    return versions.latest_versions(quality.valid_rows(quality.classified_bars(raw_df(spark, rows))))


def test_newest_valid_version_wins(spark):
    rows = [raw_row(close=10.0, ts=T1, run="a"), raw_row(close=11.0, ts=T2, run="b"),
            raw_row(close=12.0, ts=None, run="c")]
    out = _latest(spark, rows).collect()
    assert [r["close"] for r in out] == [11.0]


def test_newer_invalid_row_does_not_hide_older_valid(spark):
    rows = [raw_row(close=10.0, ts=T1, run="a"), raw_row(close=None, ts=T2, run="b")]
    out = _latest(spark, rows).collect()
    assert [r["close"] for r in out] == [10.0]


def test_ties_go_to_greatest_run(spark):
    rows = [raw_row(close=10.0, ts=T1, run="a"), raw_row(close=11.0, ts=T1, run="b")]
    assert [r["close"] for r in _latest(spark, rows).collect()] == [11.0]


def _merge(spark, target, source):
    t = _latest(spark, target) if target else _latest(spark, [raw_row()]).limit(0)
    s = _latest(spark, source) if source else _latest(spark, [raw_row()]).limit(0)
    return [r["close"] for r in versions.upsert_versions(t, s).collect()]




def test_upsert_cases(spark):
    assert _merge(spark, [raw_row(close=10.0, ts=T1)], [raw_row(close=11.0, ts=T2)]) == [11.0]
    assert _merge(spark, [raw_row(close=10.0, ts=T1)], [raw_row(close=11.0, ts=T1, run="r2")]) == [11.0]
    assert _merge(spark, [raw_row(close=10.0, ts=T2)], [raw_row(close=11.0, ts=T1)]) == [10.0]
    assert _merge(spark, [raw_row(close=10.0, ts=None)], [raw_row(close=11.0, ts=T1)]) == [10.0]
    assert _merge(spark, [raw_row(close=10.0, ts=T1)], [raw_row(close=11.0, ts=None)]) == [10.0]
    assert _merge(spark, [raw_row(close=10.0, ts=T1)], None) == [10.0]


def test_upsert_is_idempotent_and_spares_other_symbols(spark):
    t = _latest(spark, [raw_row(symbol="A", close=10.0), raw_row(symbol="B", close=20.0)])
    s = _latest(spark, [raw_row(symbol="A", close=11.0, ts=T2, run="r2")])
    once = versions.upsert_versions(t, s)
    twice = versions.upsert_versions(once, s)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["symbol"]: r["close"] for r in once.collect()} == {"A": 11.0, "B": 20.0}


def test_revision_counts(spark):
    rows = [raw_row(close=10.0, ts=T1, run="a"), raw_row(close=10.0, ts=T1, run="a"),
            raw_row(close=11.0, ts=T2, run="b"), raw_row(day=dt.date(2024, 1, 3), close=5.0)]
    valid = quality.valid_rows(quality.classified_bars(raw_df(spark, rows)))
    out = {r["date"]: r for r in versions.revision_counts(valid).collect()}
    r = out[dt.date(2024, 1, 2)]
    assert (r["versions"], r["distinct_closes"], r["first_close"], r["final_close"]) == (3, 2, 10.0, 11.0)


def test_tied_versions_resolve_by_values_in_any_order(spark):
    # Made-up versions sharing run and (missing) stamp but not values.
    a = raw_row(symbol="B", close=29.84, ts=None, run="r2")
    b = raw_row(symbol="B", close=0.0, ts=None, run="r2")
    for rows in ([a, b], [b, a], [b, a, b]):
        assert [r["close"] for r in _latest(spark, rows).collect()] == [29.84]
