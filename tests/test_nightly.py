"""The nightly run, features as known and calibrated bands, on made-up bars and forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import features, quality
from barlake.operators.bands import calibrated_bands
from barlake.operators.history import bar_history, features_as_known
from barlake.plans import jobs
from barlake.plans.nightly import run_nightly
from barlake.sources.tables import Lakehouse, read_table
from tests.helpers import clean_df, raw_df, raw_row

NIGHT = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def day(d):
    return dt.date(2024, 1, d)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nightly_run_by_hand(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    later = NIGHT + dt.timedelta(days=1)
    lake.append(raw_df(spark, [raw_row(day=day(2)), raw_row(day=day(3)), raw_row(day=day(4), ts=later), raw_row(day=day(5), ts=None),
                               raw_row("B", day(2))]), jobs.RAW_TABLE, partition_by=("ingestion_date",))
    jobs.run_refine(lake)
    jobs.run_gold(lake)
    kept = lake.read(jobs.DAILY_TABLE, schemas.DAILY).filter("symbol = 'B'").collect()

    def landed(symbol, d, close, volume=100, high=99.0):
        return (dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc), None, close, high, 1.0, 10.0, volume, symbol)

    # The stored bar of the 4th is newer than the run, and that of the 5th has no time: both stay.
    feed = spark.createDataFrame(
        [landed("A", 3, 22.0), landed("A", 3, 21.0), landed("A", 4, 50.0), landed("A", 5, 50.0), landed("A", 8, 33.0),
         landed("A", 9, 33.0, high=0.5), landed("C", 9, 7.0), landed("X", 9, 7.0)],
        "date timestamp, adj_close double, close double, high double, low double, open double, volume long, symbol string")
    watch = spark.createDataFrame([("A", True), ("B", True), ("C", True), ("X", False)], "symbol string, is_active boolean")
    changed, silent = run_nightly(lake, feed, watch, NIGHT)
    rows = [tuple(r) for r in changed.orderBy("symbol", "date").collect()]
    assert [r[:6] for r in rows] == [("A", day(3), "revised", 11.0, 22.0, 100), ("A", day(8), "new", None, 33.0, 100),
                                     ("C", day(9), "new", None, 7.0, 100)]
    assert [round(x, 6) if x is not None else x for r in rows for x in r[6:]] == [100.0, 16.5, 200.0, 17.6, None, 7.0]
    assert [r.symbol for r in silent.collect()] == ["B"]
    assert lake.read(jobs.RAW_TABLE).count() == 5 + 7
    assert [(r.symbol, r.quality_issue) for r in lake.read(jobs.REJECTS_TABLE).collect()] == [("A", "high_lt_low")]
    assert lake.read(jobs.DAILY_TABLE, schemas.DAILY).filter("symbol = 'B'").collect() == kept
    for when in (NIGHT, NIGHT + dt.timedelta(hours=1)):
        assert run_nightly(lake, feed, watch, when)[0].isEmpty()


def test_nightly_tables_equal_a_full_rebuild(spark, small, tmp_root):
    lake, raw = Lakehouse(spark, tmp_root), read_table(spark, small, "raw_bars")
    jobs.run_refine(lake, raw)
    jobs.run_gold(lake)
    before = jobs.read_clean(lake).count()
    feed, watch = read_table(spark, small, "feed_bars"), read_table(spark, small, "watchlist")
    changed, _ = run_nightly(lake, feed, watch, NIGHT.replace(year=2027), held=raw)
    clean = jobs.read_clean(lake)
    assert clean.count() == before + changed.filter("change = 'new'").count()
    daily = features.daily_features(clean)
    assert same(lake.read(jobs.DAILY_TABLE, schemas.DAILY).select(*daily.columns), daily)
    monthly = features.monthly_bars(clean)
    assert same(lake.read(jobs.MONTHLY_TABLE).select(*monthly.columns), monthly)
    assert run_nightly(lake, feed, watch, NIGHT.replace(year=2027), held=raw)[0].isEmpty()


def test_later_revisions_leave_known_features_alone(spark):
    def at(d):
        return dt.datetime(2024, 1, d, 20, tzinfo=dt.timezone.utc)

    rows = [raw_row(day=day(1), close=10.0, ts=at(1)), raw_row(day=day(2), close=20.0, ts=at(2))]
    later = [raw_row(day=day(1), close=16.0, ts=at(3)), raw_row(day=day(3), close=8.0, ts=at(3)),
             # First known after the bars that follow it.
             raw_row(day=dt.date(2023, 12, 29), close=4.0, ts=at(4)), raw_row("B", day(1), ts=None)]

    def known(bars):
        found = features_as_known(bar_history(quality.valid_rows(quality.classified_bars(raw_df(spark, bars)))))
        return [tuple(r) for r in found.orderBy("date").collect()]

    first, all_rows = known(rows), known(rows + later)
    assert all_rows[1:3] == first
    assert [(r[1], r[3], r[4], r[5]) for r in all_rows] == [
        (dt.date(2023, 12, 29), 4.0, None, 4.0), (day(1), 10.0, None, 10.0), (day(2), 20.0, 100.0, 15.0), (day(3), 8.0, -60.0, 44 / 3)]


def test_bands_from_realised_errors(spark):
    runs = [dt.datetime(2024, 1, d, 3, tzinfo=dt.timezone.utc) for d in (1, 9)]
    symbols = [f"S{i:02}" for i in range(41)]
    clean = clean_df(spark, [(s, day(2), 1.0, 1.0, 1.0, 0.8 + i / 100, 1) for i, s in enumerate(symbols)])
    rows = [(s, day(2), 1, 1.0, 0.5, 2.0, "elastic_net", 1.0, "a", runs[0]) for s in symbols]
    rows += [("S00", day(9), h, 100.0, 90.0, 110.0, "elastic_net", 1.0, "b", runs[1]) for h in (1, 2)]
    found = calibrated_bands(spark.createDataFrame(rows, schemas.FORECAST), clean).filter("forecast_date = '2024-01-09'")
    bands = found.select("horizon_day", "errors", F.round("low_80", 6), F.round("high_80", 6)).orderBy("horizon_day").collect()
    assert [tuple(r) for r in bands] == [(1, 41, 84.0, 116.0), (2, 0, 90.0, 110.0)]
