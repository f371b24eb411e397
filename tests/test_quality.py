import datetime as dt
import math

import pytest

from barlake.operators import quality
from tests.helpers import raw_df, raw_row

CASES = [
    ({}, None),
    ({"symbol": None}, "symbol_null"),
    ({"day": None}, "date_null"),
    ({"open_": None}, "open_null"),
    ({"high": None}, "high_null"),
    ({"low": None}, "low_null"),
    ({"close": None}, "close_null"),
    ({"volume": None}, "volume_null"),
    ({"high": 8.0}, "high_lt_low"),
    ({"volume": -1}, "volume_negative"),
    ({"open_": None, "volume": -1}, "open_null"),
    ({"high": 8.0, "volume": -1}, "high_lt_low"),
    ({"adj": None}, None),
    ({"volume": 0}, None),
    ({"close": -5.0}, None),
    ({"high": 9.0}, None),
    ({"close": float("nan")}, "close_null"),
]


@pytest.mark.parametrize("change,issue", CASES)
def test_first_failing_rule(spark, change, issue):
    row = raw_row(**change)
    out = quality.classified_bars(raw_df(spark, [row])).collect()[0]
    assert out["quality_issue"] == issue
    assert out["is_valid"] == (issue is None)


def test_conform_uses_utc_day_and_nan_as_null(spark):
    rows = [raw_row(hour=5, adj=float("nan"))]
    out = quality.conform_bars(raw_df(spark, rows)).collect()[0]
    assert out["date"] == dt.date(2024, 1, 2)
    assert out["adj_close"] is None


def test_conform_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = quality.conform_bars(raw_df(spark, [raw_row(hour=0)])).collect()[0]
        assert out["date"] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_conform_tolerates_feed_spellings(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), 1.0, 2.0, 0.5, 1.5, 1.4, 10, "X")],
        "Date timestamp, Open double, High double, Low double, Close double, `Adj Close` double, "
        "Volume bigint, source_symbol string",
    )
    out = quality.conform_bars(df).collect()[0]
    assert (out["open"], out["adj_close"], out["volume"], out["symbol"]) == (1.0, 1.4, 10, "X")
    assert out["ingestion_ts"] is None


def test_valid_plus_rejected_is_total(spark, small):
    from barlake.plans.common import classified

    c = classified(spark, small)
    total = c.count()
    assert quality.valid_rows(c).count() + quality.reject_rows(c).count() == total
    counts = quality.validation_counts(c).collect()
    assert sum(r["rows"] for r in counts) == total
    assert not any(isinstance(r["rows"], float) and math.isnan(r["rows"]) for r in counts)
