import datetime as dt

from barlake.operators import ingest

WHEN = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    """Made-up landed feed rows (date, close, symbol)."""
    return spark.createDataFrame(
        [(dt.datetime(2026, 12, d, tzinfo=dt.timezone.utc), c, c, c, c, c, 10, s) for d, c, s in rows],
        "date timestamp, adj_close double, close double, high double, low double, open double, "
        "volume bigint, symbol string",
    )


def test_lineage_ids(spark):
    feed = _feed(spark, [(1, 1.0, "A"), (2, 2.0, "A"), (1, 3.0, "B"), (1, 4.0, None), (2, 5.0, None)])
    out = ingest.stamp_lineage(ingest.normalize_columns(feed), WHEN).collect()
    ids = {}
    for r in out:
        ids.setdefault(r["source_symbol"], set()).add(r["ingestion_run_id"])
        assert r["ingestion_date"] == dt.date(2027, 1, 1) and r["source_system"] == "quotes_api"
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == 3
    again = ingest.stamp_lineage(ingest.normalize_columns(feed), WHEN).collect()
    assert sorted(r["ingestion_run_id"] for r in again) == sorted(r["ingestion_run_id"] for r in out)


def test_normalize_header_forms(spark):
    df = spark.createDataFrame([(1.0, 2.0, "X")], "`('Adj Close', 'X')` double, ` Close ` double, Symbol string")
    assert ingest.normalize_columns(df).columns == ["adj_close", "close", "source_symbol"]


def test_incremental_slice_uses_exact_symbols(spark):
    feed = _feed(spark, [(1, 1.0, "A"), (20, 2.0, "A"), (1, 3.0, "a "), (2, 4.0, None)])
    marks = spark.createDataFrame([("A", dt.date(2026, 12, 20))], "source_symbol string, last_bar_date date")
    out = sorted((r["symbol"], r["date"].day) for r in ingest.incremental_slice(feed, marks).collect())
    assert out == [("A", 20), ("a ", 1)]
