import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import jobs
from barlake.plans.common import clean_prices
from barlake.sources.tables import Lakehouse, read_table
from tests.helpers import T1, T2, raw_df, raw_row


def test_refine_rerun_is_idempotent(spark, small, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    raw = read_table(spark, small, "raw_bars")
    counts = jobs.run_refine(lake, raw)
    assert counts["total"] == counts["valid"] + counts["rejected"] == raw.count()
    expected = clean_prices(spark, small)
    first = jobs.read_clean(lake)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    rejects = lake.read(jobs.REJECTS_TABLE).count()
    assert rejects == counts["rejected"]
    jobs.run_refine(lake, raw)
    again = jobs.read_clean(lake)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert lake.read(jobs.REJECTS_TABLE).count() == rejects


def symbol_files(lake):
    return {f.rsplit("/", 2)[1]: f for f in glob.glob(f"{lake.path(jobs.CLEAN_TABLE)}/symbol=*/*.parquet")}


def test_only_symbols_with_changed_bars_are_written_again(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    rows = [raw_row(symbol=s) for s in ("A", "B", "C")]
    jobs.run_refine(lake, raw_df(spark, rows))
    first = symbol_files(lake)
    jobs.run_refine(lake, raw_df(spark, rows))
    assert symbol_files(lake) == first
    later = [raw_row(symbol="A", ts=T2, run="r2"), raw_row(symbol="B", day=dt.date(2024, 1, 3), run="r2"), raw_row(symbol="D", run="r2")]
    jobs.run_refine(lake, raw_df(spark, rows + later))
    second = symbol_files(lake)
    assert {s for s in second if second[s] != first.get(s)} == {"symbol=A", "symbol=B", "symbol=D"}
    assert sorted((r.symbol, r.date.day, r.ingestion_run_id) for r in jobs.read_clean(lake).collect()) == [
        ("A", 2, "r2"), ("B", 2, "r1"), ("B", 3, "r2"), ("C", 2, "r1"), ("D", 2, "r2")]


def test_an_ordered_replace_computes_its_rows_once(spark, tmp_root):
    lake, computed = Lakehouse(spark, tmp_root), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id", "id % 2 AS part").mapInArrow(counted, "id long, part long")
    for k in (1, 2):
        lake.replace(rows, "layer.table", partition_by=("part",), order_by=("part", "id"))
        assert computed.value == 100 * k and lake.read("layer.table").count() == 100


def test_refine_batches_in_any_order(spark, small, tmp_root):
    raw = read_table(spark, small, "raw_bars")
    late = raw.filter(F.col("ingestion_date") >= dt.date(2026, 7, 1))
    early = raw.filter((F.col("ingestion_date") < dt.date(2026, 7, 1)) | F.col("ingestion_date").isNull())
    lake = Lakehouse(spark, tmp_root)
    jobs.run_refine(lake, late)
    jobs.run_refine(lake, early)
    got, expected = jobs.read_clean(lake), clean_prices(spark, small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_ingest_appends_incremental_batch(spark, small, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    raw = read_table(spark, small, "raw_bars")
    lake.append(raw, jobs.RAW_TABLE, partition_by=("ingestion_date",))
    feed = read_table(spark, small, "feed_bars")
    watch = read_table(spark, small, "watchlist")
    when = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    n = jobs.run_ingest(lake, feed, watch, when)
    stored = lake.read(jobs.RAW_TABLE)
    assert stored.count() == raw.count() + n
    assert stored.filter(F.col("ingestion_date") == dt.date(2027, 1, 1)).count() == n


def test_gold_job_replaces_tables(spark, small, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    jobs.run_refine(lake, read_table(spark, small, "raw_bars"))
    jobs.run_gold(lake)
    jobs.run_gold(lake)
    assert lake.read(jobs.DAILY_TABLE).count() == jobs.read_clean(lake).count()


def test_numeric_tickers_and_empty_batches_survive_refining(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)

    def refine(run, **values):
        raw_df(spark, [raw_row(symbol="007", run=run, **values)]).write.parquet(f"{tmp_root}/landed/{run}")
        jobs.run_refine(lake, spark.read.schema(schemas.RAW).parquet(f"{tmp_root}/landed/{run}"))
        return [(r["symbol"], r["close"]) for r in jobs.read_clean(lake).collect()]

    assert refine("r1") == [("007", 11.0)]
    assert refine("r2", close=11.5, ts=T2) == [("007", 11.5)]
    assert refine("r3", close=None, ts=T2) == [("007", 11.5)]


def test_older_run_never_replaces_a_newer_one(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    day = dt.date(2024, 1, 5)

    def run(run_id, ts, close):
        rows = spark.createDataFrame([("A", day, 1, close, close - 1, close + 1, "elastic_net", 1.0, run_id, ts)],
                                     schemas.FORECAST)
        summary = spark.createDataFrame([("A", "elastic_net", 1.0, 1.0, 300, run_id, ts)], schemas.SUMMARY)
        return rows, summary

    old, new = run("r1", T1, 10.0), run("r2", T2, 20.0)
    jobs.run_publish(lake, *old)
    jobs.run_publish(lake, new[0], new[1].limit(0))
    assert lake.read_or_empty(jobs.METRICS_TABLE, schemas.SERVING_METRICS).count() == 0
    jobs.run_publish(lake, *old)
    assert lake.read(jobs.LATEST_TABLE).first()["predicted_close"] == 20.0
    assert lake.read(jobs.HISTORY_TABLE).first()["pred_close"] == 20.0


def test_incremental_refine_since(spark, small, tmp_root):
    from barlake.operators import quality, versions

    lake = Lakehouse(spark, tmp_root)
    raw = read_table(spark, small, "raw_bars")
    lake.append(raw, jobs.RAW_TABLE, partition_by=("ingestion_date",))
    cut = dt.date(2026, 7, 1)
    first = raw.filter(F.col("ingestion_date") < cut)
    second = raw.filter((F.col("ingestion_date") >= cut) | F.col("ingestion_date").isNull())
    jobs.run_refine(lake, first)

    def newest(df):
        return versions.latest_versions(quality.valid_rows(quality.classified_bars(df)))

    expected = versions.upsert_versions(newest(first), newest(second))
    rejected = quality.reject_rows(quality.classified_bars(raw)).count()
    for _ in range(2):  # the second run reads the same batch again and must change nothing
        assert jobs.run_refine(lake, since=cut)["total"] == second.count()
        got = jobs.read_clean(lake)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
        assert lake.read(jobs.REJECTS_TABLE).count() == rejected


def test_ingest_keeps_a_week_before_the_mark_and_whole_new_symbols(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    held = raw_df(spark, [raw_row(symbol="A", day=dt.date(2024, 3, 20))])
    feed = spark.createDataFrame(
        [(dt.datetime(2024, 3, d, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 5, s) for s in ("A", "B", "C", None) for d in (12, 13, 21)],
        "date timestamp, adj_close double, close double, high double, low double, open double, volume long, symbol string")
    watch = spark.createDataFrame([("A", True), ("B", True), ("C", False)], "symbol string, is_active boolean")
    assert jobs.run_ingest(lake, feed, watch, T1, held=held) == 5
    found = lake.read(jobs.RAW_TABLE).collect()
    assert sorted((r.source_symbol, r.date.day) for r in found) == [("A", 13), ("A", 21), ("B", 12), ("B", 13), ("B", 21)]
    assert len({r.ingestion_run_id for r in found}) == 2


def test_a_replace_that_fails_leaves_the_table(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    lake.replace(spark.range(3), "gold.t")
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace(broken, "gold.t")
    assert lake.read("gold.t").count() == 3
    lake.replace(lake.read("gold.t").filter("id > 0"), "gold.t")
    assert sorted(r.id for r in lake.read("gold.t").collect()) == [1, 2]


def run_rows(spark, run_id, ts, rows, summaries=()):
    """Forecast rows (symbol, day, horizon, prediction) and summaries of one made-up run."""
    forecasts = [(s, d, h, p, None if p is None else p - 1, None if p is None else p + 1, "elastic_net", 1.0, run_id, ts) for s, d, h, p in rows]
    return (spark.createDataFrame(forecasts, schemas.FORECAST),
            spark.createDataFrame([(s, "elastic_net", 1.0, 1.0, 300, run_id, ts) for s in summaries], schemas.SUMMARY))


def test_publishing_one_run_over_earlier_ones(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    may, june = dt.date(2024, 5, 30), dt.date(2024, 6, 3)
    jobs.run_publish(lake, *run_rows(spark, "r1", T1, [(s, d, h, 10.0) for s in "ABC" for h, d in ((1, may), (2, june))], "ABC"))
    untouched = glob.glob(f"{tmp_root}/serving/history/forecast_month=2024-05/*.parquet")
    new = run_rows(spark, "r2", T2, [("A", june, 2, 20.0), ("B", june, 2, None), ("B", june, 3, 5.0)], "B")
    when = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    for _ in range(2):  # publishing again changes nothing
        withheld = jobs.publish_run(lake, *new, "publisher", when)
        assert [r.symbol for r in withheld.collect()] == ["B"]
        history = {(r.symbol, r.forecast_date, r.horizon_day): (r.pred_close, r.pipeline_run_id, r.forecast_ts.day)
                   for r in lake.read(jobs.HISTORY_TABLE, schemas.HISTORY_STORED).collect()}
        assert history == {(s, d, h): (10.0, "r1", 3) for s in "ABC" for h, d in ((1, may), (2, june))} | {("A", june, 2): (20.0, "publisher", 1)}
        assert {r.symbol: r.pipeline_run_id for r in spark.table(jobs.LATEST_VIEW).collect()} == {"A": "publisher", "B": "r1", "C": "r1"}
        assert sorted(r.symbol for r in lake.read(jobs.METRICS_TABLE).collect()) == ["B", "C"]
        status = {r.symbol: (r.pipeline_run_id, r.history_rows, r.metrics_rows) for r in lake.read(jobs.STATUS_TABLE).collect()}
        assert status == {"A": ("publisher", 1, 0), "B": ("r1", 2, 1), "C": ("r1", 2, 1)}
    assert glob.glob(f"{tmp_root}/serving/history/forecast_month=2024-05/*.parquet") == untouched


def test_numeric_looking_symbols_survive_partitioning(spark, tmp_root):
    from tests.helpers import raw_df, raw_row

    lake = Lakehouse(spark, tmp_root)
    # Made-up tickers that look like numbers or carry blanks.
    rows = [raw_row(symbol="123"), raw_row(symbol="007"), raw_row(symbol="ab ")]
    jobs.run_refine(lake, raw_df(spark, rows))
    assert sorted(r["symbol"] for r in jobs.read_clean(lake).collect()) == ["007", "123", "ab "]
    jobs.run_gold(lake)
    from barlake import schemas

    assert sorted(r["symbol"] for r in lake.read(jobs.DAILY_TABLE, schemas.DAILY).collect()) == ["007", "123", "ab "]
