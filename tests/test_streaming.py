import os

from pyspark.sql import functions as F

from barlake.operators import features
from barlake.plans import jobs
from barlake.plans.common import clean_prices
from barlake.sources.tables import Lakehouse, read_table
from barlake.streaming import refine


def _split_raw(spark, small, folder, parts=4):
    """Land the raw table as several files, newest runs first, to stream them out of order."""
    raw = read_table(spark, small, "raw_bars").withColumn("_b", F.abs(F.hash("ingestion_run_id")) % parts)
    for b in range(parts - 1, -1, -1):
        raw.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
        for name in os.listdir(os.path.join(folder, f"part{b}")):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, f"part{b}", name), os.path.join(folder, f"batch{b}.parquet"))


def test_stream_refine_equals_batch_and_replays(spark, small, tmp_root):
    land = os.path.join(tmp_root, "landing")
    os.makedirs(land)
    _split_raw(spark, small, land)
    lake = Lakehouse(spark, os.path.join(tmp_root, "lake"))
    ckpt = os.path.join(tmp_root, "ckpt")
    refine.refine_stream(lake, refine.raw_stream(spark, f"{land}/batch*.parquet", files_per_batch=1), ckpt, gold=True)
    got, expected = jobs.read_clean(lake), clean_prices(spark, small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily = lake.read(jobs.DAILY_TABLE).select(*features.daily_features(expected).columns)
    want = features.daily_features(expected)
    assert daily.exceptAll(want).count() == 0 and want.exceptAll(daily).count() == 0
    rejects = lake.read(refine.STREAM_REJECTS_TABLE).count()
    refine.refine_stream(lake, refine.raw_stream(spark, f"{land}/batch*.parquet", files_per_batch=1), ckpt, gold=True)
    assert lake.read(refine.STREAM_REJECTS_TABLE).count() == rejects
    again = jobs.read_clean(lake)
    assert again.exceptAll(expected).count() == 0


def test_stream_watermark(spark, small, tmp_root):
    land = os.path.join(tmp_root, "landing")
    os.makedirs(land)
    _split_raw(spark, small, land, parts=3)
    lake = Lakehouse(spark, os.path.join(tmp_root, "lake"))
    refine.watermark_stream(lake, refine.raw_stream(spark, f"{land}/batch*.parquet", files_per_batch=1),
                            os.path.join(tmp_root, "ckpt"))
    got = {r["source_symbol"]: (r["last_bar_date"], r["rows"]) for r in lake.read(refine.WATERMARK_TABLE).collect()}
    raw = read_table(spark, small, "raw_bars")
    from barlake.operators.ingest import price_watermark

    marks = {r["source_symbol"]: r["last_bar_date"] for r in price_watermark(raw).collect()}
    counts = {r["source_symbol"]: r["count"] for r in raw.groupBy("source_symbol").count().collect()}
    assert got == {s: (marks[s], counts[s]) for s in marks}
