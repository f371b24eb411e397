"""Vendor files of every header style, landed once each. The files are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import jobs
from barlake.sources.tables import Lakehouse, table_stream
from barlake.streaming import landing

LANDED = dt.datetime(2024, 3, 1, 22, tzinfo=dt.timezone.utc)
DAY = dt.datetime(2024, 2, 29)
FILES = {
    "plain": ("date,adj_close,close,high,low,open,volume\n2024-02-29,1,2,3,4,5,6\n", [(DAY, 1.0, 2.0, 3.0, 4.0, 5.0, 6)]),
    "other order, case and blanks": (" Volume ,OPEN,Adj Close, Date,Extra,Close\r\n1200.0,5,1e1, 2024-02-29 05:00:00 ,x,.5\r\n\r\n",
                                     [(DAY.replace(hour=5), 10.0, 0.5, None, None, 5.0, 1200)]),
    "two header lines": ("Date,Close\n,QZA\n2024-02-29,7\n2024-02-29,7\n", [(DAY, None, 7.0, None, None, None, None)] * 2),
    "bad cells": ("Date,Close,Open,Volume,High\nsoon,null,nan,-,12d\n2024-02-29\n", [(None,) * 7, (DAY, *[None] * 6)]),
    "header only": ("Date,Close\n", []),
    "empty": ("", []),
}


def test_every_file_lands_once(spark, tmp_root):
    rows = [(name, LANDED, "QZA ", text) for name, (text, _) in FILES.items()]
    lake = Lakehouse(spark, f"{tmp_root}/lake")
    expected = sorted(((name, *bar) for name, (_, bars) in FILES.items() for bar in bars), key=str)

    def land(checkpoint):
        landing.land_files(lake, table_stream(spark, f"{tmp_root}/files", schemas.FEED_FILES, 1), f"{tmp_root}/{checkpoint}")
        found = lake.read(jobs.RAW_TABLE, schemas.RAW)
        assert found.filter((F.col("ingestion_ts") != LANDED) | (F.col("ingestion_date") != LANDED.date()) | (F.col("source_symbol") != "QZA ")).count() == 0
        return sorted((tuple(r) for r in found.select("ingestion_run_id", "date", "adj_close", "close", "high", "low", "open", "volume").collect()), key=str)

    spark.createDataFrame(rows[:3], schemas.FEED_FILES).repartition(3).write.parquet(f"{tmp_root}/files")
    assert land("progress") == [r for r in expected if r[0] in list(FILES)[:3]]
    spark.createDataFrame(rows[3:], schemas.FEED_FILES).write.mode("append").parquet(f"{tmp_root}/files")
    assert land("progress") == expected
    assert land("lost-progress") == expected
    assert {r.file_name for r in lake.read(landing.EMPTY_FILES_TABLE).collect()} == {"header only", "empty"}
