import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barlake.plans import jobs
from barlake.session import checked_broadcast
from barlake.sources.tables import Lakehouse, read_table


def test_cluster_keeps_rows_and_orders_files(spark, small, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    jobs.run_refine(lake, read_table(spark, small, "raw_bars"))
    before = jobs.read_clean(lake)
    rows = sorted(before.collect())
    lake.cluster(jobs.CLEAN_TABLE, ("symbol", "date"), partition_by=("symbol",))
    after = jobs.read_clean(lake)
    assert sorted(after.collect()) == rows
    for folder, _, files in os.walk(lake.path(jobs.CLEAN_TABLE)):
        for name in files:
            if name.endswith(".parquet"):
                dates = pq.read_table(os.path.join(folder, name), columns=["date"]).column("date").to_pylist()
                assert dates == sorted(dates)


def test_cluster_keeps_numeric_tickers_as_text(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    schema = "date int, symbol string"
    lake.append(spark.createDataFrame([(2, "007"), (1, "007"), (3, "12")], schema), "silver.t", ("symbol",))
    lake.cluster("silver.t", ("symbol", "date"), partition_by=("symbol",), schema=spark.createDataFrame([], schema).schema)
    held = lake.read("silver.t", spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, held.collect())) == [(1, "007"), (2, "007"), (3, "12")]


def test_checked_broadcast_respects_bound(spark):
    small_df = spark.range(10)
    big_df = spark.range(1000)
    assert "broadcast" in checked_broadcast(small_df, 100).join(spark.range(5), "id")._jdf.queryExecution() \
        .optimizedPlan().toString().lower()
    hinted = checked_broadcast(big_df, 100).join(spark.range(5000).withColumn("x", F.lit(1)), "id")
    assert "broadcast" not in hinted._jdf.queryExecution().optimizedPlan().toString().lower()
