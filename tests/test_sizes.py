"""More bars give more tasks, not larger ones, and more symbols no more listing tasks."""

import datetime as dt

from barlake import session
from barlake.operators import features
from barlake.plans import common, jobs
from barlake.sources.tables import Lakehouse
from tests.helpers import raw_df, raw_row

BARS = 200
SYMBOLS = 50


def made_up_bars(spark):
    return raw_df(spark, [raw_row(f"S{i % SYMBOLS}", dt.date(2024, 1, 2 + i // SYMBOLS)) for i in range(BARS)])


def test_more_bars_give_more_buckets(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(session, "BARS_PER_TASK", 10)
    made_up_bars(spark).write.parquet(f"{tmp_root}/raw_bars.parquet")
    clean = common.clean_prices(spark, tmp_root)
    assert clean.count() == BARS
    assert features.daily_features(clean).rdd.getNumPartitions() == BARS // 10


def test_more_bars_give_more_refining_tasks(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(session, "BARS_PER_TASK", 10)
    tasks = {}

    def watched(df, purpose):
        tasks[purpose] = df.rdd.getNumPartitions()
        return session.saved(df, purpose)

    monkeypatch.setattr(jobs, "saved", watched)
    lake = Lakehouse(spark, tmp_root)
    assert jobs.run_refine(lake, made_up_bars(spark)) == {"total": BARS, "valid": BARS, "rejected": 0}
    assert tasks["batch"] == BARS // 10
    assert jobs.read_clean(lake).count() == BARS


def test_more_bars_give_more_feature_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "BARS_PER_TASK", 10)
    assert jobs.by_symbol(made_up_bars(spark).withColumnRenamed("source_symbol", "symbol")).rdd.getNumPartitions() == BARS // 10


def test_many_folders_are_listed_in_few_tasks(spark, tmp_root):
    lake = Lakehouse(spark, tmp_root)
    slots = session.parallelism(spark)
    folders = 4 * slots + 40
    lake.append(spark.range(folders).selectExpr("id", "id as part"), "layer.wide", ("part",))
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "listing")
    found = lake.read("layer.wide", spark.createDataFrame([], "id long, part long").schema)
    sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for j in sc.statusTracker().getJobIdsForGroup("listing") for s in sc.statusTracker().getJobInfo(j).stageIds]
    assert stages and max(sc.statusTracker().getStageInfo(s).numTasks for s in stages) <= 4 * slots
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert found.count() == folders
