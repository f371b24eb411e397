"""Reports that run a write job into a fresh lakehouse and return what it wrote.

Each one exercises the real sinks (partitioned upserts, appends, rewrites)
in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.config import CLEAN_COLUMNS, RAW_COLUMNS, REPORT
from barlake.operators import features, quality, serving, versions
from barlake.plans import jobs, nightly
from barlake.plans.common import clean_prices, raw_bars
from barlake.session import saved, scratch_path
from barlake.sources.tables import Lakehouse, read_table


def fresh_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, scratch_path(spark, "lakehouse"))


def refine_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after refining every raw bar into an empty lakehouse."""
    lake = fresh_lakehouse(spark)
    jobs.run_refine(lake, raw_bars(spark, root))
    return jobs.read_clean(lake)


def refine_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The reject table after a refine that stopped and was restarted twice.

    The first attempt stops after upserting the clean table and before
    recording rejects; the restart runs the whole job; a further rerun must
    change nothing.
    """
    lake = fresh_lakehouse(spark)
    raw = raw_bars(spark, root)
    jobs.upsert_clean(lake, saved(versions.latest_versions(quality.valid_rows(quality.classified_bars(raw))), "newest"))
    jobs.run_refine(lake, raw)
    jobs.run_refine(lake, raw)
    return lake.read(jobs.REJECTS_TABLE).select(*schemas.REJECTS.fieldNames())


def cluster_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean table rewritten compacted and ordered by symbol and date."""
    lake = fresh_lakehouse(spark)
    jobs.run_refine(lake, raw_bars(spark, root))
    lake.cluster(jobs.CLEAN_TABLE, ("symbol", "date"), partition_by=("symbol",), schema=schemas.CLEAN)
    return jobs.read_clean(lake)


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature table written by the gold job over a refined lakehouse."""
    lake = fresh_lakehouse(spark)
    jobs.run_refine(lake, raw_bars(spark, root))
    jobs.run_gold(lake)
    daily = lake.read(jobs.DAILY_TABLE, schemas.DAILY)
    return daily.select(*CLEAN_COLUMNS, "daily_return_pct", "sma_20", "sma_50", "avg_volume_20",
                        "volatility_20d_pct", "year", "month")


def _ingested(spark: SparkSession, root: str, only_new: bool) -> DataFrame:
    lake = fresh_lakehouse(spark)
    jobs.run_ingest(
        lake,
        read_table(spark, root, "feed_bars"),
        read_table(spark, root, "watchlist"),
        REPORT.run_time,
        held=raw_bars(spark, root),
        only_new=only_new,
        fail_when_empty=not only_new,
    )
    return lake.read_or_empty(jobs.RAW_TABLE, schemas.RAW).select(*RAW_COLUMNS)


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows the next incremental ingest appends (written to a fresh raw table)."""
    return _ingested(spark, root, only_new=False)


def backfill_new_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The first-load rows of watched symbols never ingested (written to a fresh raw table)."""
    return _ingested(spark, root, only_new=True)


def nightly_update(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars that a nightly run over the landed feed adds or changes, with their return and average."""
    lake, raw = fresh_lakehouse(spark), raw_bars(spark, root)
    if jobs.run_refine(lake, raw)["valid"]:
        jobs.run_gold(lake)
    changed, _ = nightly.run_nightly(lake, read_table(spark, root, "feed_bars"), read_table(spark, root, "watchlist"),
                                     REPORT.nightly_time, held=raw)
    return changed


def _published(spark: SparkSession, root: str) -> Lakehouse:
    lake = fresh_lakehouse(spark)
    jobs.run_publish(lake, read_table(spark, root, "model_forecasts"), read_table(spark, root, "forecast_summaries"))
    return lake


def publish_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The latest table, read through its published view, after publishing every stored run."""
    _published(spark, root)
    return spark.table(jobs.LATEST_VIEW).select(*schemas.LATEST.fieldNames())


def upsert_forecast_history(spark: SparkSession, root: str) -> DataFrame:
    """The serving history table written by publishing every stored run."""
    return _published(spark, root).read(jobs.HISTORY_TABLE).select(*schemas.HISTORY.fieldNames())


def upsert_serving_status(spark: SparkSession, root: str) -> DataFrame:
    """The serving status table written by publishing every stored run."""
    return _published(spark, root).read(jobs.STATUS_TABLE).select(*schemas.STATUS.fieldNames())


def publish_newest_run(spark: SparkSession, root: str) -> DataFrame:
    """The serving history after the newest run is published over all earlier ones, under the publisher's id."""
    forecasts, summaries = (read_table(spark, root, t) for t in ("model_forecasts", "forecast_summaries"))
    lake = fresh_lakehouse(spark)
    newest = forecasts.agg(F.max(serving.run_order()).alias("r")).first()["r"]
    if newest is None:
        jobs.run_publish(lake, forecasts, summaries)
        return lake.read(jobs.HISTORY_TABLE, schemas.HISTORY_STORED).select(*schemas.HISTORY.fieldNames())
    is_newest = (F.col("run_ts") == F.lit(newest["run_ts"])) & (F.col("pipeline_run_id") == newest["pipeline_run_id"])
    jobs.run_publish(lake, forecasts.filter(~is_newest), summaries.filter(~is_newest))
    jobs.publish_run(lake, forecasts.filter(is_newest), summaries.filter(is_newest), REPORT.publisher_run_id, REPORT.publish_time)
    return lake.read(jobs.HISTORY_TABLE, schemas.HISTORY_STORED).select(*schemas.HISTORY.fieldNames())


def incremental_refine(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after bars ingested since a day are merged into what earlier ones gave."""
    lake, raw = fresh_lakehouse(spark), raw_bars(spark, root)
    jobs.run_refine(lake, raw.filter(F.col("ingestion_date") < F.lit(REPORT.refine_since)))
    jobs.run_refine(lake, raw, since=REPORT.refine_since)
    return jobs.read_clean(lake)


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """Files of the daily feature table laid out by symbol and by date: rows and ranges of each."""
    lake = fresh_lakehouse(spark)
    lake.write_grid(features.daily_features(clean_prices(spark, root)), jobs.CLUSTERED_TABLE, "symbol", "date", (7, 8))
    rows = lake.read(jobs.CLUSTERED_TABLE, schemas.DAILY).select("symbol", "date", F.col("_metadata.file_name").alias("file_name"))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{n}_{c}") for c in ("symbol", "date") for n, f in (("min", F.min), ("max", F.max))])


def audit_serving(spark: SparkSession, root: str) -> DataFrame:
    """The audit's report after publishing every stored run: PASS or FAIL for each symbol."""
    report = jobs.run_audit(_published(spark, root), REPORT.run_time, REPORT.audit_run_id)
    return report.select(*schemas.QUALITY_REPORT.fieldNames())


def log_model_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stored run summaries appended to a fresh run log as metric and tag rows."""
    lake = fresh_lakehouse(spark)
    lake.ensure_table(jobs.RUN_LOG_TABLE, schemas.RUN_LOG)
    lake.append(serving.run_records(read_table(spark, root, "forecast_summaries")), jobs.RUN_LOG_TABLE)
    return lake.read(jobs.RUN_LOG_TABLE).select(*schemas.RUN_LOG.fieldNames())


def forecast_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """What became of the forecast of each active watched symbol over its own horizon."""
    lake = fresh_lakehouse(spark)
    jobs.run_refine(lake, raw_bars(spark, root))
    return jobs.forecast_requests(lake, read_table(spark, root, "watchlist"), read_table(spark, root, "exchange_holidays"),
                                  REPORT.forecast_run_id, REPORT.run_time)


def forecast_prices(spark: SparkSession, root: str) -> DataFrame:
    """The forecast table written by the forecast job over a refined lakehouse."""
    lake = fresh_lakehouse(spark)
    jobs.run_refine(lake, raw_bars(spark, root))
    out = jobs.run_forecast(
        lake, read_table(spark, root, "exchange_holidays"), REPORT.forecast_run_id, REPORT.run_time
    )
    return out["forecast"].select(*schemas.FORECAST.fieldNames()[:-1])
