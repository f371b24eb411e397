"""Reports of the serving stage: publishing stored forecast runs and auditing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.config import REPORT
from barlake.functions.columns import timestamp_literal
from barlake.operators import bands, serving
from barlake.plans.common import clean_prices
from barlake.plans.pipeline_reports import publish_forecasts
from barlake.sources.tables import read_table


def _forecasts(spark, root):
    return read_table(spark, root, "model_forecasts")


def _summaries(spark, root):
    return read_table(spark, root, "forecast_summaries")


def _published(spark, root):
    return serving.published_rows(_forecasts(spark, root))


def serving_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four serving tables after every stored run is published in order."""
    published = _published(spark, root)
    summaries = _summaries(spark, root)
    return {
        "latest": serving.latest_forecasts(published),
        "history": serving.forecast_history(published),
        "metrics": serving.serving_metrics(published, summaries),
        "status": serving.serving_status_table(serving.serving_status_rows(published, summaries)),
    }


def invalid_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast rows that must not be published."""
    return serving.invalid_forecasts(_forecasts(spark, root))


def stamp_publication(spark: SparkSession, root: str) -> DataFrame:
    """Distinct forecast rows as history rows stamped by a publisher run."""
    return serving.stamp_publication(
        _forecasts(spark, root).distinct(),
        timestamp_literal(REPORT.run_time),
        F.lit(REPORT.publish_run_id),
    )


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    """First step of every stored run per symbol, ungated."""
    return serving.next_day_rows(_forecasts(spark, root).distinct())


def serving_status(spark: SparkSession, root: str) -> DataFrame:
    """Status rows of every published symbol-run."""
    return serving.serving_status_rows(_published(spark, root), _summaries(spark, root))


def serving_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per symbol in each serving table."""
    t = serving_tables(spark, root)
    return serving.serving_counts(t["latest"], t["history"], t["metrics"], t["status"])


def forecast_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest exposure per symbol and its age at audit time."""
    return serving.freshness(serving_tables(spark, root)["latest"], REPORT.run_time)


def query_latest(spark: SparkSession, root: str) -> DataFrame:
    """Consumer query over the published view of the latest forecasts."""
    return publish_forecasts(spark, root).select(
        "symbol", "next_trading_day", "predicted_close", "predicted_low_80",
        "predicted_high_80", "model_name", "cv_mae", "exposed_ts",
    )


def query_history(spark: SparkSession, root: str) -> DataFrame:
    """Consumer query: the whole history by forecast date."""
    return serving_tables(spark, root)["history"].select(
        "symbol", "forecast_date", "horizon_day", "pred_close", "pred_low_80",
        "pred_high_80", "model_name", "cv_mae", "forecast_ts",
    ).orderBy("forecast_date", "symbol", "horizon_day")


def query_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Consumer query: metrics of each symbol's last published forecast."""
    return serving_tables(spark, root)["metrics"].select(
        "symbol", "selected_model", "best_cv_mae", "pred_std", "train_rows"
    )


def query_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Consumer query: one symbol's current forecast path and band by date."""
    rows = _forecasts(spark, root).filter(F.col("symbol") == F.lit(REPORT.symbol)).distinct()
    last = rows.agg(F.max(serving.run_order()).alias("r")).select("r.pipeline_run_id", "r.run_ts")
    return (
        rows.join(last, list(serving.RUN), "left_semi")
        .select(
            "forecast_date",
            F.col("pred_close").alias("predicted_close"),
            F.col("pred_low_80").alias("confidence_lower"),
            F.col("pred_high_80").alias("confidence_upper"),
        )
        .orderBy("forecast_date")
    )


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors and band coverage of every stored forecast against realised clean closes."""
    return serving.forecast_accuracy(_forecasts(spark, root), clean_prices(spark, root))


def calibrate_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last published forecast with bands learned from the errors of earlier forecasts."""
    return bands.calibrated_bands(_published(spark, root), clean_prices(spark, root))
